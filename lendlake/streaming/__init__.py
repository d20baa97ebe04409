"""Streaming jobs that update tables incrementally as new files arrive.

Each job reads its unprocessed log files, `files_per_batch` at a time, stops when none remain, and
returns its result. Rerun it with the same `output`, which must not be shared with other jobs, to
process newly arrived files. The source must be an append-only directory; warehouses are rejected
because they may rewrite files.

Late rows must never be dropped, which rules out watermarks. Keyed state is kept on disk in Spark's
state store and never expires; time-based state is stored in tables, published atomically with the
results. In both cases, a micro-batch recomputes only the aggregates that its rows can affect.
"""
