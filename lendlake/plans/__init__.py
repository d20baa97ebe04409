"""Jobs that load or change stored tables.

Each takes a session, a `source` (a folder of Parquet tables or a warehouse), which it only reads,
and an `output` folder, where it publishes its changes as one warehouse release. Jobs given the
same `output` build on each other; without one, a job works in a new scratch folder.
"""
