"""Read logs as streams and process each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import DataStreamReader

from lendlake.functions.dates import to_calendar_date
from lendlake.operators.circulation import REQUEST_LOGS, log_to_requests
from lendlake.schema import SCHEMAS
from lendlake.session import literal_rows, overriding, union_all
from lendlake.sources.scratch import (
    intermediate_folder,
    materialize_with_metrics,
    scratch_scope,
)
from lendlake.sources.tables import table_paths
from lendlake.sources.warehouse import Draft, PartFilter, Warehouse, is_warehouse

FILES_PER_BATCH = 10_000

# Defaults for streams with keyed state; explicit session settings take precedence.
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "64",
    f"{_STATE_STORE}.rocksdb.allowFAllocate": "false",
}

# A streaming query copies the session config on startup, so queries must start one at a time.
_QUERY_START_LOCK = Lock()


def stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that ingests each file once, regardless of its modification time."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a source table as a file stream."""
    if is_warehouse(spark, folder):
        raise ValueError(
            f"{folder} is a warehouse, whose rewritten rows would arrive twice"
        )
    paths = table_paths(spark, folder)
    if name not in paths:
        raise FileNotFoundError(f"no table {name} in {folder}")
    reader = stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    return reader.parquet(as_glob_pattern(paths[name]))


def as_glob_pattern(path: str) -> str:
    """Return a glob that also matches single-file tables, as streams need a directory or glob."""
    parent, _, name = path.rpartition("/")
    return f"{parent}/{{{name}}}"


def call_stream(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Union the issue and return logs into a single stream of requests."""
    return union_all(
        log_to_requests(table_stream(spark, folder, log, files_per_batch), kind)
        for kind, log in REQUEST_LOGS.items()
    )


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Draft, DataFrame], object],
    keyed_state: bool = False,
) -> None:
    """Process all available micro-batches, publishing one release per batch.

    Spark replays a batch if the job stopped before checkpointing it. The batch ID is published
    atomically with its output, so replays are detected and skipped.

    Set `keyed_state` for streams that aggregate by key. Their state is kept on disk and never
    expires, and each batch contains the new state of only the updated keys.
    """
    batch_id_key = f"last batch of {name}"
    spark = warehouse.spark

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if (
            batch_id_key not in warehouse.marks
            or batch_id > warehouse.marks[batch_id_key]
        ):
            with scratch_scope(spark), warehouse.release() as draft:
                process_batch(
                    draft, _in_session(spark, batch) if keyed_state else batch
                )
                draft.marks[batch_id_key] = batch_id
        elif keyed_state:
            # The output is already published, but the batch must run to update the state store.
            batch.write.format("noop").mode("append").save()

    writer = (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode("update" if keyed_state else "append")
        .option("checkpointLocation", f"{warehouse.location}/_progress/{name}")
        .trigger(availableNow=True)
    )
    with _QUERY_START_LOCK:
        defaults = _ROCKSDB_SETTINGS.items() if keyed_state else ()
        with overriding(
            spark, {key: spark.conf.get(key, default) for key, default in defaults}
        ):
            query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if batch_id_key not in warehouse.marks:
        # No files have arrived yet; publish an empty batch to create the job's tables.
        publish_batch(literal_rows(spark, [], stream.schema.toDDL()), -1)


def _in_session(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Write a batch and reload it in `spark`; a stateful stream's session has no skew handling."""
    path = intermediate_folder(spark)
    batch.write.parquet(path)
    return spark.read.schema(batch.schema).parquet(path)


def week(time_col: str) -> dict[str, Column]:
    """Return a weekly partition spec that truncates `time_col` to the Monday of its week."""
    return {"week": trunc(col(time_col).cast("date"), "week")}


def from_week_of(start_date: date) -> PartFilter:
    """Return a filter for weekly or daily partitions from the week of `start_date` onward."""
    week_start = (
        to_calendar_date(start_date) - timedelta(start_date.weekday())
    ).isoformat()
    return lambda partition_value: partition_value >= week_start


def filter_new_calls(
    draft: Draft, batch: DataFrame, journal: str, keys: Sequence[str] = ("seq",)
) -> tuple[DataFrame, datetime]:
    """Return a batch's deduplicated requests not yet in the journal, and their earliest timestamp.

    Redelivered requests keep their original timestamp, so older journal partitions can be pruned.
    If there are no new requests, the returned timestamp is `datetime.max`.
    """
    requests, min_ts = materialize_with_metrics(
        batch.distinct(), F.min("requested_at").cast("string")
    )
    if min_ts and draft.warehouse.has(journal):
        start_time = datetime.fromisoformat(min_ts)
        processed = draft.warehouse.read_parts(journal, from_week_of(start_time))
        requests, min_ts = materialize_with_metrics(
            requests.join(processed, list(keys), "left_anti"),
            F.min("requested_at").cast("string"),
        )
    return requests, datetime.fromisoformat(min_ts) if min_ts else datetime.max
