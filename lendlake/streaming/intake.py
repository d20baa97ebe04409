"""Streaming ingestion of address changes and delivered return files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct

from lendlake.operators.changes import latest_by_key, update_by_key
from lendlake.plans.loading import store_records
from lendlake.schema import BASE_TABLES
from lendlake.session import union_all
from lendlake.sources import Source, delivery, load
from lendlake.sources.warehouse import Draft, Warehouse
from lendlake.streaming.batches import (
    FILES_PER_BATCH,
    process_available_batches,
    stream_reader,
    table_stream,
)


def stream_address_upserts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Apply address changes to the `members` table, tolerating late and duplicate events.

    The streaming state holds each member's latest change, so an older one never overwrites it. Each
    micro-batch rewrites only the files with a changed address and records its members' latest
    changes in `applied_address_changes`. Returns the members with the timestamp and sequence number
    of their latest change.
    """
    warehouse = Warehouse(spark, output, source)
    applied_table = "applied_address_changes"
    key_col = "member_id"
    address_col = "member_address"

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        draft.append(
            applied_table, batch.select(key_col, "newest.changed_at", "newest.seq")
        )
        address_changed = ~col(address_col).eqNullSafe(col("newest")[address_col])
        draft.edit(
            "members",
            lambda members: members.join(batch, key_col).filter(address_changed),
            lambda members: update_by_key(
                members, key_col, batch.select(key_col, f"newest.{address_col}")
            ),
        )

    changes = table_stream(spark, source, "address_changes", files_per_batch).dropna(
        subset=key_col
    )
    latest_changes = changes.groupBy(key_col).agg(
        F.max(struct("changed_at", "seq", address_col)).alias("newest")
    )
    process_available_batches(
        latest_changes, warehouse, "address_upserts", upsert_batch, keyed_state=True
    )
    members = warehouse.read("members").select(*BASE_TABLES["members"].names)
    return members.join(
        latest_by_key(warehouse.read(applied_table), [key_col]), key_col, "left"
    )


def stream_csv_intake(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    landing: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each file in `landing/table_name=return_status` once and summarize all ingested files.

    Valid records are appended to `delivered_returns` with their file name, and malformed ones to
    `delivered_returns_quarantine`. If `landing` is not given, the first run reconstructs the files
    from the source's `import_lines` table.
    """
    warehouse = Warehouse(spark, output)
    table = "delivered_returns"
    schema = BASE_TABLES["return_status"]
    if not landing and "landing" not in warehouse.marks:
        with warehouse.release() as draft:
            lines = load(spark, source)["import_lines"]
            draft.marks["landing"] = delivery.restore_files(lines, ["return_status"])
    landing = landing or warehouse.marks["landing"]

    def ingest_batch(draft: Draft, batch: DataFrame) -> None:
        records = delivery.parse_file_lines(batch, schema, landing)
        store_records(draft, records, table, [*schema.names, "file_name"])

    input_dir = delivery.table_folder(landing, "return_status")
    lines = delivery.read_lines(stream_reader(spark, files_per_batch), input_dir)
    process_available_batches(lines, warehouse, table, ingest_batch)
    return (
        union_all([warehouse.read(table), warehouse.read(f"{table}_quarantine")])
        .groupBy("file_name")
        .agg(
            count_if(isnull("line")).alias("accepted"),
            count("line").alias("malformed"),
            F.min("return_date").alias("first_return_date"),
            F.max("return_date").alias("last_return_date"),
        )
    )
