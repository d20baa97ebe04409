"""Exchange full databases with other library networks as CSV deliveries."""

from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    replace,
    struct,
    substring,
    when,
)

from lendlake.functions import csv
from lendlake.operators.constraints import with_foreign_key_violations
from lendlake.plans import database, loading
from lendlake.policy import AS_OF
from lendlake.schema import BASE_TABLES, PRIMARY_KEYS
from lendlake.session import in_parallel, literal_rows, union_all
from lendlake.sources import Source, delivery, files, load
from lendlake.sources.scratch import new_folder, scratch_scope
from lendlake.sources.warehouse import Draft, Warehouse

_MERGE_STATUSES = KNOWN, CLASHING, ORPHANED, ADDED = (
    "known",
    "clashing",
    "orphaned",
    "added",
)
_SUMMARY = "consolidation_summary"

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_NUMBER_BITS = 33


def consolidate_networks(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Merge another network's delivery into the base tables and rebuild the standard reports.

    A record that passes import validation is `known` if an identical row exists, `clashing` if its
    key exists with different values, `orphaned` if a foreign key matches no existing or added row,
    and `added` otherwise. The merge is insert-only. Records that are not added are written to
    `NAME_declined` with their verdict. Tables and reports are committed atomically.
    Returns counts by merge status and the final row count of each table.
    """
    warehouse = Warehouse(spark, output, source)
    delivery_path = files.qualify_path(spark, landing or source)
    if warehouse.marks.get("consolidated") != delivery_path:
        landing = landing or delivery.restore_files(
            warehouse.read("import_lines"), BASE_TABLES
        )

        def read_and_classify(name: str) -> DataFrame:
            return loading.classify_records(
                delivery.read_landing_records(spark, landing, name), name
            )

        with scratch_scope(spark), warehouse.release() as draft:
            classified_tables = in_parallel(
                spark, [partial(read_and_classify, name) for name in BASE_TABLES]
            )
            for name, classified in zip(BASE_TABLES, classified_tables, strict=True):
                _merge_classified_rows(draft, name, classified)
            database.store_reports(draft, as_of)
            draft.settle()
            draft.replace(_SUMMARY, _build_summary(draft))
            draft.marks["consolidated"] = delivery_path
    return warehouse.read(_SUMMARY)


def _merge_classified_rows(draft: Draft, name: str, classified: DataFrame) -> None:
    target = draft.tables[name]
    key = PRIMARY_KEYS[name]
    row_struct = struct(*BASE_TABLES[name].names)
    candidates = with_foreign_key_violations(
        loading.accepted(classified, name), name, draft.tables, "broken"
    )
    verdict = (
        when(col("stored") == row_struct, KNOWN)
        .when(col("stored").isNotNull(), CLASHING)
        .when(col("broken").isNotNull(), ORPHANED)
        .otherwise(ADDED)
    )
    with_verdict = candidates.join(
        target.select(key, row_struct.alias("stored")), key, "left"
    ).select(
        *BASE_TABLES[name].names,
        verdict.alias("verdict"),
        lit(1).cast("long").alias("copies"),
    )
    rejected = loading.get_rejected_records(classified)
    declined_table = f"{name}_declined"
    draft.discard(declined_table)
    draft.distribute(
        union_all([target.limit(0), with_verdict, rejected]),
        when(col("verdict") == ADDED, name).otherwise(declined_table),
        {name: target.columns, declined_table: rejected.columns},
    )
    draft.settle()


def _build_summary(draft: Draft) -> DataFrame:
    def summarize_table(name: str) -> DataFrame:
        row_count = draft.tables[name].agg(count("*").alias("row_count"))
        if name not in BASE_TABLES:
            return row_count
        count_exprs = (
            count_if(col("verdict") == status).alias(status)
            for status in _MERGE_STATUSES[:-1]
        )
        added_count = (
            col("row_count") - draft.warehouse.read(name).agg(count("*")).scalar()
        )
        declined_counts = draft.tables[f"{name}_declined"].agg(*count_exprs)
        return declined_counts.withColumn("row_count", row_count.scalar()).withColumn(
            ADDED, added_count
        )

    names = (*BASE_TABLES, *database.REPORTS)
    summary = union_all(
        summarize_table(name).withColumn("table_name", lit(name)) for name in names
    )
    return summary.select("table_name", *_MERGE_STATUSES, "row_count")


def export_csv_delivery(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    file_records: int = 100_000,
) -> DataFrame:
    """Export the six base tables as a CSV delivery and return the records read back from it.

    `output` must not exist. It is committed only after each table's exported record count matches
    its row count. `reads_as_null` flags records containing an empty string or the string NULL,
    which an import would parse as null. Line breaks are preserved inside quoted fields.
    """
    tables = load(spark, source)
    landing = files.qualify_path(spark, output or new_folder(spark, "export"))
    if files.exists(spark, landing):
        raise FileExistsError(landing)
    staging_path = f"{landing}.unfinished-{uuid4().hex}"

    def export_table(name: str) -> None:
        row_count = tables[name].count()
        _write_csv(
            tables[name], name, staging_path, file_records, is_empty=not row_count
        )
        if (
            written_count := _read_exported_records(spark, staging_path, name).count()
        ) != row_count:
            raise RuntimeError(
                f"{name} has {row_count} rows, but {written_count} records were written"
            )

    in_parallel(spark, [partial(export_table, name) for name in BASE_TABLES])
    files.commit_path(spark, staging_path, landing)

    records = union_all(
        _read_exported_records(spark, landing, name) for name in BASE_TABLES
    )
    quoted_fields = regexp_extract_all("record", lit(csv.QUOTED_FIELD), 0)
    first_field = when(col("record").startswith('"'), quoted_fields[0])
    key = replace(
        substring(first_field, 2, length(first_field) - 2), lit('""'), lit('"')
    )
    reads_as_null = arrays_overlap(quoted_fields, lit(['""', f'"{csv.NULL_TOKEN}"']))
    return records.select(
        "table_name",
        key.alias("key_value"),
        "record",
        reads_as_null.alias("reads_as_null"),
    )


def _write_csv(
    df: DataFrame, name: str, landing: str, file_records: int, is_empty: bool
) -> None:
    """Write a table as CSV, prepending the header to the first record of each file.

    Uses the text writer because Spark's CSV writer would also quote the NULL token.
    """
    header = csv.build_header(BASE_TABLES[name])
    record = csv.record(BASE_TABLES[name])
    row_number = monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)
    lines = df.select(
        concat_ws("\r\n", when(row_number % file_records == 0, header), record)
    )
    if is_empty:
        lines = literal_rows(df.sparkSession, [[header]], "line string")
    writer = lines.write.option("maxRecordsPerFile", file_records)
    writer.text(delivery.table_folder(landing, name), lineSep="\r\n")


def _read_exported_records(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """Read a table's exported CSV records as raw text, skipping headers.

    Files are read whole because record boundaries depend on quoting. Their size is bounded.
    """
    file_contents = spark.read.text(
        delivery.table_folder(landing, name), wholetext=True
    )
    records = regexp_extract_all("value", lit('((?:[^"\\r]++|"[^"]*+")++)\\r\\n'), 1)
    numbered = file_contents.select(posexplode(records).alias("number", "record"))
    return numbered.filter("number > 0").select(lit(name).alias("table_name"), "record")
