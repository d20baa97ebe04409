"""Load tables unchanged from Parquet, or from CSV deliveries with invalid records quarantined.

The CSV jobs read the files under `landing`. If it is not given, they first restore the files from
the source's `import_lines` table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from lendlake.operators.changes import build_upsert_columns
from lendlake.operators.constraints import violates_limits, foreign_key_violations
from lendlake.operators.joins import join_aggregates
from lendlake.schema import BASE_TABLES, PRIMARY_KEYS, TEXT
from lendlake.session import in_parallel, union_all
from lendlake.sources import Source, Tables, Warehouse, catalog, delivery, files, load
from lendlake.sources.scratch import materialize
from lendlake.sources.warehouse import Draft

MALFORMED = "malformed"
BAD_VALUE = "bad_value"
CONFLICTING = "conflicting"
REPEATED, LOADED = "repeated", "loaded"
RECORD_STATUSES = (MALFORMED, BAD_VALUE, CONFLICTING, REPEATED, LOADED)


def publish_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    namespace: str | None = None,
    loan_buckets: int | None = None,
) -> DataFrame:
    """Copy the six base tables to a namespace and return statistics for each written table.

    With `loan_buckets`, loans and returns are bucketed by loan ID, so reports on the namespace
    join them without a shuffle. Omit it if returns are heavily skewed to one loan ID or to null.
    """
    tables = load(spark, source, whole=True)
    namespace = catalog.create_namespace(spark, namespace, output)

    def publish_table(name: str) -> DataFrame:
        df = tables[name]
        should_bucket = loan_buckets and "issued_id" in df.columns
        bucket_spec = (loan_buckets, "issued_id") if should_bucket else None
        return _describe(
            name, catalog.create_table_as(df, f"{namespace}.{name}", bucket_spec)
        )

    return union_all(
        in_parallel(spark, [partial(publish_table, name) for name in BASE_TABLES])
    )


def _describe(name: str, df: DataFrame) -> DataFrame:
    string_columns = [field.name for field in df.schema if field.dataType == TEXT]
    column_count = len(df.columns)
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        lit(column_count).cast("long").alias("column_count"),
        (count("*") * column_count - sum(map(count, df.columns))).alias("null_cells"),
        sum(zeroifnull(F.sum(length(column))) for column in string_columns).alias(
            "text_chars"
        ),
    )


def store_records(
    draft: Draft, records: DataFrame, table: str, columns: list[str]
) -> None:
    """Append well-formed records to `table` and quarantine the raw text of malformed records."""
    quarantine_table = f"{table}_quarantine"
    is_malformed = col("malformed")
    draft.distribute(
        records.withColumn("line", when(is_malformed, col("line"))),
        when(is_malformed, quarantine_table).otherwise(table),
        {table: columns, quarantine_table: ["file_name", "line"]},
    )


def ingest_loans_csv(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    landing: str | None = None,
) -> DataFrame:
    """Ingest loan CSV files into the typed table `delivered_loans` without validating keys.

    Malformed records are written to `delivered_loans_quarantine`. A rerun overwrites both tables.
    """
    landing = landing or _restore_landing_files(spark, source, "issued_status")
    warehouse = Warehouse(spark, output)
    with warehouse.release() as draft:
        draft.discard("delivered_loans", "delivered_loans_quarantine")
        records = delivery.read_landing_records(spark, landing, "issued_status")
        store_records(
            draft, records, "delivered_loans", BASE_TABLES["issued_status"].names
        )
    return warehouse.read("delivered_loans")


def classify_records(records: DataFrame, table: str) -> DataFrame:
    """Deduplicate a base table's incoming records, adding a `copies` count and a `verdict`.

    The first matching verdict applies: `malformed`; `bad_value` for a missing key or a value that
    is too long; `conflicting` if another valid record has the same key; otherwise `loaded`. Only
    malformed records keep their `file_name` and raw `line`; the rest keep their parsed values.
    """
    key = PRIMARY_KEYS[table]
    columns = BASE_TABLES[table].names
    is_malformed = col("malformed")
    validation_error = when(is_malformed, MALFORMED).when(
        violates_limits(table), BAD_VALUE
    )
    deduplicated = materialize(
        records.groupBy(
            *(when(~is_malformed, col(name)).alias(name) for name in columns),
            *(
                when(is_malformed, col(name)).alias(name)
                for name in ("file_name", "line")
            ),
            validation_error.alias("fault"),
        ).agg(count("*").alias("copies"))
    )
    conflicts = (
        deduplicated.filter(col("fault").isNull())
        .groupBy(key)
        .agg(when(count("*") > 1, CONFLICTING).alias("conflict"))
        .dropna()
    )
    return (
        join_aggregates(deduplicated, conflicts, key, "left")
        .withColumn("verdict", coalesce("fault", "conflict", lit(LOADED)))
        .drop("fault", "conflict")
    )


def accepted(classified: DataFrame, table: str) -> DataFrame:
    return classified.filter(col("verdict") == LOADED).select(*BASE_TABLES[table].names)


def get_rejected_records(classified: DataFrame) -> DataFrame:
    """Return rejected records, including duplicates of loaded records, marked as `repeated`."""
    is_loaded = col("verdict") == LOADED
    return classified.withColumns(
        {
            "copies": col("copies") - is_loaded.cast("long"),
            "verdict": when(is_loaded, REPEATED).otherwise(col("verdict")),
        }
    ).filter(col("copies") > 0)


def import_csv_delivery(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Import the six base tables from a CSV delivery and return record counts by verdict.

    Rejected records are written to `NAME_quarantine` with their verdict. Orphans are loaded and
    listed in `foreign_key_violations`. All tables are committed atomically, and reruns on the same
    `output` are idempotent. Each delivery requires its own `output`.
    """
    warehouse = Warehouse(spark, output)
    warehouse.pin(delivery=files.qualify_path(spark, landing or source))
    if not warehouse.has("import_summary"):
        landing = landing or _restore_landing_files(spark, source, *BASE_TABLES)
        with warehouse.release() as draft:
            tasks = [
                partial(_import_table, draft, landing, name) for name in BASE_TABLES
            ]
            tables, counts = zip(*in_parallel(spark, tasks), strict=True)
            loaded = Tables.of(**dict(zip(BASE_TABLES, tables, strict=True)))
            draft.replace_all(
                foreign_key_violations=foreign_key_violations(loaded),
                import_summary=union_all(counts),
            )
    catalog.register_tables(warehouse, BASE_TABLES, namespace)
    return warehouse.read("import_summary")


def _import_table(draft: Draft, landing: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Write one table and its quarantine table; return the loaded table and its summary row."""
    classified = classify_records(
        delivery.read_landing_records(draft.spark, landing, name), name
    )
    loaded, rejected = draft.replace_all(
        **{
            name: accepted(classified, name),
            f"{name}_quarantine": get_rejected_records(classified),
        }
    )
    verdict = col("verdict")
    copies = col("copies")
    records = rejected.select(verdict, copies).union(loaded.select(lit(LOADED), lit(1)))
    return loaded, records.agg(
        lit(name).alias("table_name"),
        zeroifnull(F.sum(copies)).alias("records"),
        *(
            zeroifnull(F.sum(when(verdict == status, copies))).alias(status)
            for status in RECORD_STATUSES
        ),
    )


def merge_member_delivery(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    landing: str | None = None,
) -> DataFrame:
    """Upsert member CSV files into `members` and return each member with its merge `action`.

    An accepted record adds a member (`inserted`) or overwrites the stored values (`updated`, or
    `confirmed` if unchanged); other members are `untouched`. Rejected records are written to
    `members_quarantine` with their verdict. Columns absent from the files keep their values.
    """
    landing = landing or _restore_landing_files(spark, source, "members")
    classified = classify_records(
        delivery.read_landing_records(spark, landing, "members"), "members"
    )
    key, *value_columns = BASE_TABLES["members"].names
    old, new = col("old"), col("new")
    with Warehouse(spark, output, source).release() as draft:
        target = draft.tables.members
        upsert_columns = build_upsert_columns(target, value_columns, new.isNotNull())
        action = (
            when(new.isNull(), "untouched")
            .when(old.isNull(), "inserted")
            .when(old == struct(key, *upsert_columns), "confirmed")
            .otherwise("updated")
        )
        updates = accepted(classified, "members").select(
            key, struct(*value_columns).alias("new")
        )
        merged = (
            target.select(key, struct("*").alias("old"))
            .join(updates, key, "full")
            .select(key, *upsert_columns, action.alias("action"))
        )
        members, _ = in_parallel(
            spark,
            [
                lambda: draft.replace("members", merged, remarks=["action"]),
                lambda: draft.replace(
                    "members_quarantine", get_rejected_records(classified)
                ),
            ],
        )
    return members


def _restore_landing_files(spark: SparkSession, source: Source, *tables: str) -> str:
    return delivery.restore_files(load(spark, source)["import_lines"], tables)
