"""Persist table constraints and validate incoming rows against them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from lendlake.functions.text import too_long
from lendlake.operators.changes import conform_to_schema
from lendlake.operators.joins import distinct_keys, flag_matching_keys, join_aggregates
from lendlake.plans.database import store_base_tables
from lendlake.plans.edits import with_quality
from lendlake.schema import (
    BASE_RULES,
    PRIMARY_KEYS,
    QUALITY_LIMIT,
    ForeignKey,
    Limit,
    UniqueKey,
)
from lendlake.session import union_all
from lendlake.sources.scratch import materialize
from lendlake.sources.warehouse import Draft, Warehouse


def enforce_stored_constraints(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store the base tables with their constraints, ingest the logs, and return the violations.

    New books are ingested first, then loans, then returns, so each batch can reference earlier
    ones. Book availability is not checked. Batches already ingested are skipped on restart.
    """
    warehouse = Warehouse(spark, output, source)
    if "offered" not in warehouse.marks:
        with warehouse.release() as draft:
            store_with_rules(draft)
            draft.marks["offered"] = []

    logs = warehouse.tables
    request_date = col("requested_at").cast("date")
    batches = {
        "books": logs["book_changes"].filter(col("op") == "insert"),
        "issued_status": logs["issue_requests"].withColumn("issued_date", request_date),
        "return_status": logs["return_requests"].withColumn(
            "return_date", request_date
        ),
    }
    warehouse = Warehouse.reopen(spark, warehouse.location)
    for table, batch in batches.items():
        if table not in warehouse.marks["offered"]:
            with warehouse.release() as draft:
                append_or_quarantine(draft, table, batch)
                draft.marks["offered"] = [*draft.marks["offered"], table]
    return union_all(
        warehouse.read(f"{table}_refused").select(
            lit(table).alias("table_name"), "seq", inline("violations")
        )
        for table in batches
    )


def store_with_rules(draft: Draft) -> None:
    """Store the base tables with their key and column constraints, retaining any invalid rows."""
    store_base_tables(draft)
    draft.append("return_status", with_quality(draft.tables.returns).limit(0))
    draft.require(*BASE_RULES, QUALITY_LIMIT)


def append_or_quarantine(draft: Draft, table: str, batch: DataFrame) -> None:
    """Append rows that satisfy the stored constraints and quarantine the rest in `TABLE_refused`.

    Rows carry a sequence number, `seq`, and may be duplicated; other columns are matched by name.
    `violations` lists each `(column_name, violation, value)` of a rejected row. A key counts as a
    duplicate if any row with a lower `seq` has it, even if that row is itself rejected.
    """
    schema = draft.tables[table].schema
    projected = batch.select(
        "seq", *(name for name in schema.names if name in batch.columns)
    )
    df = incoming = materialize(
        conform_to_schema(
            projected.distinct(), StructType([*schema]).add("seq", "long")
        )
    )
    checks = []

    def filter_to_batch_keys(values: DataFrame, column: str) -> DataFrame:
        return values.toDF(column).join(
            distinct_keys(incoming, column), column, "left_semi"
        )

    for rule in (rule for rule in draft.warehouse.rules if rule.table == table):
        column, flag = rule.column, f"found_{len(checks)}"
        is_not_null = col(column).isNotNull()
        match rule:
            case Limit(max_length=max_length, required=required):
                checks.append(
                    _build_violation(~is_not_null & required, column, "missing")
                )
                checks.append(
                    _build_violation(too_long(column, max_length), column, "too_long")
                )
            case UniqueKey():
                min_seqs = incoming.groupBy(column).agg(
                    F.min("seq").alias(f"first_{flag}")
                )
                existing_keys = filter_to_batch_keys(
                    draft.tables[table].select(column), column
                )
                df = join_aggregates(
                    df,
                    flag_matching_keys(min_seqs, existing_keys, column, flag),
                    column,
                )
                is_duplicate = col(flag) | (col("seq") > col(f"first_{flag}"))
                checks.append(
                    _build_violation(is_not_null & is_duplicate, column, "duplicate")
                )
            case ForeignKey(parent=parent):
                parent_keys = filter_to_batch_keys(
                    draft.tables[parent].select(PRIMARY_KEYS[parent]), column
                )
                df = flag_matching_keys(df, parent_keys, column, flag)
                checks.append(
                    _build_violation(is_not_null & ~col(flag), column, "orphan")
                )

    quarantine_table = f"{table}_refused"
    violations = array_compact(array(_build_violation(lit(False), "seq", ""), *checks))
    draft.distribute(
        df.select(*incoming.columns, violations.alias("violations")),
        when(size("violations") > 0, quarantine_table).otherwise(table),
        {table: schema.names, quarantine_table: ["seq", *schema.names, "violations"]},
    )


def _build_violation(condition: Column, column: str, violation: str) -> Column:
    value = col(column).cast("string").alias("value")
    labels = lit(column).alias("column_name"), lit(violation).alias("violation")
    return when(condition, struct(*labels, value))
