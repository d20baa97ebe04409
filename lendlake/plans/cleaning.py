"""Clean the base tables and restore referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from lendlake.operators.constraints import (
    foreign_key_violations,
    with_foreign_key_violations,
)
from lendlake.plans import edits, repairs, upkeep
from lendlake.policy import DAMAGED
from lendlake.schema import PRIMARY_KEYS
from lendlake.session import union_all
from lendlake.sources.rules import enforce
from lendlake.sources.scratch import scratch_scope
from lendlake.sources.warehouse import Draft, Warehouse

_LOG_TABLE = "cleaning_log"


def clean_lending_database(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Repair records where possible, quarantine the remaining orphans, and log every changed row.

    Loan foreign keys are `repaired`, duplicate loans are `merged` and their returns `repointed`,
    returns are graded (`damaged`), and book status is recomputed from loans (`reflagged`). Rows
    that still violate a foreign key are then `quarantined` in `NAME_orphans`, cascading to their
    child rows. No records are lost. All tables are published atomically once a strict check finds
    no orphans. The job is idempotent: a rerun with the same `output` only returns the log.
    """
    warehouse = Warehouse(spark, output, source)
    if not warehouse.has(_LOG_TABLE):
        with scratch_scope(spark), warehouse.release() as draft:
            log_entries = [*_repair_records(draft), *_quarantine_orphans(draft)]
            enforce(foreign_key_violations(draft.tables), "foreign keys")
            draft.replace_all(
                branch=draft.tables.branch, **{_LOG_TABLE: union_all(log_entries)}
            )
    return warehouse.read(_LOG_TABLE)


def _repair_records(draft: Draft) -> list[DataFrame]:
    repaired_loans = repairs.repair_references(draft).dropDuplicates(["issued_id"])
    draft.settle()
    merged_loans = repairs.merge_duplicates(draft)
    repointed_returns = draft.tables.returns.join(
        merged_loans, "issued_id", "left_semi"
    )
    draft.settle()
    damaged_returns = edits.set_grades(draft).filter(col("book_quality") == DAMAGED)
    draft.settle()
    updated_books = upkeep.sync_status(draft).filter("changed")
    return [
        _build_log_entries("issued_status", repaired_loans, "repaired"),
        _build_log_entries("issued_status", merged_loans, "merged"),
        _build_log_entries("return_status", repointed_returns, "repointed"),
        _build_log_entries("return_status", damaged_returns, "damaged"),
        _build_log_entries("books", updated_books, "reflagged"),
    ]


def _quarantine_orphans(draft: Draft) -> list[DataFrame]:
    log_entries = []
    for table in ("employees", "issued_status", "return_status"):
        df = draft.tables[table]
        quarantine_table = f"{table}_orphans"
        checked_df = with_foreign_key_violations(
            df, table, draft.tables, "broken_references"
        )
        draft.discard(table, quarantine_table)
        draft.distribute(
            checked_df,
            when(isnull("broken_references"), table).otherwise(quarantine_table),
            {table: df.columns, quarantine_table: checked_df.columns},
        )
        draft.settle()
        log_entries.append(
            _build_log_entries(table, draft.tables[quarantine_table], "quarantined")
        )
    return log_entries


def _build_log_entries(table: str, df: DataFrame, action: str) -> DataFrame:
    log_df = df.select(lit(table), PRIMARY_KEYS[table], lit(action))
    return log_df.toDF("table_name", "key_value", "action")
