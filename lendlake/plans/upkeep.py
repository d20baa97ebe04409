"""Maintenance jobs that reconcile, backfill and archive the base tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    zeroifnull,
)

from lendlake.functions.dates import month_start
from lendlake.functions.text import too_long
from lendlake.operators.joins import never_broadcast
from lendlake.operators.loans import with_returns
from lendlake.policy import AVAILABLE, ON_LOAN
from lendlake.schema import MAX_DETAIL_LENGTH, RETURN_DETAILS
from lendlake.session import in_parallel, union_all
from lendlake.sources.scratch import materialize
from lendlake.sources.warehouse import Draft, Warehouse

# Maps each table that has an archive to its date column.
_ARCHIVE_DATE_COLUMNS = {"issued_status": "issued_date", "return_status": "return_date"}


def sync_book_status(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Recompute each book's availability from its loans and returns, and flag the changes.

    Books with no loans keep their current status.
    """
    with Warehouse(spark, output, source).release() as draft:
        return sync_status(draft)


def sync_status(draft: Draft) -> DataFrame:
    """Write `books` with statuses derived from loans, and return the old and new statuses."""
    tables = draft.tables
    open_loan_counts = (
        with_returns(tables.loans, tables.returns)
        .groupBy(col("issued_book_isbn").alias("isbn"))
        .agg(count_if(col("return_count") == 0).alias("open_loans"))
    )
    open_loans = col("open_loans")
    status = col("status")
    new_status = (
        when(open_loans > 0, ON_LOAN).when(open_loans == 0, AVAILABLE).otherwise(status)
    )
    synced = tables.books.join(open_loan_counts, "isbn", "left").withColumns(
        {
            "old_status": status,
            "status": new_status,
            "open_loans": zeroifnull(open_loans),
        }
    )
    books = draft.replace("books", synced, remarks=["old_status", "open_loans"])
    has_changed = ~status.eqNullSafe(col("old_status"))
    return books.select(
        "isbn",
        "old_status",
        status.alias("new_status"),
        "open_loans",
        has_changed.alias("changed"),
    )


def fill_return_details(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Backfill each return's missing book name and ISBN from its loan.

    A value over the length limit is not truncated; the column stays null and `too_long` is set.
    """
    filled_columns, any_overflow = {}, lit(False)
    for return_column, loan_column in RETURN_DETAILS.items():
        overflow = col(return_column).isNull() & too_long(
            loan_column, MAX_DETAIL_LENGTH
        )
        filled_columns[return_column] = when(
            ~overflow, coalesce(return_column, loan_column)
        )
        any_overflow |= overflow

    with Warehouse(spark, output, source).release() as draft:
        returns = draft.tables.returns
        loans = draft.tables.loans.select("issued_id", *RETURN_DETAILS.values())
        backfilled = (
            returns.join(never_broadcast(loans), "issued_id", "left")
            .withColumns({**filled_columns, "too_long": any_overflow})
            .select(*returns.columns, "too_long")
        )
        return draft.replace("return_status", backfilled, remarks=["too_long"])


def archive_closed_loans(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    before: date = date(2023, 11, 15),
) -> DataFrame:
    """Move old closed loans and their returns to `NAME_archive`, and count all rows by month.

    A loan is archived if it has returns and all of them are dated before `before`. The two archive
    tables and two live tables are published atomically once all four are written, so a reader or
    a restarted job sees every row exactly once.
    """
    warehouse = Warehouse(spark, output, source)
    with warehouse.release() as draft:
        is_before_cutoff = (col("return_date") < before).eqNullSafe(True)
        closed_loans = materialize(
            draft.tables.returns.groupBy("issued_id")
            .agg(bool_and(is_before_cutoff).alias("closed"))
            .filter("closed")
            .join(never_broadcast(draft.tables.loans), "issued_id", "left_semi")
        )

        def archive_closed_rows(table_name: str) -> None:
            df = draft.tables[table_name]
            archive_name = f"{table_name}_archive"
            draft.distribute(
                df.join(never_broadcast(closed_loans), "issued_id", "left"),
                when(col("closed"), archive_name).otherwise(table_name),
                {archive_name: df.columns, table_name: df.columns},
            )

        draft.discard(*_ARCHIVE_DATE_COLUMNS)
        in_parallel(
            spark,
            [
                partial(archive_closed_rows, table_name)
                for table_name in _ARCHIVE_DATE_COLUMNS
            ],
        )

    row_months = union_all(
        warehouse.read(stored_name).select(
            lit(table_name).alias("table_name"),
            lit(tier).alias("place"),
            month_start(date_column).alias("month"),
        )
        for table_name, date_column in _ARCHIVE_DATE_COLUMNS.items()
        for tier, stored_name in (
            ("archive", f"{table_name}_archive"),
            ("live", table_name),
        )
    )
    return row_months.groupBy(*row_months.columns).agg(count("*").alias("row_count"))
