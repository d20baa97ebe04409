"""Persist the lending database to a single location for reuse across Spark sessions."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    unix_date,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StructField

from lendlake.policy import AS_OF, DAILY_FINE
from lendlake.reports.branches import performance_figures
from lendlake.reports.catalogue import books_priced_above, issue_counts
from lendlake.reports.members import find_recent_borrowers
from lendlake.reports.overdue import fines_per_member, overdue_details
from lendlake.schema import BASE_TABLES, DAY, TEXT
from lendlake.session import union_all
from lendlake.sources.warehouse import Draft, Warehouse

REPORTS = (
    "book_issue_summary",
    "expensive_books",
    "branch_performance",
    "active_members",
    "overdue_loan_details",
)


def store_base_tables(draft: Draft) -> None:
    """Copy the six base tables into the warehouse so it no longer depends on its source."""
    draft.copy(*BASE_TABLES)
    draft.settle()


def store_reports(draft: Draft, as_of: date) -> None:
    """Build and store the five standard reports from the draft's current tables."""
    tables = draft.tables
    draft.replace_all(
        book_issue_summary=issue_counts(tables),
        expensive_books=books_priced_above(tables),
        branch_performance=performance_figures(tables),
        active_members=find_recent_borrowers(tables, as_of),
        overdue_loan_details=overdue_details(tables, as_of),
    )


def store_database(warehouse: Warehouse, as_of: date = AS_OF) -> str:
    """Commit the base tables and standard reports atomically, and return their location."""
    with warehouse.release() as draft:
        store_base_tables(draft)
        store_reports(draft, as_of)
    return warehouse.location


def charge_stored_fines(
    spark: SparkSession, source: str, *, as_of: date, rate: Decimal = DAILY_FINE
) -> DataFrame:
    """Add `member_fines` to a stored database and return summary statistics for every column.

    Fines are computed only from the stored `overdue_loan_details`, aged to `as_of`; loans that
    became overdue after that report are not charged. A column's `total` sums its numeric values,
    string lengths or days since the Unix epoch, so two copies of a database can be reconciled.
    """
    warehouse = Warehouse.reopen(spark, source)
    with warehouse.release() as draft:
        details = draft.tables["overdue_loan_details"]
        draft.replace("member_fines", fines_per_member(details, as_of, rate))
    names = (*BASE_TABLES, *REPORTS, "member_fines")
    return union_all(_column_summary(name, warehouse.read(name)) for name in names)


def reopen_stored_database(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    as_of: date = AS_OF,
    fines_as_of: date = date(2025, 2, 1),
) -> DataFrame:
    """Store the database, then run `charge_stored_fines` using only its location."""
    location = store_database(Warehouse(spark, output, source), as_of)
    return charge_stored_fines(spark, location, as_of=fines_as_of)


def _column_summary(name: str, df: DataFrame) -> DataFrame:
    def build_stats(position: int, field: StructField) -> Column:
        return struct(
            lit(field.name).alias("column_name"),
            lit(position).cast("long").alias("position"),
            count("*").alias("row_count"),
            count(field.name).alias("filled"),
            zeroifnull(F.sum(_numeric_or_null(field).cast("decimal(38,2)"))).alias(
                "total"
            ),
        )

    column_stats = array(
        *(
            build_stats(*indexed_field)
            for indexed_field in enumerate(df.schema, start=1)
        )
    )
    summary = df.agg(column_stats.alias("columns"))
    return summary.select(lit(name).alias("table_name"), inline("columns"))


def _numeric_or_null(field: StructField) -> Column:
    if field.dataType == TEXT:
        return length(field.name)
    if field.dataType == DAY:
        return unix_date(field.name)
    return col(field.name) if isinstance(field.dataType, NumericType) else lit(None)
