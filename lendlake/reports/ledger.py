"""Loan ledger: a denormalized table with one row per loan, used by downstream reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, date_format, lit, when

from lendlake.functions.dates import first_day_within_months
from lendlake.operators import loans as facts
from lendlake.policy import AS_OF, LOAN_DAYS
from lendlake.sources import Source, Tables, Warehouse, load


def ledger_rows(tables: Tables, as_of: date, loan_days: int = LOAN_DAYS) -> DataFrame:
    """Build one row per loan with member, book, branch, due date, first return, state and damage."""
    loans = facts.with_returns(tables.loans, tables.returns)
    loans = facts.with_damage(loans, tables["damage_reports"])
    loans = facts.with_branch_id(loans, tables.employees)
    loans = facts.with_book(loans, tables.books, "category", "rental_price", how="left")
    loans = facts.with_member(loans, tables.members, "member_name", how="left")
    state = (
        when(col("return_count") > 0, "returned")
        .when(facts.is_past_due(as_of, loan_days), "overdue")
        .otherwise("open")
    )
    return loans.select(
        "issued_id",
        "issued_date",
        "issued_member_id",
        "issued_book_isbn",
        "member_name",
        "category",
        "rental_price",
        "branch_id",
        date_add("issued_date", loan_days).alias("due_date"),
        "return_count",
        "return_date",
        facts.days_kept().alias("days_kept"),
        state.alias("state"),
        "damaged",
    )


def loan_ledger(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    as_of: date = AS_OF,
    loan_days: int = LOAN_DAYS,
    month: date | None = None,
) -> DataFrame:
    """Publish the ledger partitioned by issue month, with null issue dates under `undated`.

    If `month` is set to any date in a month, only that month's loans are read and only its
    partition is overwritten.
    """
    tables = load(spark, source)
    if month:
        month_start, next_month = (
            first_day_within_months(month, offset) for offset in (0, -1)
        )
        in_month = (col("issued_date") >= month_start) & (
            col("issued_date") < next_month
        )
        tables = tables.replacing(issued_status=tables.loans.filter(in_month))
    ledger = ledger_rows(tables, as_of, loan_days)
    partition_cols = {
        "issue_month": coalesce(date_format("issued_date", "yyyy-MM"), lit("undated"))
    }
    warehouse = Warehouse(spark, output)
    with warehouse.release() as txn:
        if month:
            txn.replace_parts(
                "loan_ledger",
                ledger,
                partition_cols,
                lambda value: value == f"{month:%Y-%m}",
            )
        else:
            txn.discard("loan_ledger")
            txn.append_parts("loan_ledger", ledger, partition_cols)
    return warehouse.read("loan_ledger")
