"""Filter loans and enrich them with return, branch, book and damage data.

Returns and damage reports are reduced to one row per loan before the join, so duplicates cause
neither row fan-out nor task skew. No join here uses a broadcast hint: every table except `branch`
grows, so Spark decides whether to broadcast from runtime sizes and otherwise splits skewed keys.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lendlake.functions.dates import to_calendar_date, days_between
from lendlake.operators.joins import distinct_keys, never_broadcast
from lendlake.sources.tables import Tables


def is_past_due(as_of: date, loan_days: int) -> Column:
    """Check whether a loan is more than `loan_days` old, in a form that allows filter pushdown."""
    return col("issued_date") < to_calendar_date(as_of) - timedelta(loan_days)


def days_kept() -> Column:
    """Compute the days from a loan's issue date to its earliest return date; see `with_returns`."""
    return days_between("issued_date", "return_date")


def open_loans(tables: Tables) -> DataFrame:
    """Select the loans with no matching return record."""
    returned_ids = never_broadcast(distinct_keys(tables.returns, "issued_id"))
    return tables.loans.join(returned_ids, "issued_id", "left_anti")


def overdue_loans(tables: Tables, as_of: date, loan_days: int) -> DataFrame:
    """Select the open loans that are more than `loan_days` old and add their `age` in days."""
    overdue = open_loans(tables).filter(is_past_due(as_of, loan_days))
    return overdue.withColumn("age", days_between("issued_date", as_of))


def with_returns(loans: DataFrame, returns: DataFrame) -> DataFrame:
    """Add `return_count` and the earliest non-null `return_date` to each loan."""
    return_stats = (
        returns.filter(col("issued_id").isNotNull())
        .groupBy("issued_id")
        .agg(
            count("*").alias("return_count"), F.min("return_date").alias("return_date")
        )
    )
    return loans.join(never_broadcast(return_stats), "issued_id", "left").fillna(
        {"return_count": 0}
    )


def with_damage(loans: DataFrame, damage_reports: DataFrame) -> DataFrame:
    """Add a `damaged` flag that is true if any damage report references the loan."""
    damage_flags = distinct_keys(damage_reports, "issued_id").withColumn(
        "damaged", lit(True)
    )
    return loans.join(damage_flags, "issued_id", "left").fillna({"damaged": False})


def with_book(
    loans: DataFrame, books: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join book columns onto each loan. By default, loans with no matching book are dropped."""
    book_lookup = books.select(col("isbn").alias("issued_book_isbn"), *columns)
    return loans.join(book_lookup, "issued_book_isbn", how)


def with_member(
    loans: DataFrame, members: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join member columns onto each loan. By default, loans with no matching member are dropped."""
    member_lookup = members.select(col("member_id").alias("issued_member_id"), *columns)
    return loans.join(member_lookup, "issued_member_id", how)


def with_branch_id(loans: DataFrame, employees: DataFrame) -> DataFrame:
    """Add the issuing employee's `branch_id` to each loan, or null if no employee matches."""
    employee_branches = employees.select(
        col("emp_id").alias("issued_emp_id"), "branch_id"
    )
    return loans.join(employee_branches, "issued_emp_id", "left")


def filter_to_known_branches(loans: DataFrame, tables: Tables) -> DataFrame:
    """Keep the loans issued by an employee of an existing branch, and add its `branch_id`."""
    valid_employees = tables.employees.join(tables.branch, "branch_id", "left_semi")
    return loans.join(
        valid_employees.select(col("emp_id").alias("issued_emp_id"), "branch_id"),
        "issued_emp_id",
    )


def frequent_values(loans: DataFrame, column: str, threshold: int) -> DataFrame:
    """Return the values of `column`, including null, that occur in more than `threshold` loans."""
    counts = loans.groupBy(column).agg(count("*").alias("number_of_books_issued"))
    return counts.filter(col("number_of_books_issued") > threshold)
