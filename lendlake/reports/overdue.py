"""Reports on open loans, late returns and the fines they incur.

Overdue days are counted in two ways. `overdue_members`, `overdue_loan_details` and `member_fines`
count all days since issue; the other reports count only the days past the due date.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from lendlake.functions.dates import to_calendar_date, days_between
from lendlake.functions.money import calculate_fine
from lendlake.operators.joins import never_broadcast
from lendlake.operators.loans import (
    days_kept,
    open_loans,
    overdue_loans,
    is_past_due,
    with_branch_id,
    with_member,
    with_returns,
)
from lendlake.policy import AS_OF, DAILY_FINE, LOAN_DAYS
from lendlake.sources import Source, Tables, load
from lendlake.sources.catalog import snapshot

_REMINDER_COLUMNS = (
    "issued_member_id",
    "member_name",
    "issued_book_name",
    "issued_date",
)


def unreturned_books(spark: SparkSession, source: Source) -> DataFrame:
    """List the book title of each loan with no return, without deduplicating titles."""
    title = col("issued_book_name").alias("books_not_yet_returned")
    return open_loans(load(spark, source)).select(title)


def _reminders(tables: Tables, as_of: date, loan_days: int) -> DataFrame:
    return with_member(
        overdue_loans(tables, as_of, loan_days), tables.members, "member_name"
    )


def overdue_members(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    loan_days: int = LOAN_DAYS,
) -> DataFrame:
    """List each overdue loan of a known member, with the total days since issue."""
    reminders = _reminders(load(spark, source), as_of, loan_days)
    return reminders.select(*_REMINDER_COLUMNS, col("age").alias("days_overdue"))


def overdue_past_due(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    loan_days: int = LOAN_DAYS,
) -> DataFrame:
    """List each overdue loan of a known member, with the days past its due date."""
    reminders = _reminders(load(spark, source), as_of, loan_days)
    return reminders.select(
        *_REMINDER_COLUMNS, (col("age") - loan_days).alias("days_past_due")
    )


def overdue_details(
    tables: Tables, as_of: date, loan_days: int = LOAN_DAYS
) -> DataFrame:
    """Return each overdue loan's member ID, title, issue date and age, even for unknown members."""
    return overdue_loans(tables, as_of, loan_days).select(
        "issued_member_id",
        "issued_book_name",
        "issued_date",
        col("age").alias("days_overdue"),
    )


def overdue_loan_details(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    namespace: str | None = None,
    as_of: date = AS_OF,
    loan_days: int = LOAN_DAYS,
) -> DataFrame:
    """Save a snapshot of the open loans that are past due."""
    details = overdue_details(load(spark, source), as_of, loan_days)
    return snapshot(details, "overdue_loan_details", namespace, output)


def fines_per_member(
    details: DataFrame, as_of: date, rate: Decimal = DAILY_FINE
) -> DataFrame:
    """Aggregate overdue loan counts and fines per member, charging for every day since issue.

    Loans with a null title are fined but not counted. Loan ages are recomputed from `as_of`, so an
    older snapshot still gives current fines.
    """
    return details.groupBy("issued_member_id").agg(
        count("issued_book_name").alias("number"),
        calculate_fine(F.sum(days_between("issued_date", as_of)), rate).alias(
            "total_fine"
        ),
    )


def member_fines(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    namespace: str | None = None,
    as_of: date = AS_OF,
    loan_days: int = LOAN_DAYS,
    rate: Decimal = DAILY_FINE,
    stored_details: bool = False,
) -> DataFrame:
    """Save the overdue loans, then aggregate overdue books and fines per member from that table.

    With `stored_details`, skip the write and read `overdue_loan_details` from the source instead.
    """
    if stored_details:
        return fines_per_member(
            load(spark, source)["overdue_loan_details"], as_of, rate
        )
    details = overdue_loan_details(
        spark, source, output, namespace=namespace, as_of=as_of, loan_days=loan_days
    )
    return fines_per_member(details, as_of, rate)


def member_fine_statement(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    namespace: str | None = None,
    as_of: date = AS_OF,
    loan_days: int = LOAN_DAYS,
    rate: Decimal = DAILY_FINE,
) -> DataFrame:
    """Save the overdue count, total fine and total loan count of each member with overdue books."""
    tables = load(spark, source)
    is_overdue = (col("return_count") == 0) & is_past_due(as_of, loan_days)
    days_late = when(is_overdue, days_between("issued_date", as_of) - loan_days)
    statement = (
        with_returns(tables.loans, tables.returns)
        .groupBy("issued_member_id")
        .agg(
            count(days_late).alias("overdue_books"),
            calculate_fine(F.sum(days_late), rate).alias("total_fine"),
            count("*").alias("books_issued"),
        )
        .filter(col("overdue_books") > 0)
    )
    return snapshot(statement, "member_fine_statement", namespace, output)


def late_return_fines(
    spark: SparkSession,
    source: Source,
    *,
    loan_days: int = LOAN_DAYS,
    rate: Decimal = DAILY_FINE,
) -> DataFrame:
    """Compute each member's fines for late returns, which the open-loan reports do not cover."""
    tables = load(spark, source)
    days_late = when(days_kept() > loan_days, days_kept() - loan_days)
    return (
        with_returns(tables.loans, tables.returns)
        .filter(days_kept() >= 0)
        .groupBy("issued_member_id")
        .agg(
            count("*").alias("returned_loans"),
            count(days_late).alias("late_loans"),
            F.sum(days_late).alias("days_late"),
        )
        .filter(col("late_loans") > 0)
        .withColumn("total_fine", calculate_fine(col("days_late"), rate))
    )


def overdue_aging(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    loan_days: int = LOAN_DAYS,
    rate: Decimal = DAILY_FINE,
    later_bands: Sequence[int] = (61, 91, 181, 366),
) -> DataFrame:
    """Aggregate overdue loans, borrowers and fines by branch and loan age band.

    Each band is labeled with its lower bound. The first band starts on the first overdue day.
    """
    tables = load(spark, source)
    age = col("age")
    matched_bounds = (
        when(age >= lower_bound, lower_bound) for lower_bound in later_bands
    )
    age_band = array_max(array(lit(loan_days + 1), *matched_bounds))
    return (
        with_branch_id(overdue_loans(tables, as_of, loan_days), tables.employees)
        .groupBy("branch_id", age_band.cast("long").alias("age_from"))
        .agg(
            count("*").alias("loans"),
            count_distinct("issued_member_id").alias("borrowers"),
            calculate_fine(F.sum(age - loan_days), rate).alias("fines"),
        )
    )


def overdue_list_changes(
    spark: SparkSession,
    source: Source,
    *,
    since: date = date(2024, 10, 15),
    as_of: date = AS_OF,
    loan_days: int = LOAN_DAYS,
) -> DataFrame:
    """List the loans that entered (`new`) or left (`cleared`) the overdue list between two dates.

    A return takes effect on its return date. A return with a null date applies to all dates.
    """
    if to_calendar_date(since) > to_calendar_date(as_of):
        raise ValueError(f"{since} lies after {as_of}")
    tables = load(spark, source)

    def is_returned_by(day: date) -> Column:
        return bool_or(
            col("return_date").isNull() | (col("return_date") <= to_calendar_date(day))
        )

    return_flags = tables.returns.groupBy("issued_id").agg(
        is_returned_by(since).alias("back_before"),
        is_returned_by(as_of).alias("back_now"),
    )
    was_overdue = is_past_due(since, loan_days) & ~col("back_before")
    is_overdue = ~col("back_now")
    change = when(is_overdue, "new").otherwise("cleared").alias("change")
    return (
        tables.loans.filter(is_past_due(as_of, loan_days))
        .join(never_broadcast(return_flags), "issued_id", "left")
        .fillna(False)
        .filter(was_overdue != is_overdue)
        .select("issued_id", "issued_member_id", "issued_date", change)
    )
