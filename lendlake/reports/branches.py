"""Reports on branches. A loan is attributed to the branch of the employee who processed it."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    date_add,
    desc,
    expr,
    greatest,
    grouping_id,
    inline,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from lendlake.functions import dates
from lendlake.functions.money import total, sum_or_zero
from lendlake.operators.loans import filter_to_known_branches, with_book, with_returns
from lendlake.operators.ranking import top_n_per_group
from lendlake.policy import ACTIVE_MONTHS, AS_OF, LOAN_DAYS
from lendlake.session import union_all
from lendlake.sources import Source, Tables, load
from lendlake.sources.catalog import snapshot


def branch_totals(loan_counts: DataFrame, tables: Tables) -> DataFrame:
    """Sum the `issued` and `returned` counts by branch, and compute revenue from `issued`.

    Counts are pre-aggregated per employee to avoid skew in the join with employees.
    """
    per_employee = (
        with_book(loan_counts, tables.books, "rental_price")
        .groupBy("issued_emp_id")
        .agg(
            F.sum("issued").alias("number_of_books_issued"),
            F.sum("returned").alias("number_of_book_returned"),
            total(col("issued") * col("rental_price")).alias("total_revenue"),
        )
    )
    return sum_by_branch(filter_to_known_branches(per_employee, tables))


def sum_by_branch(metrics: DataFrame) -> DataFrame:
    """Merge partial aggregates of the performance report into one row per branch."""
    return metrics.groupBy("branch_id").agg(
        F.sum("number_of_books_issued").alias("number_of_books_issued"),
        F.sum("number_of_book_returned").alias("number_of_book_returned"),
        total("total_revenue").alias("total_revenue"),
    )


def performance_figures(tables: Tables) -> DataFrame:
    """Compute books issued, books returned and revenue per branch for loans of catalogued books.

    A loan is counted once per return, or once if it has none, so a loan with two returns counts
    twice in all three metrics. `branch_month_rollup` counts it once.
    """
    return_count = col("return_count")
    loan_counts = with_returns(tables.loans, tables.returns).withColumns(
        {"issued": greatest(return_count, lit(1)), "returned": return_count}
    )
    return branch_totals(loan_counts, tables)


def branch_performance(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Write a snapshot of books issued, books returned and rental revenue per branch."""
    metrics = performance_figures(load(spark, source))
    return snapshot(metrics, "branch_performance", namespace, output)


def branch_month_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Report loans, returns, borrowers and revenue by branch and month, with all subtotals."""
    tables = load(spark, source)
    loans = with_returns(tables.loans.dropna(subset="issued_date"), tables.returns)
    per_borrower = (
        filter_to_known_branches(
            with_book(loans, tables.books, "rental_price", how="left"), tables
        )
        .groupBy(
            "branch_id",
            dates.month_start("issued_date").alias("month"),
            "issued_member_id",
        )
        .agg(
            F.count("*").alias("loans"),
            count_if(col("return_count") > 0).alias("returned_loans"),
            F.sum("rental_price").alias("revenue"),
        )
    )
    levels = lit(["branch_month", "branch", "month", "total"])
    return (
        per_borrower.cube("branch_id", "month")
        .agg(
            levels[grouping_id()].alias("level"),
            F.sum("loans").alias("loans"),
            F.sum("returned_loans").alias("returned_loans"),
            count_distinct("issued_member_id").alias("borrowers"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .select(
            "level",
            "branch_id",
            "month",
            "loans",
            "returned_loans",
            "borrowers",
            "revenue",
        )
    )


def daily_open_loans(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2022, 1, 1),
    last_day: date = AS_OF,
    loan_days: int = LOAN_DAYS,
) -> DataFrame:
    """Compute each branch's end-of-day open and overdue loan counts for every day in the range.

    A loan ends on its first dated return. Loans that end before they start, or whose returns are
    all undated, are excluded. Each loan emits at most three deltas, which feed a running sum per
    branch; this avoids exploding a loan into one row per day it is open.
    """
    tables = load(spark, source)
    start = col("issued_date")
    end = col("return_date")
    loans = with_returns(tables.loans.filter(start <= last_day), tables.returns)
    intervals = (
        filter_to_known_branches(
            loans.filter((col("return_count") == 0) | (end >= start)), tables
        )
        .groupBy("branch_id", start, end)
        .count()
    )
    overdue_from = date_add(start, loan_days + 1)
    loan_count = col("count")
    overdue_count = when(end.isNull() | (end > overdue_from), loan_count).otherwise(0)
    metric_columns = ["issued", "returned", "overdue"]

    def build_delta(day: Column, **amounts: Column) -> Column:
        # Assign earlier events to the day before `first_day` to form the opening balance.
        effective_date = when(day < first_day, first_day - timedelta(1)).otherwise(day)
        values = (
            amounts.get(name, lit(0)).cast("long").alias(name)
            for name in metric_columns
        )
        return struct(effective_date.alias("day"), *values)

    deltas = array(
        build_delta(start, issued=loan_count),
        build_delta(overdue_from, overdue=overdue_count),
        build_delta(end, returned=loan_count, overdue=-overdue_count),
    )
    date_spine = tables.branch.select(
        "branch_id", dates.explode_date_range(first_day, last_day).alias("day")
    )
    running_window = Window.partitionBy("branch_id").orderBy("day")
    return (
        union_all([intervals.select("branch_id", inline(deltas)), date_spine])
        .filter(col("day") <= last_day)
        .groupBy("branch_id", "day")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in metric_columns))
        .withColumn(
            "open_loans", F.sum(col("issued") - col("returned")).over(running_window)
        )
        .withColumn("overdue_loans", F.sum("overdue").over(running_window))
        .filter(col("day") >= first_day)
        .drop("overdue")
    )


def _loans_per_title(loans: DataFrame, tables: Tables) -> DataFrame:
    loans_with_title = with_book(
        loans, tables.books.dropna(subset="book_title"), "book_title"
    )
    return (
        filter_to_known_branches(loans_with_title, tables)
        .groupBy("book_title", "branch_id")
        .agg(F.count("*").alias("loans"))
    )


def top_titles_per_branch(
    spark: SparkSession, source: Source, *, count: int = 10
) -> DataFrame:
    """Find each branch's most borrowed catalogue titles, counting loans across all copies."""
    tables = load(spark, source)
    loan_counts = _loans_per_title(tables.loans, tables)
    top_titles = top_n_per_group(
        loan_counts, ["branch_id"], [desc("loans"), "book_title"], count
    )
    return top_titles.select("branch_id", "place", "book_title", "loans")


def allocate_copies(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    months: int = ACTIVE_MONTHS,
) -> DataFrame:
    """Allocate each title's copies to branches in proportion to their recent loans of it.

    Uses the largest remainder method with integer arithmetic: each branch gets its quota rounded
    down, and leftover copies go to the largest remainders. Ties go to the branch with more loans,
    then to the lowest branch id.
    """
    tables = load(spark, source)
    is_recent = col("issued_date").between(
        dates.first_day_within_months(as_of, months), dates.to_calendar_date(as_of)
    )
    copy_counts = tables.books.groupBy("book_title").agg(F.count("*").alias("copies"))
    # Each window partition has at most one row per branch, so popular titles do not cause skew.
    title_window = Window.partitionBy("book_title")
    remainder_rank = row_number().over(
        title_window.orderBy(desc("remainder"), desc("loans"), "branch_id")
    )
    leftover_copies = col("copies") - F.sum("quota").over(title_window)
    return (
        _loans_per_title(tables.loans.filter(is_recent), tables)
        .join(copy_counts, "book_title")
        .withColumn("claim", col("copies").cast("decimal(19,0)") * col("loans"))
        .withColumn("demand", F.sum("loans").over(title_window))
        .withColumns(
            {"quota": expr("claim div demand"), "remainder": expr("claim % demand")}
        )
        .select(
            "book_title",
            "branch_id",
            "loans",
            (col("quota") + (remainder_rank <= leftover_copies).cast("long")).alias(
                "allocated"
            ),
        )
    )
