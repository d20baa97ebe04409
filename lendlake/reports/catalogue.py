"""Reports on books and categories."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when, zeroifnull

from lendlake.functions.dates import (
    to_calendar_date,
    days_between,
    count_covered_days,
    month_number,
    month_start,
)
from lendlake.functions.money import total
from lendlake.operators.loans import days_kept, with_book, with_damage, with_returns
from lendlake.policy import AS_OF, LOAN_DAYS
from lendlake.sources import Source, Tables, load
from lendlake.sources.catalog import snapshot

# Rental price above which a book is considered expensive.
EXPENSIVE_ABOVE = Decimal("7.00")


def books_in_category(
    spark: SparkSession, source: Source, *, category: str = "Classic"
) -> DataFrame:
    """Return the books whose category exactly matches `category`."""
    return load(spark, source).books.filter(col("category") == category)


def books_priced_above(tables: Tables, price: Decimal = EXPENSIVE_ABOVE) -> DataFrame:
    """Return the books whose rental price is strictly above `price`."""
    return tables.books.filter(col("rental_price") > price)


def expensive_books(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    namespace: str | None = None,
    above: Decimal = EXPENSIVE_ABOVE,
) -> DataFrame:
    """Write a snapshot of the books whose rental price is above a threshold."""
    books = books_priced_above(load(spark, source), above)
    return snapshot(books, "expensive_books", namespace, output)


def loans_per_isbn(loans: DataFrame) -> DataFrame:
    """Count loans per ISBN as `issued_count`. Pre-aggregating avoids join skew from hot ISBNs."""
    return loans.groupBy("issued_book_isbn").agg(count("*").alias("issued_count"))


def issue_counts(tables: Tables) -> DataFrame:
    """Return the loan count for each catalogued book with at least one loan."""
    counts = with_book(loans_per_isbn(tables.loans), tables.books, "book_title")
    return counts.select(
        col("issued_book_isbn").alias("isbn"), "book_title", "issued_count"
    )


def book_issue_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Write a snapshot of the loan count per book."""
    return snapshot(
        issue_counts(load(spark, source)), "book_issue_summary", namespace, output
    )


def category_rental_income(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each category's sum of rental prices multiplied by its book count.

    This metric ignores loans; use `category_loan_revenue` for actual revenue.
    """
    income = (F.sum("rental_price") * count("*")).cast("decimal(38,2)")
    return (
        load(spark, source)
        .books.groupBy("category")
        .agg(income.alias("total_rental_income"))
    )


def category_loan_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the loan count and revenue per category at current rental prices."""
    tables = load(spark, source)
    return (
        with_book(
            loans_per_isbn(tables.loans), tables.books, "category", "rental_price"
        )
        .groupBy("category")
        .agg(
            F.sum("issued_count").alias("loan_count"),
            total(col("issued_count") * col("rental_price")).alias(
                "total_rental_income"
            ),
        )
    )


def monthly_category_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly loans, borrowers and share by category, with prior month and year loans."""
    tables = load(spark, source)
    monthly = (
        with_book(tables.loans.dropna(subset="issued_date"), tables.books, "category")
        .groupBy("category", month_start("issued_date").alias("month"))
        .agg(
            count("*").alias("loans"),
            count_distinct("issued_member_id").alias("borrowers"),
        )
    )
    category_window = Window.partitionBy("category").orderBy("month_number")

    def lag_loan_count(months: int) -> Column:
        return zeroifnull(
            F.sum("loans").over(category_window.rangeBetween(-months, -months))
        )

    return monthly.withColumn("month_number", month_number("month")).select(
        *monthly.columns,
        (col("loans") / F.sum("loans").over(Window.partitionBy("month"))).alias(
            "month_share"
        ),
        lag_loan_count(1).alias("previous_month_loans"),
        lag_loan_count(12).alias("previous_year_loans"),
    )


def damage_by_category(
    spark: SparkSession, source: Source, *, loan_days: int = LOAN_DAYS
) -> DataFrame:
    """Compute the damage rate of returned loans by category and whether they were late."""
    tables = load(spark, source)
    returned_loans = with_returns(tables.loans, tables.returns).filter(
        col("return_count") > 0
    )
    return (
        with_book(
            with_damage(returned_loans, tables["damage_reports"]),
            tables.books,
            "category",
        )
        .groupBy("category", (days_kept() > loan_days).alias("late"))
        .agg(
            count("*").alias("returned_loans"),
            count_if("damaged").alias("damaged_loans"),
        )
        .withColumn("damage_rate", col("damaged_loans") / col("returned_loans"))
    )


def book_utilization(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, days: int = 365
) -> DataFrame:
    """Compute the fraction of the `days` before `as_of` that each copy spent on loan.

    A loan runs from its issue date (inclusive) to its first dated return (exclusive), and is
    open-ended if it has no return. Days covered by overlapping loans are counted once.
    """
    tables = load(spark, source)
    end = to_calendar_date(as_of)
    start = end - timedelta(days)
    return_offset = when(col("return_count") == 0, days).otherwise(
        zeroifnull(days_between(start, "return_date"))
    )
    loans = with_returns(tables.loans.filter(col("issued_date") < end), tables.returns)
    intervals = loans.withColumns(
        {"first_day": days_between(start, "issued_date"), "back_day": return_offset}
    )
    usage = intervals.groupBy(col("issued_book_isbn").alias("isbn")).agg(
        count_if(col("issued_date") >= start).alias("loans"),
        count_covered_days(col("first_day"), col("back_day"), days).alias("days_out"),
        F.max("issued_date").alias("last_issued_date"),
    )
    utilization = (col("days_out") / days).alias("utilization")
    return (
        tables.books.join(usage, "isbn", "left")
        .fillna({"loans": 0, "days_out": 0})
        .select("isbn", "loans", "days_out", utilization, "last_issued_date")
    )
