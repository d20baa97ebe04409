"""Reports on members and their borrowing activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when

from lendlake.functions import dates
from lendlake.functions.money import TOTAL_TYPE
from lendlake.operators.loans import frequent_values, with_book, with_member
from lendlake.operators.ranking import with_rank_stats
from lendlake.policy import ACTIVE_MONTHS, AS_OF
from lendlake.sources import Source, Tables, load
from lendlake.sources.catalog import snapshot
from lendlake.sources.scratch import materialize


def recent_members(
    spark: SparkSession, source: Source, *, as_of: date = AS_OF, days: int = 180
) -> DataFrame:
    """List the members who registered no earlier than `days` days before `as_of`."""
    cutoff_date = dates.first_day_within_days(as_of, days)
    return load(spark, source).members.filter(col("reg_date") >= cutoff_date)


def members_with_multiple_loans(
    spark: SparkSession, source: Source, *, more_than: int = 1
) -> DataFrame:
    """Return loan counts for member IDs whose count exceeds `more_than`."""
    return frequent_values(load(spark, source).loans, "issued_member_id", more_than)


def find_recent_borrowers(
    tables: Tables, as_of: date, months: int = ACTIVE_MONTHS
) -> DataFrame:
    """Return members with a loan issued no earlier than `months` calendar months before `as_of`."""
    borrowers = (
        tables.loans.filter(
            col("issued_date") >= dates.first_day_within_months(as_of, months)
        )
        .select(col("issued_member_id").alias("member_id"))
        .distinct()
    )
    active = tables.members.join(borrowers, "member_id", "left_semi")
    return active.select("member_id", "member_name")


def active_members(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    namespace: str | None = None,
    as_of: date = AS_OF,
    months: int = ACTIVE_MONTHS,
) -> DataFrame:
    """Save the members who borrowed a book this month or in the last `months` calendar months."""
    members = find_recent_borrowers(load(spark, source), as_of, months)
    return snapshot(members, "active_members", namespace, output)


def member_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each monthly signup cohort that borrows in each month from signup on."""
    tables = load(spark, source)
    cohorts = tables.members.dropna(subset="reg_date").select(
        "member_id", dates.month_start("reg_date").alias("cohort_month")
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    borrowing_months = tables.loans.select(
        "issued_member_id", dates.month_start("issued_date").alias("month")
    ).distinct()
    retention = (col("active_members") / col("cohort_size")).alias("retention")
    return (
        with_member(borrowing_months, cohorts, "cohort_month")
        .withColumn(
            "months_since", dates.count_month_boundaries("cohort_month", "month")
        )
        .filter(col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(count("*").alias("active_members"))
        .join(cohort_sizes, "cohort_month")
        .select(
            "cohort_month", "months_since", "cohort_size", "active_members", retention
        )
    )


def member_activity_levels(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    months: int = ACTIVE_MONTHS,
) -> DataFrame:
    """Compute each member's loan recency, frequency, spend, longest streak and activity level.

    Only loans issued on or before `as_of` count. `longest_streak` is the most consecutive calendar
    months with a loan, and `loan_percentile` is the share of all members with fewer loans.
    """
    tables = load(spark, source)
    loans = tables.loans.filter(col("issued_date") <= dates.to_calendar_date(as_of))
    member_key = "issued_member_id"
    sum_aggs = [F.sum("loans").alias("loans"), F.sum("spend").alias("spend")]
    last_issued = F.max("last_issued_date").alias("last_issued_date")
    # The first aggregation leaves one row per member and month, so window partitions stay small.
    # Gaps and islands: month minus row number is constant across consecutive months.
    streak_id = col("month") - row_number().over(
        Window.partitionBy(member_key).orderBy("month")
    )
    borrower_stats = (
        with_book(loans, tables.books, "rental_price", how="left")
        .groupBy(member_key, dates.month_number("issued_date").alias("month"))
        .agg(
            count("*").alias("loans"),
            F.sum("rental_price").alias("spend"),
            F.max("issued_date").alias("last_issued_date"),
        )
        .withColumn("run", streak_id)
        .groupBy(member_key, "run")
        .agg(*sum_aggs, last_issued, count("*").alias("streak"))
        .groupBy(col(member_key).alias("member_id"))
        .agg(*sum_aggs, last_issued, F.max("streak").alias("longest_streak"))
    )
    member_stats = materialize(
        tables.members.select("member_id")
        .join(borrower_stats, "member_id", "left")
        .fillna(0)
    )
    level = (
        when(col("loans") == 0, "never")
        .when(
            col("last_issued_date") >= dates.first_day_within_months(as_of, months),
            "active",
        )
        .otherwise("lapsed")
    )
    return with_rank_stats(member_stats, [], "loans").select(
        "member_id",
        "loans",
        "last_issued_date",
        col("spend").cast(TOTAL_TYPE),
        "longest_streak",
        level.alias("level"),
        (col("rows_below") / col("group_rows")).alias("loan_percentile"),
    )
