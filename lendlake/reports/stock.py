"""Reports that inform purchasing and loan period decisions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    product,
    when,
)

from lendlake.functions.dates import to_calendar_date, days_between
from lendlake.functions.money import sum_or_zero
from lendlake.operators import circulation
from lendlake.operators.loans import with_book, with_returns
from lendlake.policy import AS_OF
from lendlake.sources import Source, load


def unmet_demand(spark: SparkSession, source: Source) -> DataFrame:
    """List the titles with issue requests that were rejected because the copy was unavailable.

    Requests are evaluated as in `replay_circulation`, but no tables are modified.
    `lost_revenue` is what the rejected requests would have earned at catalogue prices. It excludes
    invalid requests, which would have been rejected anyway.
    """
    tables = load(spark, source)
    requests = circulation.read_logged_requests(tables, circulation.REQUEST_LOGS)
    outcome = col("outcome")
    rejected_count = col("refused_calls")
    counts_by_isbn = (
        circulation.evaluate_requests_with_validity(tables, requests)
        .filter(col("kind") == circulation.ISSUE)
        .groupBy("isbn")
        .agg(
            count_if(outcome == circulation.ISSUED).alias("issued_calls"),
            count_if(outcome == circulation.UNAVAILABLE).alias("refused_calls"),
            count_if((outcome == circulation.UNAVAILABLE) & col("sound")).alias(
                "lost_loans"
            ),
        )
    )
    return (
        tables.books.dropna(subset="book_title")
        .join(counts_by_isbn, "isbn", "left")
        .groupBy("book_title")
        .agg(
            count("*").alias("copies"),
            F.sum("issued_calls").alias("issued_calls"),
            F.sum(rejected_count).alias("refused_calls"),
            sum_or_zero(col("lost_loans") * col("rental_price")).alias("lost_revenue"),
        )
        .filter(rejected_count > 0)
    )


def return_curves(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = AS_OF,
    horizons: Sequence[int] = (7, 14, 21, 30, 45, 60, 90, 180, 365),
) -> DataFrame:
    """Estimate the share of loans still open at each horizon (in days), per category.

    Counting only returned loans would understate durations in categories with many unreturned
    books, so this uses the Kaplan-Meier estimator, with loans still open on `as_of` right-censored.
    `watched_loans` counts loans observed to be open beyond the horizon. Returned loans are
    excluded if their return date is null or precedes the issue date.
    """
    tables = load(spark, source)
    start = col("issued_date")
    end = col("return_date")
    cutoff = to_calendar_date(as_of)
    loans = with_returns(tables.loans.filter(start <= cutoff), tables.returns)
    valid_loans = loans.filter((col("return_count") == 0) | (end >= start))
    # Aggregate to one row per category and duration, so later steps do not grow with loan volume.
    durations = (
        with_book(valid_loans, tables.books, "category")
        .groupBy(
            "category", days_between(start, least(end, lit(cutoff))).alias("duration")
        )
        .agg(count("*").alias("loans"), count_if(end <= cutoff).alias("returned"))
    )
    at_risk = F.sum("loans").over(
        Window.partitionBy("category").orderBy(desc("duration"))
    )
    in_horizon = col("duration") <= col("days")
    return (
        durations.withColumn("stays_out", 1 - col("returned") / at_risk)
        .withColumn("days", explode(lit(sorted(set(horizons))).cast("array<long>")))
        .groupBy("category", "days")
        .agg(
            F.sum(when(in_horizon, 0).otherwise(col("loans"))).alias("watched_loans"),
            product(when(in_horizon, col("stays_out")).otherwise(1)).alias(
                "share_still_out"
            ),
        )
    )
