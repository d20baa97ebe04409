"""Summary statistics and sampling for loans."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    sqrt,
    when,
    xxhash64,
)

from lendlake.operators.joins import join_aggregates
from lendlake.operators.loans import days_kept, with_book, with_branch_id, with_returns
from lendlake.operators.scans import OrderedGroups, sum_before
from lendlake.operators.sketches import sketch_in_two_levels
from lendlake.sources import Source, load
from lendlake.sources.scratch import materialize, materialize_with_metrics

_PERCENTILES = (50, 90, 99)

# A frequent-items sketch that tracks m items overestimates a count by at most this factor * n / m.
_SKETCH_ERROR_FACTOR = 3.5

# The probability of selecting too few sample candidates is below exp(-_CANDIDATE_SAFETY_FACTOR).
_CANDIDATE_SAFETY_FACTOR = 60


def approx_loan_duration_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the median, 90th and 99th percentile of loan duration in days, per category.

    Durations are whole days, so their histogram is no larger than a quantile sketch would be, and
    it gives exact quantiles.
    """
    tables = load(spark, source)
    durations_df = with_returns(tables.loans, tables.returns).withColumn(
        "days", days_kept()
    )
    category_window = Window.partitionBy("category")
    quantiles = [
        F.min(when(col("up_to") * 100 >= col("loans") * p, col("days"))).alias(f"p{p}")
        for p in _PERCENTILES
    ]
    return (
        with_book(durations_df.filter(col("days") >= 0), tables.books, "category")
        .groupBy("category", "days")
        .count()
        .withColumn("up_to", F.sum("count").over(category_window.orderBy("days")))
        .withColumn("loans", F.sum("count").over(category_window))
        .groupBy("category", "loans")
        .agg(*quantiles)
    )


def approx_popular_titles(
    spark: SparkSession,
    source: Source,
    *,
    min_share: float = 0.001,
    error: float = 0.0002,
) -> DataFrame:
    """Estimate loan counts for titles that make up at least `min_share` of loans with a title.

    Uses a frequent-items sketch to avoid shuffling by title. Counts are never underestimated, and
    are overestimated by at most `error` times the number of loans with a title.
    """
    if not 0 < error < min_share:
        raise ValueError("the error must lie between 0 and the least share")
    titles_df = load(spark, source).loans.select("issued_book_name").dropna()
    top_k = math.ceil(1 / (min_share - error))
    max_items_tracked = lit(max(top_k, math.ceil(_SKETCH_ERROR_FACTOR / error)))
    sketch_df = sketch_in_two_levels(
        titles_df,
        [],
        call_function(
            "approx_top_k_accumulate", col("issued_book_name"), max_items_tracked
        ),
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked),
    )
    estimates = call_function("approx_top_k_estimate", "sketch", lit(top_k))
    return (
        sketch_df.select(inline(estimates), "row_count")
        .toDF("title", "loans", "total_loans")
        .filter(col("loans") / col("total_loans") >= min_share)
    )


def loan_audit_sample(
    spark: SparkSession, source: Source, *, one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample one in `one_in` of each branch's loans, rounded up, for manual audit.

    Each loan's sort key is a hash of its id and the seed, and the lowest keys are selected, so the
    sample is reproducible. Only candidates are ranked: loans whose key is below a Chernoff bound
    just above the sampling fraction (Meng, "Scalable simple random sampling", ICML 2013).
    """
    tables = load(spark, source)
    counts_df = materialize(
        with_branch_id(tables.loans.groupBy("issued_emp_id").count(), tables.employees)
        .groupBy("branch_id")
        .agg(F.sum("count").alias("branch_loans"))
    )
    loan_count = col("branch_loans")
    target_size = call_function("div", loan_count + (one_in - 1), lit(one_in))
    margin = _CANDIDATE_SAFETY_FACTOR + sqrt(
        (target_size * 2 + _CANDIDATE_SAFETY_FACTOR) * _CANDIDATE_SAFETY_FACTOR
    )
    candidates_df = (
        join_aggregates(
            with_branch_id(tables.loans, tables.employees), counts_df, "branch_id"
        )
        .withColumn("lot", xxhash64(lit(seed), "issued_id") / 2.0**64 + 0.5)
        .filter(col("lot") <= (target_size + margin) / loan_count)
        .select("issued_id", "branch_id", "issued_date", loan_count, "lot")
    )
    sample_df, sampled_count = materialize_with_metrics(
        OrderedGroups.of(candidates_df, ["branch_id"], ["lot", "issued_id"])
        .scan(drawn_before=sum_before(lit(1)))
        .filter(col("drawn_before") < target_size)
        .drop("lot", "drawn_before"),
        count("*"),
    )
    if sampled_count != (counts_df.agg(F.sum(target_size)).first()[0] or 0):
        raise RuntimeError(
            "a branch's shortlist fell short, against all odds; use another seed"
        )
    return sample_df
