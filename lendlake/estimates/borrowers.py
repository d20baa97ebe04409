"""Approximate distinct borrower counts, using sketches that support union and intersection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    length,
    lit,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from lendlake.functions.dates import month_start
from lendlake.operators.loans import filter_to_known_branches
from lendlake.operators.sketches import sketch_in_two_levels
from lendlake.policy import ACTIVE_MONTHS
from lendlake.session import shuffle_partitions
from lendlake.sources import Source, Tables, Warehouse, load
from lendlake.sources.scratch import materialize_with_metrics

_BROADCAST_BYTES = 64 * 2**20


def _get_branch_borrowers(tables: Tables) -> DataFrame:
    """Return loans with `branch_id` and a `borrower` id, hashed as sketches skip empty strings."""
    loans_df = filter_to_known_branches(
        tables.loans.dropna(subset="issued_member_id"), tables
    )
    return loans_df.withColumn("borrower", xxhash64("issued_member_id"))


def approx_active_members(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    months: int = ACTIVE_MONTHS,
    precision: int = 14,
) -> DataFrame:
    """Estimate distinct borrowers per branch over each month and the preceding `months` months.

    Writes one HyperLogLog sketch with 2 ** `precision` registers per branch and month to
    `monthly_borrowers`, then computes the estimates from those sketches alone. The default
    precision gives a standard error of 0.8%.
    """
    loans_df = _get_branch_borrowers(load(spark, source)).dropna(subset="issued_date")
    monthly_df = sketch_in_two_levels(
        loans_df.withColumn("month", month_start("issued_date")),
        ["branch_id", "month"],
        hll_sketch_agg("borrower", precision),
        hll_union_agg("sketch"),
    ).withColumnRenamed("row_count", "loans")
    with Warehouse(spark, output).release() as draft:
        sketches_df = draft.replace("monthly_borrowers", monthly_df)
    return rolling_borrowers(sketches_df, months)


def rolling_borrowers(sketches_df: DataFrame, months: int) -> DataFrame:
    """Merge each month's stored sketch with those of the preceding `months` months."""
    month_offset = col("ahead")
    return (
        sketches_df.withColumn("ahead", explode(sequence(lit(0), lit(months))))
        .groupBy("branch_id", add_months("month", month_offset).alias("month"))
        .agg(
            F.sum(when(month_offset == 0, col("loans"))).alias("loans"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_members"),
        )
        .dropna(subset="loans")
    )


def approx_branch_overlap(
    spark: SparkSession, source: Source, *, precision: int = 16
) -> DataFrame:
    """Estimate the borrower union and intersection sizes for each pair of branches.

    Each branch is aggregated into a theta sketch of at most 2 ** `precision` hashes, which is exact
    up to that many borrowers. Above that, the default precision gives an error of about 0.4% of the
    union size. Only the sketches are joined, one pair per output row.
    """
    sketches_df = sketch_in_two_levels(
        _get_branch_borrowers(load(spark, source)),
        ["branch_id"],
        theta_sketch_agg("borrower", precision),
        theta_union_agg("sketch", precision),
    ).drop("row_count")
    sketches_df, sketch_bytes = materialize_with_metrics(
        sketches_df, F.sum(length("sketch"))
    )
    # The unpartitioned window covers only branch ids, which are few next to the quadratic output.
    branch_index = row_number().over(Window.orderBy("branch_id"))
    branches_df = sketches_df.select("branch_id", branch_index.alias("place"))
    pairs_df = (
        branches_df.filter(col("place") > 1)
        .select("branch_id", explode(sequence(lit(1), col("place") - 1)))
        .toDF("branch_b", "place")
        .join(branches_df.toDF("branch_a", "place"), "place")
        .repartition(shuffle_partitions(spark), "branch_a", "branch_b")
    )
    if sketch_bytes and sketch_bytes <= _BROADCAST_BYTES:
        sketches_df = broadcast(sketches_df)
    union_size = theta_sketch_estimate(theta_union("sketch_a", "sketch_b", precision))
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        pairs_df.join(sketches_df.toDF("branch_a", "sketch_a"), "branch_a")
        .join(sketches_df.toDF("branch_b", "sketch_b"), "branch_b")
        .select(
            "branch_a",
            "branch_b",
            union_size.alias("either_members"),
            least(intersection_size, union_size).alias("shared_members"),
        )
    )
