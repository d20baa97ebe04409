"""Ranking operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lendlake.operators.joins import join_aggregates


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based row number in `place`.

    Spark applies the row number limit in every task before the shuffle, so a group's final task
    receives at most `n` rows from each upstream task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("place", row_number).filter(col("place") <= n)
    return top_rows.withColumn("place", col("place").cast("long"))


def with_rank_stats(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add statistics that rank each row within its group by `count_col`.

    Adds `rows_below`, `rows_above`, `group_rows` and `group_total`. These are computed on a
    histogram, which stays small: counts that sum to n have at most sqrt(2n) + 1 distinct values.
    """
    running_window = Window.partitionBy(*keys).orderBy(count_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_rows = F.sum("ties").over(running_window)
    group_rows = F.sum("ties").over(full_window)
    rank_stats = (
        df.groupBy(*keys, count_col)
        .agg(count("*").alias("ties"))
        .select(
            *keys,
            count_col,
            (running_rows - col("ties")).alias("rows_below"),
            (group_rows - running_rows).alias("rows_above"),
            group_rows.alias("group_rows"),
            F.sum(col("ties") * col(count_col)).over(full_window).alias("group_total"),
        )
    )
    return join_aggregates(df, rank_stats, [*keys, count_col])
