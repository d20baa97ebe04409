"""Two-level sketch aggregation for inputs with a very large number of partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, lit, spark_partition_id

PARTITIONS_PER_MERGE = 512


def sketch_in_two_levels(
    rows: DataFrame, keys: Sequence[str], build: Column, merge: Column
) -> DataFrame:
    """Compute a `sketch` and `row_count` per key. `build` aggregates rows; `merge` merges sketches.

    In a single-level aggregation, one task would merge a key's sketches from every input partition.
    With a million partitions, that cost would far outweigh the savings from using a sketch.
    """
    partition_group = floor(spark_partition_id() / PARTITIONS_PER_MERGE)
    return (
        rows.withColumn("lot", partition_group)
        .groupBy(*keys, "lot")
        .agg(build.alias("sketch"), count("*").alias("row_count"))
        # The constant key stops empty partitions from merging zero sketches, which some sketch
        # types do not support.
        .groupBy(*keys, lit("all"))
        .agg(merge.alias("sketch"), F.sum("row_count").alias("row_count"))
        .select(*keys, "sketch", "row_count")
    )
