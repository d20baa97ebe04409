"""Resolve chains to their terminal nodes using pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from lendlake.sources.scratch import drop_materialized, materialize_with_metrics


def resolve_chains(pointers: DataFrame) -> DataFrame:
    """Return `(node, last, depth, ending)` for each node, omitting nodes that lead to a cycle.

    `pointers` has one `(node, next, ending)` row per node. A node with a non-null `ending` is
    terminal; every other node's `next` must reference an existing node. Each pass doubles the
    distance a pointer covers, so a chain of n nodes takes about log2(n) passes.
    """
    has_ending = col("ending").isNotNull()
    paths = pointers.select(
        "node",
        when(has_ending, col("node")).otherwise(col("next")).alias("last"),
        (~has_ending).cast("long").alias("depth"),
        "ending",
    )
    prev_resolved_count, prev_paths = 0, paths
    while True:
        paths, resolved_count, node_count = materialize_with_metrics(
            paths, count("ending"), count("*")
        )
        drop_materialized(prev_paths)
        if resolved_count in (prev_resolved_count, node_count):
            return paths.filter(has_ending)
        prev_resolved_count = resolved_count
        prev_paths = paths
        paths = (
            paths.select("node", col("last").alias("via"), col("depth").alias("so_far"))
            .join(paths.withColumnRenamed("node", "via"), "via")
            .select(
                "node", "last", (col("so_far") + col("depth")).alias("depth"), "ending"
            )
        )
