"""Weighted PageRank."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lendlake.operators.joins import join_aggregates, repeated_join
from lendlake.session import union_all
from lendlake.sources.scratch import materialize_with_metrics


def pagerank(
    nodes: DataFrame, edges: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Return `nodes`, keyed by `node`, with their `score` after exactly `num_iterations`.

    `edges` has one `(source, target, weight)` row per connected pair. In each iteration, a node
    distributes the fraction `damping` of its score to its targets in proportion to edge weight. The
    remaining mass, including that of dangling nodes, is redistributed uniformly (teleportation).

    A score is therefore the sum of each iteration's teleport term, propagated through the remaining
    iterations. Spark propagates one unit of mass per node along the edges, using the same plan in
    every iteration, and the teleport weights are derived from the total mass left after each one.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    share = (damping * col("weight") / col("total")).alias("share")
    transitions, edge_count = materialize_with_metrics(
        join_aggregates(edges, out_weights, "source").select("source", "target", share),
        count("*"),
    )
    node_count = max(nodes.count(), 1)

    amount = col("amount")
    mass_dfs = [nodes.select("node", lit(1.0).alias("amount"))]
    mass_totals = []
    teleport_weights = [1 / node_count]
    with repeated_join(transitions, edge_count, "source") as join_transitions:
        for _ in range(num_iterations):
            mass_df, total_mass = materialize_with_metrics(
                join_transitions(mass_dfs[-1].toDF("source", "amount"))
                .groupBy(col("target").alias("node"))
                .agg(F.sum(amount * col("share")).alias("amount")),
                F.sum(amount),
            )
            mass_dfs.append(mass_df)
            mass_totals.append(total_mass or 0)
            teleport_weights.insert(
                0, (1 - math.sumprod(teleport_weights, mass_totals)) / node_count
            )

    contributions = union_all(
        mass_df.withColumn("amount", amount * teleport_weight)
        for mass_df, teleport_weight in zip(mass_dfs, teleport_weights, strict=True)
    )
    return nodes.join(
        contributions.groupBy("node").agg(F.sum(amount).alias("score")), "node"
    )
