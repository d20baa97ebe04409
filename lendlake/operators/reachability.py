"""Reachability in a directed acyclic graph whose edges all point forward in time."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    spark_partition_id,
    when,
)

from lendlake.operators.joins import join_aggregates
from lendlake.session import union_all
from lendlake.sources.scratch import materialize_with_metrics


def find_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct nodes reachable from the root, in the column `node`.

    `edges` has the columns `group`, `source` and `target`. Nodes are integers, each source is
    smaller than its target, and a null source denotes the root. Edges never cross groups.

    Each iteration range-partitions the edges by (group, target) and traverses each partition
    locally, which resolves every group contained in one partition. For the remaining groups, a join
    resolves cross-partition edges and bypasses nodes with a single predecessor (pointer jumping).
    This halves each remaining chain, so even one that spans the cluster needs few iterations.
    """
    reachable_dfs = []
    while True:
        marked_edges, max_partition_id = materialize_with_metrics(
            _mark_locally_reachable(edges), F.max("range")
        )
        reachable_dfs.append(
            marked_edges.filter("reached").select(col("target").alias("node"))
        )
        if not max_partition_id:
            break
        edges, root_edge_count = materialize_with_metrics(
            _compress_paths(marked_edges), count_if(isnull("source"))
        )
        if not root_edge_count:
            break
    return union_all(reachable_dfs).distinct()


def _mark_locally_reachable(edges: DataFrame) -> DataFrame:
    """Add a `reached` flag for edges reachable using only edges in the same range partition."""

    def compute_reachable(
        source: np.ndarray, target: np.ndarray, num_nodes: int
    ) -> np.ndarray:
        """Return a node mask. Index `num_nodes` is the root and `num_nodes + 1` is unreachable."""
        reached = np.arange(num_nodes + 2) == num_nodes
        while len(source):
            reached[target[reached[source]]] = True
            pending = ~reached[target]
            source, target = source[pending], target[pending]
            min_pred = np.full(num_nodes + 2, num_nodes + 2)
            max_pred = np.full(num_nodes + 2, -1)
            np.minimum.at(min_pred, target, source)
            np.maximum.at(max_pred, target, source)
            maybe_reachable = reached[source] | (max_pred[source] >= 0)
            # Pointer jumping: bypassing nodes with a single predecessor halves each chain.
            source = np.where(
                min_pred[source] == max_pred[source], min_pred[source], source
            )
            source = source[maybe_reachable]
            target = target[maybe_reachable]
        return reached

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prev_group, visited = None, np.empty(0, np.int64)
        for batch in batches:
            targets = batch["target"].to_numpy()
            sources = batch["source"].fill_null(0).to_numpy()
            nodes, target_idx = np.unique(targets, return_inverse=True)
            is_visited = visited.searchsorted(sources) < visited.searchsorted(
                sources, side="right"
            )
            source_idx = np.select(
                [
                    is_visited | batch["source"].is_null().to_numpy(False),
                    np.isin(sources, nodes),
                ],
                [len(nodes), nodes.searchsorted(sources)],
                len(nodes) + 1,
            )
            edge_reached = compute_reachable(source_idx, target_idx, len(nodes))[
                source_idx
            ]
            yield batch.append_column("reached", pa.array(edge_reached))
            # Only the last group can continue into the next batch.
            last_group = batch["group"][-1]
            carry_mask = edge_reached & pc.equal(batch["group"], last_group).to_numpy(
                False
            )
            visited = (
                np.append(visited, targets[carry_mask])
                if last_group == prev_group
                else targets[carry_mask]
            )
            prev_group = last_group

    return (
        edges.repartitionByRange("group", "target", "source")
        .sortWithinPartitions("group", "target")
        .mapInArrow(traverse_partition, f"{edges.schema.toDDL()}, reached boolean")
        .withColumn("range", spark_partition_id())
    )


def _compress_paths(marked_edges: DataFrame) -> DataFrame:
    """Return the unresolved edges, moving each source one step toward the root where possible."""
    predecessors = marked_edges.groupBy(col("target").alias("source")).agg(
        F.max("reached").alias("source_reached"),
        when(F.min("source") == F.max("source"), F.min("source")).alias("only_way_in"),
    )
    source_reached = col("source_reached")
    new_source = when(~source_reached, coalesce("only_way_in", "source"))
    # Keep reached sources in the graph, since other edges may have just been repointed to them.
    targets = when(source_reached, array("source", "target")).otherwise(array("target"))
    return (
        join_aggregates(marked_edges.filter(~col("reached")), predecessors, "source")
        .select("group", new_source.alias("source"), explode(targets).alias("target"))
        .distinct()
    )
