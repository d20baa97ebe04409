"""Connected components by iterative graph contraction.

In each pass, every node merges into the node with the minimum hash among itself and its neighbours
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). The graph
shrinks by a constant fraction per pass regardless of its shape, and neighbours are aggregated
rather than collected, so long chains and large stars are both cheap. The final passes would incur
the full overhead for very little data, so a single task resolves a remainder of bounded size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from lendlake.operators.joins import join_aggregates
from lendlake.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)


def connected_components(edges: DataFrame, max_task_edges: int = 250_000) -> DataFrame:
    """Return `(node, component, size)` for each endpoint of the undirected edges `(a, b)`.

    Each component is labelled with its minimum node. Contraction continues until at most
    `max_task_edges` edges remain.
    """
    edges, edge_count = materialize_with_metrics(edges.select("a", "b"), count("*"))
    merge_maps = []
    while edge_count > max_task_edges:
        merge_map = materialize(_choose_merge_targets(edges, seed=len(merge_maps)))
        merge_maps.append(merge_map)
        contracted, edge_count = materialize_with_metrics(
            _contract_edges(edges, merge_map), count("*")
        )
        drop_materialized(edges)
        edges = contracted

    labels = materialize(_resolve_components(edges))
    drop_materialized(edges)
    while merge_maps:
        merge_map = merge_maps.pop()
        contracted_labels = labels
        joined = merge_map.join(
            contracted_labels.toDF("target", "final"), "target", "left"
        )
        labels = materialize(
            joined.select("node", coalesce("final", "target").alias("target"))
        )
        drop_materialized(merge_map, contracted_labels)
    components = labels.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_aggregates(labels, components, "target").drop("target")


def _resolve_components(edges: DataFrame) -> DataFrame:
    """Return `(node, target)` with one target per component, using hooking and pointer jumping."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batches := list(batches)):
            return
        endpoints = pa.concat_arrays(
            [batch[column] for column in "ab" for batch in batches]
        )
        encoded = endpoints.dictionary_encode()
        a, b = encoded.indices.to_numpy().reshape(2, -1)
        root = np.arange(len(encoded.dictionary))
        while (roots_differ := root[a] != root[b]).any():
            a = root[a[roots_differ]]
            b = root[b[roots_differ]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": encoded.dictionary, "target": encoded.dictionary.take(root)}
        )

    return edges.coalesce(1).mapInArrow(
        label_components, edges.toDF("node", "target").schema
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return struct(
            xxhash64(lit(seed), column).alias("hash"), col(column).alias("node")
        )

    min_hash_node = least(hash_node("a"), hash_node("b")).alias("least")
    endpoints = edges.select(explode(array("a", "b")).alias("node"), min_hash_node)
    return endpoints.groupBy("node").agg(F.min("least")["node"].alias("target"))


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    endpoint_columns = ["new_a", "new_b"]
    return (
        edges.join(merge_map.toDF("a", "new_a"), "a")
        .join(merge_map.toDF("b", "new_b"), "b")
        .filter(col("new_a") != col("new_b"))
        .select(
            least(*endpoint_columns).alias("a"), greatest(*endpoint_columns).alias("b")
        )
        .distinct()
    )
