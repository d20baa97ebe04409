"""Community detection on the bipartite graph of sets and items, using label propagation.

Sets and items alternately move to the community that most increases the overall modularity
(Barber and Clark, "Detecting network communities by propagating labels under constraints", 2009).
Updates within one side are independent, and sets are never compared pairwise. Modularity penalizes
large communities, which prevents a popular item from merging all nodes into one.

Each side partitions its edges into blocks once and never reshuffles them. In each step, every block
sends one message to each block on the other side, containing the communities of its nodes with an
edge into that block. Both blocks know those nodes, so messages are ordered by id and omit the ids.
"""

import logging
import math
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lendlake.operators.joins import join_aggregates
from lendlake.operators.sets import SetFamily
from lendlake.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

# A task needs about 200 MB to process this many edges.
_BLOCK_LINKS = 1_000_000

_MESSAGES_SCHEMA = "block long, peer long, community array<long>, volume array<long>"
_COUNTS_SCHEMA = "id long, size long, community long, volume long, count long"


def communities(
    family: SetFamily,
    max_passes: int,
    min_gain: float,
    edges_per_block: int = _BLOCK_LINKS,
) -> tuple[DataFrame, float]:
    """Return `(set_id, set_size, community)` for every set, and the final modularity.

    Stops early once a pass over both sides improves modularity by less than `min_gain`, and logs
    whether it converged or reached `max_passes`. `edges_per_block` is the approximate maximum
    number of edges a task holds at a time; it does not affect the result.
    """
    total_edges = max(family.entry_count, 1)
    modularity = 0.0
    sets, items = _build_bipartite_sides(family, edges_per_block)
    try:
        sets.start()
        for pass_num in range(1, max_passes + 1):
            items.choose(sets.parcels(), total_edges)
            new_modularity = (
                float(sets.choose(items.parcels(), total_edges)) / total_edges
            )
            gain, modularity = new_modularity - modularity, new_modularity
            if gain < min_gain:
                log.info("communities settled after %d passes", pass_num)
                break
            if pass_num == max_passes:
                log.info(
                    "communities had not settled: pass %d still gained %.4f",
                    pass_num,
                    gain,
                )
    finally:
        sets.links.unpersist()
        items.links.unpersist()
    drop_materialized(*items.written)
    return sets.placed.toDF("set_id", "set_size", "community"), modularity


class _BipartiteSide:
    """One side of the graph (sets or items), with its cached edges and community assignments.

    `placed` holds each node's degree (`size`) and community. Each edge in `links` connects node
    `id` to `other` and is stored in `block` on this side and in `peer` on the other. A node with
    more than `most_links` edges is split across all blocks, and its edges carry its degree as
    `split_size`; every other node belongs to one block. Lost partitions are recomputed from the
    set family.
    """

    placed: DataFrame

    def __init__(self, edges: DataFrame, num_blocks: int, split_threshold: int):
        self.links = (
            edges.repartition(num_blocks, "block")
            .sortWithinPartitions("block")
            .persist()
        )
        self.blocks = num_blocks
        self.most_links = split_threshold
        self.written: list[DataFrame] = []

    def start(self) -> None:
        """Initialize each node's community to its minimum neighbour id.

        Ids are pseudorandom, so, as in MinHash, two nodes start in the same community with
        probability equal to their Jaccard similarity.
        """
        degree = count("*").alias("size")
        community = F.min("other").alias("community")
        self.placed = materialize(self.links.groupBy("id").agg(degree, community))
        self.written = [self.placed]

    def parcels(self) -> DataFrame:
        """Build messages with the nodes' communities and their `volume` (edges on this side)."""

        def build_messages(key: tuple, edges: pa.Table, labels: pa.Table) -> pa.Table:
            labels = labels.sort_by("id")
            node_idx = labels["id"].to_numpy().searchsorted(edges["id"].to_numpy())
            routes = np.unique(
                edges["peer"].to_numpy() * len(labels) + node_idx, return_counts=True
            )[0]
            peer, node_idx = np.divmod(routes, len(labels))
            peers, starts = np.unique(peer, return_index=True)
            offsets = np.append(starts, len(peer)).astype(np.int32)
            payload = {
                name: pa.ListArray.from_arrays(
                    offsets, labels[name].to_numpy()[node_idx]
                )
                for name in ("community", "volume")
            }
            return pa.table(
                {"block": peers, "peer": np.full_like(peers, key[0].as_py()), **payload}
            )

        volumes = self.placed.groupBy("community").agg(F.sum("size").alias("volume"))
        all_blocks = sequence(lit(0), lit(self.blocks - 1).cast("long"))
        node_blocks = when(col("size") > self.most_links, all_blocks)
        node_blocks = node_blocks.otherwise(array(_block_id(col("id"), self.blocks)))
        labels = join_aggregates(self.placed, volumes, "community").select(
            explode(node_blocks).alias("block"), "id", "community", "volume"
        )
        edges = self.links.select("block", "peer", "id")
        return (
            edges.groupBy("block")
            .cogroup(labels.groupBy("block"))
            .applyInArrow(build_messages, _MESSAGES_SCHEMA)
        )

    def choose(self, messages: DataFrame, total_edges: int) -> Decimal:
        """Assign each node to its highest-scoring community and return the total score.

        The score is the node's edge count into the community minus the count expected by chance.
        """
        drop_materialized(*self.written)
        is_split = col("size") > self.most_links
        score = col("count") - col("size") * (col("volume") / total_edges)
        edge_counts, total_score, split_row_count = materialize_with_metrics(
            self._tallies(messages, total_edges),
            _exact_sum(when(~is_split, score)),
            count_if(is_split),
        )
        self.placed = edge_counts.filter(~is_split).select("id", "size", "community")
        self.written = [edge_counts]
        if split_row_count:
            split_labels, split_score = materialize_with_metrics(
                edge_counts.filter(is_split)
                .groupBy("id", "size", "community", "volume")
                .agg(F.sum("count").alias("count"))
                .groupBy("id", "size")
                .agg(F.max(struct(score.alias("excess"), "community")).alias("best"))
                .select("id", "size", "best.*"),
                _exact_sum(col("excess")),
            )
            self.placed = self.placed.union(split_labels.drop("excess"))
            self.written.append(split_labels)
            total_score += split_score
        return total_score

    def _tallies(self, messages: DataFrame, total_edges: int) -> DataFrame:
        """Count each node's edges into its best community, or per community for split nodes."""

        def count_edges(edges: pa.Table, messages: pa.Table) -> pa.Table:
            messages = messages.sort_by("peer")
            received_labels = pc.list_flatten(messages["community"]).to_numpy()
            labels, received_label_idx = np.unique(received_labels, return_inverse=True)
            volumes = np.empty_like(labels)
            volumes[received_label_idx] = pc.list_flatten(messages["volume"]).to_numpy()
            other_ids, other_idx = np.unique(
                edges["other"].to_numpy(), return_inverse=True
            )
            _, payload_idx = np.unique(
                edges["peer"].to_numpy() * len(other_ids) + other_idx,
                return_inverse=True,
            )

            node_ids, node_idx = np.unique(edges["id"].to_numpy(), return_inverse=True)
            split_degrees = np.empty_like(node_ids)
            split_degrees[node_idx] = edges["split_size"].to_numpy()
            degrees = np.maximum(np.bincount(node_idx), split_degrees)

            pairs, counts = np.unique(
                node_idx * len(labels) + received_label_idx[payload_idx],
                return_counts=True,
            )
            node_idx, label_idx = np.divmod(pairs, len(labels))
            scores = counts - degrees[node_idx] * (volumes[label_idx] / total_edges)
            starts = node_idx.searchsorted(np.arange(len(node_ids)))
            is_best = scores == np.maximum.reduceat(scores, starts)[node_idx]
            keep_mask = split_degrees[node_idx] > 0
            # Each node's pairs are sorted by community, so ties go to the highest community id.
            keep_mask[np.maximum.reduceat(is_best * np.arange(len(pairs)), starts)] = (
                True
            )
            node_idx = node_idx[keep_mask]
            label_idx = label_idx[keep_mask]
            return pa.table(
                [
                    node_ids[node_idx],
                    degrees[node_idx],
                    labels[label_idx],
                    volumes[label_idx],
                    counts[keep_mask],
                ],
                names=["id", "size", "community", "volume", "count"],
            )

        cogrouped = self.links.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(count_edges, _COUNTS_SCHEMA)


def _build_bipartite_sides(
    family: SetFamily, edges_per_block: int
) -> tuple[_BipartiteSide, _BipartiteSide]:
    # Allow blocks as small as 1/50 of the target size to use otherwise idle cores.
    min_blocks, edges = family.entry_count / edges_per_block, family.links
    cores = edges.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(max(min_blocks, min(50 * min_blocks, cores), 1))
    split_threshold = edges_per_block // 4
    for side, nodes in (("set", family.sets), ("item", family.items)):
        # Safe to broadcast: there are at most four split nodes per block.
        split_nodes = nodes.drop(f"{side}_key").filter(
            col(f"{side}_size") > split_threshold
        )
        edges = edges.join(broadcast(split_nodes), f"{side}_id", "left")

    def assign_block(side: str, other_side: str) -> Column:
        partition_key = when(isnull(f"{side}_size"), col(f"{side}_id")).otherwise(
            col(f"{other_side}_id")
        )
        return _block_id(partition_key, num_blocks)

    def build_side(side: str, other_side: str) -> _BipartiteSide:
        side_edges = edges.select(
            assign_block(side, other_side).alias("block"),
            assign_block(other_side, side).alias("peer"),
            zeroifnull(f"{side}_size").alias("split_size"),
            col(f"{side}_id").alias("id"),
            col(f"{other_side}_id").alias("other"),
        )
        return _BipartiteSide(side_edges, num_blocks, split_threshold)

    return build_side("set", "item"), build_side("item", "set")


def _block_id(node_id: Column, num_blocks: int) -> Column:
    return pmod(xxhash64(node_id), lit(num_blocks))


def _exact_sum(score: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return zeroifnull(F.sum(score.cast("decimal(24,6)")))
