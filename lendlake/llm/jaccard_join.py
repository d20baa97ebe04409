"""Near-duplicate detection: an exact Jaccard join on word shingles, using PartEnum signatures.

Sets that share a signature are candidate pairs, which are verified by exact comparison. Verifying
every candidate would be quadratic in the group size, so the join runs in two stages:

1. Each set is assigned a leader: the most representative set it shares a signature with. Sets with
   the same leader are compared in bounded-size tiles, which connects most of even a very large
   group in linear time.
2. Sets that share a signature but are still in different tiles and groups are then compared.

A candidate pair is therefore skipped only if it is already connected, so no connection is missed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnull,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from lendlake.llm.batches import BATCH_BYTES, Batches, Columns, CountLookup
from lendlake.llm.corpus import deduplicate_by_key, row_key, join_doc_results
from lendlake.llm.hashing import distinct, hash_ngrams, hash_items
from lendlake.llm.overlaps import similar_pairs, spanning_links
from lendlake.llm.partenum import PartEnum
from lendlake.operators.components import connected_components
from lendlake.operators.joins import (
    broadcast_if_small,
    join_aggregates,
    never_broadcast,
)
from lendlake.session import overriding
from lendlake.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

# Minimum weight of a set, in shingles. This bounds the number of sets per tile.
_MIN_WEIGHT = 512
_BYTES_PER_WORD = 6

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SET_FEATURES_SCHEMA = """
    doc_id long, row_key long, n_shingles long, digest binary,
    oddness long, shingles binary, signatures array<long>
"""


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    scheme: PartEnum = PartEnum(percent=75),
    count_links: bool = False,
    tile_shingles: int = 1 << 19,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return `(doc_id, row_key, n_shingles, component_id, component_size, is_first)` per row.

    Each document is represented by its set of `shingle_words`-word shingles, with A-Z lowercased;
    a shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at
    least `scheme.percent`, and each connected component is identified by its lowest `doc_id`. Texts
    with no words are never linked. Rows that share a `doc_id` are separate documents; `is_first`
    marks one row per component, along with any exact duplicates of that row.

    `count_links` adds `n_links`, the exact number of other rows linked to each row. Pairs are never
    materialized, but the cost becomes quadratic in the number of distinct sets in a group.

    Shingles are compared as 64-bit hashes. Tile and batch sizes do not affect the result.
    """
    hash_shingles = partial(_hash_shingles, width=shingle_words)
    compute_features = partial(
        _compute_set_features, width=shingle_words, scheme=scheme
    )
    batches = Batches.of(docs, batch_bytes)
    with overriding(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        features = materialize(
            batches.with_counts(
                hash_shingles, _BYTES_PER_WORD, compute_features, _SET_FEATURES_SCHEMA
            )
        )
    sets = materialize(
        features.filter(col("signatures").isNotNull())
        .drop("doc_id", "row_key")
        .dropDuplicates(["digest"])
        .withColumn("node", monotonically_increasing_id())
    )
    members = materialize(_assign_tiles(sets, tile_shingles))
    labels = _label_components(members, sets, scheme.percent).join(
        sets.select("node", "digest"), "node"
    )
    results = features.select("doc_id", "row_key", "n_shingles", "digest").join(
        labels, "digest", "left"
    )
    metric_cols = ["n_shingles"]
    if count_links:
        digest_counts = (
            features.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(count("*").alias("copies"))
        )
        link_counts = digest_counts.join(
            _count_linked_rows(members, sets, digest_counts, scheme.percent),
            "digest",
            "left",
        )
        n_links = zeroifnull(col("copies") - 1) + zeroifnull("linked")
        results = join_aggregates(results, link_counts, "digest", "left").withColumn(
            "n_links", n_links
        )
        metric_cols.append("n_links")

    empty_doc_key = when(col("n_shingles") == 0, struct("doc_id", "row_key"))
    group_key = struct("label", when(isnull("label"), col("digest")), empty_doc_key)
    grouped = materialize(
        results.select("doc_id", "row_key", *metric_cols, group_key.alias("group"))
    )
    sort_key = struct(isnull("doc_id").alias("last"), "doc_id", "row_key")
    groups = grouped.groupBy("group").agg(
        F.min(sort_key).alias("first"), count("*").alias("component_size")
    )
    drop_materialized(features, sets, members)
    return join_aggregates(grouped, groups, "group").select(
        *("doc_id", "row_key", *metric_cols),
        col("first.doc_id").alias("component_id"),
        "component_size",
        (sort_key == col("first")).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one row, with the lowest `doc_id`, per group from `near_duplicate_groups`."""
    canonical_keys = (
        near_duplicate_groups(docs, **options)
        .filter("is_first")
        .select("doc_id", "row_key")
    )
    return join_doc_results(
        deduplicate_by_key(docs, row_key()), canonical_keys, row_key(), "left_semi"
    )[0]


def _hash_shingles(text: bytes, width: int) -> np.ndarray:
    # On bytes, lower() and split() handle only ASCII letters and ASCII whitespace.
    word_hashes = hash_items(text.lower().split())
    return distinct(hash_ngrams(word_hashes, range(min(width, len(word_hashes)) or 1)))


def _compute_set_features(
    docs: pa.Table, counts: CountLookup, width: int, scheme: PartEnum
) -> Columns:
    """Compute the size and digest of each row's shingle set.

    Sets that could match another also get signatures, once per distinct set in the batch.
    """
    sizes, digests, features, seen = [], [], [], set()
    for text in docs["text"]:
        shingles = _hash_shingles(text.as_py(), width)
        digest = xxh3_128_digest(shingles)
        row_features = (None, None, None)
        if len(shingles) and digest not in seen:
            seen.add(digest)
            doc_freqs = counts(shingles)
            if 100 * np.count_nonzero(doc_freqs > 1) >= scheme.percent * len(shingles):
                signatures = scheme.signatures(shingles, doc_freqs).view(np.int64)
                row_features = (
                    _rarity_score(doc_freqs, digest),
                    shingles.tobytes(),
                    signatures,
                )
        sizes.append(len(shingles))
        digests.append(digest)
        features.append(row_features)
    feature_columns = dict(
        zip(("oddness", "shingles", "signatures"), zip(*features), strict=True)
    )
    id_columns = {name: docs[name] for name in ("doc_id", "row_key")}
    return id_columns | {"n_shingles": sizes, "digest": digests} | feature_columns


def _rarity_score(doc_freqs: np.ndarray, digest: bytes) -> int:
    """Score a set by mean inverse document frequency. Sets with low scores make good leaders."""
    return int(np.mean(1 / doc_freqs) * (1 << 30)) << 32 | int.from_bytes(digest[:4])


def _label_components(
    members: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return `(node, label)` for sets that share a signature, one label per connected component."""
    with_leaders = members.select(
        "tile", explode(array("node", "leader")).alias("node")
    )
    candidates = with_leaders.distinct().withColumn("label", col("node"))
    initial_labels = members.select("node", col("node").alias("label"))
    labels = materialize(
        _merge_similar_labels(initial_labels, candidates, sets, threshold_pct)
    )

    # Split each tile into two blocks: the sets connected to the leader, and the rest.
    assignments = members.join(labels, "node").join(
        labels.toDF("leader", "leader_label"), "leader"
    )
    in_leader_component = col("label") == col("leader_label")
    block = xxhash64("tile", in_leader_component)
    side = when(in_leader_component, col("label")).otherwise(block)
    assignments = materialize(
        assignments.select(
            "node", "label", "tile", block.alias("block"), side.alias("side")
        ).join(never_broadcast(sets.select("node", "signatures")), "node")
    )
    candidates, n_remaining = materialize_with_metrics(
        _tile_remaining_candidates(assignments), count("*")
    )
    drop_materialized(assignments)
    return (
        _merge_similar_labels(labels, candidates, sets, threshold_pct)
        if n_remaining
        else labels
    )


def _assign_tiles(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Return `(node, leader, tile)` for each set that shares a signature with another."""
    postings = sets.select("node", "oddness", explode("signatures").alias("signature"))
    shared_signatures = (
        postings.groupBy("signature")
        .agg(
            min_by("node", "oddness").alias("leader"),
            F.min("oddness").alias("oddness"),
            count("*").alias("holders"),
        )
        .filter(col("holders") > 1)
    )
    weights = sets.select(
        "node", greatest("n_shingles", lit(_MIN_WEIGHT)).alias("weight")
    )
    node_leaders = materialize(
        join_aggregates(
            postings.drop("oddness"), never_broadcast(shared_signatures), "signature"
        )
        .groupBy("node")
        .agg(min_by("leader", "oddness").alias("leader"))
        .join(weights, "node")
    )
    tile_counts = node_leaders.groupBy("leader").agg(
        ceil(F.sum("weight") / tile_shingles).alias("tiles")
    )
    tile = xxhash64("leader", pmod(xxhash64("node"), "tiles"))
    return join_aggregates(node_leaders, tile_counts, "leader").select(
        "node", "leader", tile.alias("tile")
    )


def _tile_remaining_candidates(assignments: DataFrame) -> DataFrame:
    """Return `(tile, node, label)` with a new tile per pair of blocks with unverified candidates.

    Skips blocks with the same `side` (already connected) or the same tile (already compared).
    """
    postings = assignments.select(
        "tile", "block", "side", explode("signatures").alias("signature")
    )
    unresolved_signatures = (
        postings.groupBy("signature")
        .agg(
            ((F.min("tile") < F.max("tile")) & (F.min("side") < F.max("side"))).alias(
                "open"
            )
        )
        .filter("open")
    )
    postings = materialize(
        postings.join(
            broadcast_if_small(unresolved_signatures), "signature", "left_semi"
        ).distinct()
    )
    # A signature's largest `side` is only on the right of the join, so it never pairs with itself.
    largest_sides = postings.groupBy("signature").agg(
        mode("side", deterministic=True).alias("largest")
    )
    smaller_sides = join_aggregates(postings, largest_sides, "signature").filter(
        col("side") != col("largest")
    )
    block_pairs = (
        smaller_sides.alias("a")
        .join(postings.alias("b"), "signature")
        .filter((col("a.side") != col("b.side")) & (col("a.tile") != col("b.tile")))
        .groupBy(sort_array(array("a.block", "b.block")).alias("blocks"))
        .agg(collect_set("signature").alias("common"))
        .select(
            xxhash64("blocks").alias("tile"), explode("blocks").alias("block"), "common"
        )
    )
    return (
        assignments.drop("tile")
        .join(never_broadcast(block_pairs), "block")
        .filter(size(array_intersect("signatures", "common")) > 0)
        .select("tile", "node", "label")
    )


def _merge_similar_labels(
    labels: DataFrame, candidates: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Compare the sets within each tile of `candidates` and merge the labels of similar sets."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile_labels = tile["label"].to_numpy()
        indices = np.array(
            list(spanning_links(_compare_tile_sets(tile, threshold_pct))), np.intp
        )
        edges = tile_labels[indices.reshape(-1, 2)]
        edges = edges[edges[:, 0] != edges[:, 1]]
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    edges = (
        candidates.join(never_broadcast(sets.select("node", "shingles")), "node")
        .groupBy("tile")
        .applyInArrow(find_edges, "a long, b long")
    )
    components = connected_components(edges).select(
        col("node").alias("label"), "component"
    )
    return labels.join(components, "label", "left").select(
        "node", coalesce("component", "label").alias("label")
    )


def _count_linked_rows(
    members: DataFrame, sets: DataFrame, digest_counts: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return `(digest, linked)`, the total row count of all other sets similar to each set.

    No candidate pair is skipped.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        tile_labels = tile["label"].to_numpy()
        adjacency = _compare_tile_sets(tile, threshold_pct) & (
            tile_labels[:, None] != tile_labels
        )
        weights = tile["copies"].to_numpy()
        return pa.table(
            {
                "digest": tile["digest"],
                "linked": [weights[mask].sum() for mask in adjacency],
            }
        )

    within_tile = members.select("tile", "node", col("node").alias("label"))
    assignments = members.withColumns(
        dict.fromkeys(("label", "block", "side"), col("tile"))
    )
    cross_tile = _tile_remaining_candidates(
        materialize(assignments.join(sets.select("node", "signatures"), "node"))
    )
    return (
        within_tile.union(cross_tile)
        .join(
            sets.select("node", "digest", "shingles").join(digest_counts, "digest"),
            "node",
        )
        .groupBy("tile")
        .applyInArrow(count_tile_links, "digest binary, linked long")
        .groupBy("digest")
        .agg(F.sum("linked").alias("linked"))
    )


def _compare_tile_sets(tile: pa.Table, threshold_pct: int) -> np.ndarray:
    shingles = [
        np.frombuffer(packed.as_buffer(), np.uint64) for packed in tile["shingles"]
    ]
    return similar_pairs(shingles, threshold_pct)
