"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

Models are trained in parallel with FTRL on shards of the labelled texts, and their weights averaged.
The weights are sparse, so the model is broadcast and the corpus is scored without a shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from lendlake.llm.corpus import doc_id, row_key, text_or_empty, with_fields
from lendlake.llm.ftrl import PRIOR_LOG_ODDS, Ftrl, sigmoid
from lendlake.llm.hashing import combine_hashes, distinct, hash_ngrams, hash_items
from lendlake.llm.memory import release_freed_memory
from lendlake.sources.scratch import drop_materialized, materialize_with_metrics

_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Features:
    """A feature hasher that maps words and n-grams to `2 ** bits` buckets each.

    An n-gram is defined by its word offsets: `(0, 1)` is a bigram and `(0, 2)` is a skip-gram.
    N-grams are numerous and mostly rare, so they are scaled by `gram_value` relative to words.
    """

    bits: int = 22
    grams: tuple[tuple[int, ...], ...] = ((0, 1), (0, 2))
    gram_value: float = 0.25

    @property
    def dimensions(self) -> int:
        """The feature vector size: word buckets, then n-gram buckets, then a bias term."""
        return (2 << self.bits) + 1

    def coordinates(self, text: str) -> np.ndarray:
        """Return the sorted indices of the text's non-zero features."""
        word_hashes = hash_items(" ".join(_WORD.findall(text.lower())).encode().split())
        shift = np.uint64(64 - self.bits)
        ngram_base = np.uint64(1 << self.bits)
        indices = [word_hashes >> shift, np.array([self.dimensions - 1], np.uint64)]
        for seed, offsets in enumerate(self.grams):
            indices.append(
                combine_hashes(hash_ngrams(word_hashes, offsets), seed) >> shift
                | ngram_base
            )
        return distinct(np.concatenate(indices).astype(np.int32))

    def values(self, coordinates: np.ndarray) -> np.ndarray:
        """Return feature values, mildly length-normalized as a word matters less in a long text."""
        n_words = coordinates.searchsorted(np.int32(1 << self.bits))
        values = np.full(len(coordinates), (100 / max(n_words, 30)) ** 0.25)
        values[n_words:] *= self.gram_value
        values[-1] = 1.0
        return values


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model that stores only non-zero weights, at most `features.dimensions` of them."""

    features: Features
    coordinates: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add a column with the probability that each row's text is toxic.

        Scores depend only on the text, so duplicate rows score equally, as do all rows without words.
        """
        features = self.features
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(
            (self.coordinates, self.weights)
        )

        @arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(features.dimensions, np.float32)
            np.put(weights, *broadcast_weights.value)
            for texts in batches:
                indices = (features.coordinates(text.as_py()) for text in texts)
                margins = np.array(
                    [weights[idx] @ features.values(idx) for idx in indices]
                )
                yield pa.array(sigmoid(PRIOR_LOG_ODDS + margins), pa.float64())

        return with_fields(
            docs, struct(predict_probability(text_or_empty()).alias(column))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    features: Features = Features(),
    learner: Ftrl = Ftrl(),
    epochs: int = 6,
    max_labels: int = 100_000,
    shard_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in `labels(doc_id, toxic)`.

    At most `max_labels` labels are used, sampled by a hash of the id. Null ids and labels are
    ignored, and a document with multiple labels is toxic if any is positive. Without labels, all
    texts score about 0.12. The model does not depend on row order or partitioning.
    """
    sampled_labels = (
        labels.select(doc_id(), (col("toxic").cast("int") != 0).alias("toxic"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    labelled = docs.select(doc_id(), "text").join(broadcast(sampled_labels), "doc_id")
    examples, n_bytes = materialize_with_metrics(
        labelled.select(
            row_key().alias("row_key"), text_or_empty().alias("text"), "toxic"
        ),
        zeroifnull(F.sum(octet_length("text"))),
    )
    n_shards = n_bytes // shard_bytes + 1

    def fit_shard(shard: pa.Table) -> pa.Table:
        release_freed_memory()
        indices = [features.coordinates(text.as_py()) for text in shard["text"]]
        toxic = shard["toxic"].to_pylist()
        rows = np.argsort(shard["row_key"].to_numpy())
        rng = np.random.default_rng(0)
        training_order = np.concatenate([rng.permutation(rows) for _ in range(epochs)])
        stream = (
            (indices[row], features.values(indices[row]), toxic[row])
            for row in training_order
        )
        coordinates, weights = learner.fit(stream, features.dimensions)
        return pa.table({"coordinate": coordinates, "weight": weights})

    averaged_weights = (
        examples.withColumn("shard", pmod("row_key", n_shards).cast("int"))
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "coordinate long, weight float")
        .groupBy("coordinate")
        .agg((F.sum("weight") / n_shards).alias("weight"))
        .toArrow()
        .sort_by("coordinate")
    )
    drop_materialized(examples)
    return ToxicityModel(
        features, *(column.to_numpy() for column in averaged_weights.columns)
    )
