"""Tests that global counts of packed keys are mapped back to the documents containing them."""

import numpy as np

from lendlake.llm import batches
from lendlake.llm.hashing import hash_items
from tests.llm.support import make_docs_df
from tests.support import rows_of


def test_counts_keys_across_batches_and_shards_and_reuses_shuffle(spark, monkeypatch):
    def extract_keys(text: bytes) -> np.ndarray:
        return hash_items(text.split())

    def process_batch(docs, get_counts):
        return {
            "found": [
                get_counts(extract_keys(text)) for text in docs["text"].to_pylist()
            ]
        }

    monkeypatch.setattr(batches, "_SHARD_KEYS", 500)
    docs = make_docs_df(
        spark, [(n, f"everywhere pair{n // 2} own{n}") for n in range(300)]
    )
    key_counts = batches.Batches.of(docs, 2000).with_counts(
        extract_keys, 6, process_batch, "found array<long>"
    )
    assert rows_of(key_counts) == [([300, 2, 1],)] * 300
    assert (
        "ReusedExchange" in key_counts._jdf.queryExecution().executedPlan().toString()
    )
