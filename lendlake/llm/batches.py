"""Count hashed keys across the corpus and join the counts back to document batches.

A text has about as many shingles as words, far too many for one Spark row each. Instead, documents
are hash-partitioned into batches of a few megabytes, and keys are shuffled as packed arrays. Each
batch counts its own keys, shards sum the partial counts, and the few duplicate keys are sent back
to their batches. Pre-aggregation sends each key once per batch, which limits skew from hot keys.

All steps over the same `Batches` within one query reuse a single shuffle of the texts.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, pmod, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.llm.corpus import doc_id, row_key, text_or_empty
from lendlake.llm.hashing import find_run_starts
from lendlake.llm.memory import release_freed_memory

BATCH_BYTES = 4 << 20

# Per-row overhead in bytes, excluding the text, and the target number of keys per shard.
_ROW_BYTES = 64
_SHARD_KEYS = 2_000_000

CountLookup = Callable[[np.ndarray], np.ndarray]
Columns = dict[str, object]


@dataclass(frozen=True)
class Batches:
    """Batched documents as `(batch, doc_id, row_key, text)` rows, with text as UTF-8 bytes."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> Self:
        """Batch by a hash of id and text, so retries are deterministic and duplicates spread out."""
        row_bytes = zeroifnull(octet_length(col("text").cast("string"))) + _ROW_BYTES
        n_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
        df = docs.select(
            doc_id(),
            row_key().alias("row_key"),
            text_or_empty().cast("binary").alias("text"),
        )
        return cls(
            df.withColumn("batch", pmod("row_key", n_bytes // batch_bytes + 1)), n_bytes
        )

    def with_rows(
        self, other: DataFrame, work: Callable[[pa.Table, pa.Table], Columns], ddl: str
    ) -> DataFrame:
        """Cogroup the documents with `other` on `batch` and apply `work` to each group."""
        schema = StructType.fromDDL(ddl)
        arrow_schema = to_arrow_schema(schema)

        def process_batch(docs: pa.Table, other_rows: pa.Table) -> pa.Table:
            release_freed_memory()
            return pa.table(work(docs, other_rows), arrow_schema)

        cogrouped = self.rows.groupBy("batch").cogroup(other.groupBy("batch"))
        return cogrouped.applyInArrow(process_batch, schema)

    def with_counts(
        self,
        extract_keys: Callable[[bytes], np.ndarray],
        bytes_per_key: int,
        work: Callable[[pa.Table, CountLookup], Columns],
        ddl: str,
    ) -> DataFrame:
        """Call `work` with each batch and a lookup function for its keys' corpus-wide counts.

        Only 32 bits of a key are compared within a shard, so collisions inflate about one count in
        2,000. Counts are never underestimated and are consistent across batches.
        """
        num_shards = self.n_bytes // bytes_per_key // _SHARD_KEYS + 1

        def count_batch_keys(docs: pa.Table) -> pa.Table:
            keys = np.concatenate([extract_keys(text.as_py()) for text in docs["text"]])
            return _partition_by_shard(
                docs["batch"][0].as_py(), _compute_slots(keys, num_shards)
            )

        def apply_with_counts(docs: pa.Table, duplicates: pa.Table) -> Columns:
            # Append a maximum-value sentinel so that searchsorted always returns a valid index.
            slots = np.append(
                _unpack_binary(duplicates["slots"], np.uint64), ~np.uint64(0)
            )
            order = np.argsort(slots, kind="stable")
            totals = np.append(_unpack_binary(duplicates["totals"], np.int64), 1)[order]
            slots = slots[order]

            def lookup_counts(keys: np.ndarray) -> np.ndarray:
                query_slots = _compute_slots(keys, num_shards)
                indices = slots.searchsorted(query_slots)
                return np.where(slots[indices] == query_slots, totals[indices], 1)

            return work(docs, lookup_counts)

        duplicates_df = (
            self.rows.groupBy("batch")
            .applyInArrow(
                count_batch_keys, "shard long, batch long, keys binary, counts binary"
            )
            .groupBy("shard")
            .applyInArrow(
                _find_duplicate_keys, "batch long, slots binary, totals binary"
            )
        )
        return self.with_rows(duplicates_df, apply_with_counts, ddl)


def _compute_slots(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Encode each key as a slot: its shard id in the high 32 bits, with the low 32 unchanged."""
    shift = np.uint64(32)
    return (
        (keys >> shift) * np.uint64(num_shards)
    ) >> shift << shift | keys & np.uint64(0xFFFFFFFF)


def _partition_by_shard(batch: int, slots: np.ndarray) -> pa.Table:
    slots.sort()
    run_starts = find_run_starts(slots)
    counts = np.diff(run_starts, append=len(slots))
    slots = slots[run_starts]
    shard_ids = (slots >> np.uint64(32)).astype(np.int64)
    shard_starts = find_run_starts(shard_ids)
    return pa.table(
        {
            "shard": shard_ids[shard_starts],
            "batch": np.full(len(shard_starts), batch),
            "keys": _pack_binary(slots.astype(np.uint32), shard_starts),
            "counts": _pack_binary(counts.astype(np.uint32), shard_starts),
        }
    )


def _find_duplicate_keys(shard: pa.Table) -> pa.Table:
    keys, counts = (
        _unpack_binary(shard[name], np.uint32) for name in ("keys", "counts")
    )
    duplicate_indices = np.flatnonzero((counts > 1) | _duplicate_mask(keys))
    _, key_ids = np.unique(keys[duplicate_indices], return_inverse=True)
    totals = np.bincount(key_ids, counts[duplicate_indices]).astype(np.int64)[key_ids]

    row_ends = (
        np.cumsum([len(packed.as_buffer()) for packed in shard["keys"]])
        // keys.itemsize
    )
    source_rows = row_ends.searchsorted(duplicate_indices, side="right")
    batch_starts = find_run_starts(source_rows)
    slots = keys[duplicate_indices] | np.uint64(shard["shard"][0].as_py() << 32)
    return pa.table(
        {
            "batch": shard["batch"].take(source_rows[batch_starts]),
            "slots": _pack_binary(slots, batch_starts),
            "totals": _pack_binary(totals, batch_starts),
        }
    )


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    equals_prev = sorted_values[1:] == sorted_values[:-1]
    mask = np.zeros(len(values), bool)
    mask[order[1:][equals_prev]] = mask[order[:-1][equals_prev]] = True
    return mask


def _pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Split an array at `starts` and pack each segment into one binary value."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
