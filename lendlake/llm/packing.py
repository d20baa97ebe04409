"""Pack documents into training sequences by concatenating and chunking.

The first pass tokenises each document and records its offset within its partition. Prefix sums
over the partition totals convert that to an offset in a global token stream, which the second pass
splits into sequences. Computing offsets shuffles no tokens, and only the last sequence is partial.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    repeat,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    zeroifnull,
)

from lendlake.llm.corpus import doc_id, text_or_empty
from lendlake.llm.tokens import ID_TYPE, Encoder, default_tokenizer_file
from lendlake.operators.joins import broadcast_if_small
from lendlake.session import overriding
from lendlake.sources.scratch import materialize

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8000000"}


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    length: int = 1024,
    eos_id: int = 0,
) -> DataFrame:
    """Pack documents into sequences of `length` tokens, returning one row per document segment.

    Each document is encoded as its token ids followed by `eos_id`, so an empty text yields only
    that id, and `doc_tokens` includes it. A segment has `length` ids, from `start` in its document,
    at `offset` in sequence `sequence_id`. `ids` stores them as little-endian uint32 values.

    Documents are concatenated in input partition and row order. Every row is packed, including
    duplicates. `tokenizer_file` only needs to exist on the machine that calls this function.
    """
    if length < 1:
        raise ValueError("a sequence needs room for at least one token")
    # Materialize so that the second pass reads the same partitions the totals were computed from.
    with overriding(docs.sparkSession, _SMALL_BATCH_CONF):
        tokens = materialize(
            _tokenise_documents(
                docs, tokenizer_file or default_tokenizer_file(), eos_id
            )
        )
    totals = tokens.groupBy("partition").agg(F.sum("doc_tokens").alias("total"))
    preceding = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = totals.select(
        "partition", zeroifnull(F.sum("total").over(preceding)).alias("base")
    )

    doc_start = col("first")
    doc_end = col("first") + col("doc_tokens")
    sequence_ids = expr(
        f"sequence(first div {length}, (first + doc_tokens - 1) div {length})"
    )
    seq_start = col("sequence_id") * length
    segment_start = greatest(doc_start, seq_start)
    start = segment_start - doc_start
    size = least(doc_end, seq_start + length) - segment_start
    id_width = ID_TYPE.itemsize
    ids = substring(
        "ids", (start * id_width + 1).cast("int"), (size * id_width).cast("int")
    )
    return (
        tokens.join(broadcast_if_small(partition_offsets), "partition")
        .withColumn("first", col("base") + col("local_start"))
        .withColumn("sequence_id", explode(sequence_ids))
        .select(
            "sequence_id",
            (segment_start - seq_start).alias("offset"),
            "doc_id",
            start.alias("start"),
            size.alias("length"),
            "doc_tokens",
            ids.alias("ids"),
        )
    )


def assemble_sequences(
    segments: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate segments from `pack_documents` into `(sequence_id, n_tokens, boundaries, ids)`.

    `boundaries` lists `(offset, doc_id, start, length)` in order, for masking attention between
    documents. A short sequence is padded to `length`, unless its own length is a power of two.
    """
    boundary = struct("offset", "doc_id", "start", "length").alias("boundary")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(boundary, "ids"))).alias("pieces"),
    )
    pad_length = when(bit_count("n_tokens") == 1, 0).otherwise(length - col("n_tokens"))
    pad_hex = lit(np.array(pad_id, ID_TYPE).tobytes().hex())
    padding = unhex(repeat(pad_hex, pad_length.cast("int")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.boundary").alias("boundaries"),
        concat(token_ids, padding).alias("ids"),
    )


def _tokenise_documents(docs: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    """Return each document's token ids and its token offset within its partition."""
    encoder = Encoder(tokenizer_file)
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for batch in batches:
            encoded = encoder.encode(batch["text"])
            for start in range(0, len(batch), 1000):
                doc_ids = batch["doc_id"][start : start + 1000]
                ids = [
                    next(encoded).astype(ID_TYPE).tobytes() + eos_bytes for _ in doc_ids
                ]
                sizes = np.fromiter(map(len, ids), np.int64) // ID_TYPE.itemsize
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "partition": np.full(len(ids), partition_id, np.int32),
                        "local_start": token_offset + np.cumsum(sizes) - sizes,
                        "doc_tokens": sizes,
                        "ids": pa.array(ids, pa.binary()),
                    }
                )
                token_offset += int(sizes.sum())
        encoder.unload()

    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        tokenise,
        "doc_id long, partition int, local_start long, doc_tokens long, ids binary",
    )
