"""Parse and checksum formatted conversations to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.llm.chat_template import parse, unescape

_DIGESTS_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, rewrites_history boolean
"""
_PENDING_SCHEMA = (
    "part long, formatted string, loss_spans array<struct<start: long, end: long>>"
)


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Checksum each conversation that `format_conversations` rendered with the default template.

    `turns_sha256` covers the role and text of every turn parsed from the output, each followed by
    a newline. `loss_chars` and `loss_sha256` cover the unescaped text selected by the loss mask.

    Single-part conversations are hashed before the shuffle. SHA-256 is sequential, so the parts of
    a multipart conversation are streamed through one task in order, in small batches.
    """
    final_schema, interim_schema = (
        StructType.fromDDL(ddl)
        for ddl in (_DIGESTS_SCHEMA, f"{_DIGESTS_SCHEMA}, {_PENDING_SCHEMA}")
    )
    final_arrow_schema = to_arrow_schema(final_schema)
    interim_arrow_schema = to_arrow_schema(interim_schema)

    def digest_single_part(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            _digest_parts([part]) if part["n_parts"] == 1 else part
            for part in _batches_to_records(batches)
        )
        return _records_to_batches(rows, interim_arrow_schema)

    def digest_multipart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = (
            rows
            for _, rows in groupby(_batches_to_records(batches), itemgetter("conv_id"))
        )
        return _records_to_batches(map(_finalize_digest, groups), final_arrow_schema)

    return (
        parts.drop("turns")
        .mapInArrow(digest_single_part, interim_schema)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(digest_multipart, final_schema)
    )


def _finalize_digest(rows: Iterator[dict]) -> dict:
    first = next(rows)
    return first if first["formatted"] is None else _digest_parts(chain([first], rows))


def _digest_parts(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    result = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        formatted = part["formatted"]
        for role, text in parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            result["n_turns"] += 1
        for span in part["loss_spans"]:
            text = unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            result["loss_chars"] += len(text)
        result["conv_id"] = part["conv_id"]
        result["formatted_chars"] += len(formatted)
        result["rewrites_history"] |= part["rewrites_history"]
    return result | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _batches_to_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())


def _records_to_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema)
        for chunk in batched(records, 256)
    )
