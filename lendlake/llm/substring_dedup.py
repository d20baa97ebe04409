"""Exact substring deduplication across a corpus using suffix arrays.

A corpus-wide index does not fit on one machine, and column-wise construction works best on many
short strings. The corpus is therefore partitioned into collections that co-locate equal windows:

- A window's *anchor* is its minimizer (minimum-hash short substring), so equal windows share it.
- Consecutive windows usually share an anchor, and together they form a *segment*.
- Segments are partitioned by anchor. If an anchor is unique in the corpus, so are all windows of
  its segment, which skips the shuffle. Duplicate segments are indexed once, at the first occurrence.

In a collection's suffix array, equal windows form runs whose longest common prefix (LCP) is at
least the window length. Hashes only determine partitioning; removal is based on exact byte matches.
"""

from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from lendlake.llm.batches import BATCH_BYTES, Batches, Columns, CountLookup
from lendlake.llm.bwt import build_suffix_index
from lendlake.llm.hashing import combine_hashes, hash_items, find_run_starts
from lendlake.sources.scratch import intermediate_folder

# Sentinel for a null `doc_id`, so that nulls sort last.
_MAX_ID = np.iinfo(np.int64).max

# Number of windows processed at a time when computing the anchors of a long text.
_WINDOWS_PER_CHUNK = 1 << 18

_RANGES_SCHEMA = "batch long, row_key long, doc_id long, start long, end long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _Segments(NamedTuple):
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = 100,
    *,
    batch_bytes: int = BATCH_BYTES,
    crowd: int = 20_000,
    work_folder: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also starts earlier in the corpus.

    Returns `doc_id`, `n_bytes`, `spans` (the maximal removed byte ranges), `kept` (the remaining
    bytes) and `text` (`kept` decoded, with U+FFFD for truncated characters). Occurrences are ordered
    by `doc_id`, then by start offset, so identical rows are not deduplicated against each other and
    get the same result. Matches may overlap, but never cross document boundaries.

    To limit skew, windows whose anchor occurs more than `crowd` times are partitioned individually.
    Neither `crowd` nor `batch_bytes` affects the result. Index files are written under the URI
    `work_folder` (by default in the shared folder), which must be accessible to pyarrow.
    """
    if window < 8:
        raise ValueError("a window needs at least 8 bytes")
    batches = Batches.of(docs, batch_bytes)
    segments = batches.with_counts(
        lambda text: _split_into_segments(text, window).anchor,
        bytes_per_key=(window - _anchor_bytes(window)) // 2 + 1,
        work=partial(
            _find_repeated_segments,
            window=window,
            crowd=crowd,
            collections=2 * batches.n_bytes // batch_bytes + 1,
        ),
        ddl=f"collection long, anchor int, segment binary, {_RANGES_SCHEMA}",
    )
    folder = work_folder or quote(intermediate_folder(docs.sparkSession), safe=":/@")

    def find_repeats(collection: pa.Table) -> pa.Table:
        return _find_repeated_ranges(collection, window, folder)

    repeats = segments.groupBy("collection").applyInArrow(find_repeats, _RANGES_SCHEMA)
    deduplicated = batches.with_rows(repeats, _remove_ranges, _RESULT_SCHEMA)
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def _anchor_bytes(window: int) -> int:
    """Return the anchor size: the largest power of two <= `window` / 3, with a minimum of 8."""
    return max(8, 1 << (window // 3).bit_length() - 1)


def _split_into_segments(text: bytes, window: int) -> _Segments:
    """Group consecutive windows by anchor position, breaking hash ties by the leftmost position."""
    width = _anchor_bytes(window)
    parts = [(np.empty(0, np.uint64), *np.empty((2, 0), np.int64))]
    shift = np.uint64(32)
    for offset in range(0, len(text) - window + 1, _WINDOWS_PER_CHUNK):
        chunk = text[offset : offset + _WINDOWS_PER_CHUNK + window - 1]
        hashes = combine_hashes(np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1), 0)
        covered = 8
        while covered < width:
            hashes = combine_hashes(hashes[:-covered], hashes[covered:])
            covered = 2 * covered

        minimizers = hashes >> shift << shift | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, window - width + 1 - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        starts = find_run_starts(minimizers)
        ends = np.append(starts[1:], len(minimizers)) + window - 1
        # Minimum hashes are biased towards small values, so rehash for a uniform distribution.
        anchors = combine_hashes(hashes[minimizers[starts].astype(np.uint32)], 1)
        parts.append((anchors, offset + starts, offset + ends))
    return _Segments(*map(np.concatenate, zip(*parts, strict=True)))


def _find_repeated_segments(
    docs: pa.Table, counts: CountLookup, window: int, crowd: int, collections: int
) -> Columns:
    """Return the first occurrence in this batch of each segment whose anchor is not unique.

    Later occurrences are duplicates regardless of the index result for the first. They are emitted
    as merged ranges without content, so heavily duplicated text adds no indexing cost.
    """
    doc_ids = docs["doc_id"].fill_null(_MAX_ID).to_numpy()
    contents, parts = [], []
    for row, value in enumerate(docs["text"]):
        text = value.as_py()
        anchor, start, end = _split_into_segments(text, window)
        frequency = counts(anchor)
        is_regular, is_skewed = (frequency > 1) & (frequency <= crowd), frequency > max(
            crowd, 1
        )
        contents += [
            text[a:b]
            for a, b in zip(start[is_regular].tolist(), end[is_regular].tolist())
        ]
        parts.append(
            (
                anchor[is_regular],
                start[is_regular],
                end[is_regular],
                np.full(is_regular.sum(), row),
            )
        )
        for first, last in zip(
            start[is_skewed].tolist(), (end[is_skewed] - window).tolist()
        ):
            windows = [
                text[offset : offset + window] for offset in range(first, last + 1)
            ]
            offsets = np.arange(first, last + 1)
            contents += windows
            parts.append(
                (
                    hash_items(windows),
                    offsets,
                    offsets + window,
                    np.full(len(offsets), row),
                )
            )
    key, start, end, row = map(np.concatenate, zip(*parts, strict=True))

    encoded = pa.array(contents, pa.binary()).dictionary_encode()
    is_duplicate = _has_earlier_occurrence(
        encoded.indices.to_numpy(), doc_ids[row], start
    )
    dup_row, dup_start, dup_end = _merge_ranges(
        row[is_duplicate], start[is_duplicate], end[is_duplicate]
    )
    batch = docs["batch"][0].as_py()
    rows = np.append(row[~is_duplicate], dup_row)
    keys = np.append(key[~is_duplicate], np.full(len(dup_row), batch, np.uint64))
    first_segments = encoded.filter(~is_duplicate).dictionary_decode()
    return {
        "collection": (keys % np.uint64(collections)).astype(np.int64),
        "anchor": keys.astype(np.int32),
        "segment": pa.concat_arrays(
            [first_segments, pa.nulls(len(dup_row), pa.binary())]
        ),
        "batch": np.full(len(rows), batch),
        "row_key": docs["row_key"].take(rows),
        "doc_id": doc_ids[rows],
        "start": np.append(start[~is_duplicate], dup_start),
        "end": np.append(end[~is_duplicate], dup_end),
    }


def _find_repeated_ranges(collection: pa.Table, window: int, folder: str) -> pa.Table:
    """Return the byte ranges of all windows in a collection that have an earlier occurrence."""
    is_segment = collection["segment"].is_valid().to_numpy()
    ranges = collection.drop_columns(["collection", "anchor", "segment"])
    known_duplicates = ranges.filter(~is_segment)
    ranges = ranges.filter(is_segment)
    encoded = collection["segment"].combine_chunks().drop_null().dictionary_encode()
    doc_ids = ranges["doc_id"].to_numpy()
    starts = ranges["start"].to_numpy()
    is_duplicate = _has_earlier_occurrence(encoded.indices.to_numpy(), doc_ids, starts)

    # After deduplication, a segment with a unique anchor cannot share a window with another.
    anchors = collection["anchor"].to_numpy()[is_segment][~is_duplicate]
    _, anchor_indices, anchor_counts = np.unique(
        anchors, return_inverse=True, return_counts=True
    )
    candidate_rows = np.flatnonzero(~is_duplicate)[anchor_counts[anchor_indices] > 1]
    index = build_suffix_index(
        encoded.take(candidate_rows).dictionary_decode().to_pylist(), folder
    )
    matches_prev = index.lcp >= window
    in_run = np.flatnonzero(matches_prev | np.append(matches_prev[1:], False))
    row = candidate_rows[index.string[in_run]]
    start = starts[row] + index.start[in_run]
    repeated = _has_earlier_occurrence(
        np.cumsum(~matches_prev[in_run]), doc_ids[row], start
    )
    row, start, end = _merge_ranges(
        row[repeated], start[repeated], start[repeated] + window
    )

    matches = ranges.drop_columns(["start", "end"]).take(row)
    matches = matches.append_column("start", pa.array(start)).append_column(
        "end", pa.array(end)
    )
    return pa.concat_tables([known_duplicates, ranges.filter(is_duplicate), matches])


def _has_earlier_occurrence(
    group: np.ndarray, doc_ids: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Flag positions after the earliest in their group. Group ids are small non-negative integers."""
    min_doc_id, min_start = np.full((2, group.max(initial=0) + 1), _MAX_ID)
    np.minimum.at(min_doc_id, group, doc_ids)
    in_first_doc = doc_ids == min_doc_id[group]
    np.minimum.at(min_start, group[in_first_doc], start[in_first_doc])
    return ~in_first_doc | (start > min_start[group])


def _merge_ranges(
    row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent ranges within each row and return them in sorted order."""
    start_key = row << 32 | start
    order = np.argsort(start_key)
    start_key = start_key[order]
    max_end_key = np.maximum.accumulate((row << 32 | end)[order])
    is_start = start_key > np.append(-1, max_end_key[:-1])
    return (
        row[order][is_start],
        start[order][is_start],
        max_end_key[np.roll(is_start, -1)] & 0xFFFFFFFF,
    )


def _remove_ranges(docs: pa.Table, repeats: pa.Table) -> Columns:
    keys, doc_key_indices = np.unique(docs["row_key"].to_numpy(), return_inverse=True)
    range_key_indices, start, end = _merge_ranges(
        keys.searchsorted(repeats["row_key"].to_numpy()),
        repeats["start"].to_numpy(),
        repeats["end"].to_numpy(),
    )
    bounds = range_key_indices.searchsorted(np.arange(len(keys) + 1))
    sizes, spans, retained_bytes = [], [], []
    for key_index, value in zip(doc_key_indices, docs["text"], strict=True):
        text, doc_slice = value.as_py(), slice(bounds[key_index], bounds[key_index + 1])
        starts, ends = start[doc_slice].tolist(), end[doc_slice].tolist()
        sizes.append(len(text))
        spans.append(list(zip(starts, ends, strict=True)))
        retained_bytes.append(
            b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
        )
    return {
        "doc_id": docs["doc_id"],
        "n_bytes": sizes,
        "spans": spans,
        "kept": retained_bytes,
    }
