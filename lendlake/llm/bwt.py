"""External-memory suffix array for a collection of short strings, built column by column.

Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing
datasets", 2012. Step j inserts every string's suffix of length j into the Burrows-Wheeler
transform (BWT) of the shorter suffixes, and updates the adjacent longest common prefix (LCP)
values. Each step reads the previous step's files and writes new ones using only sequential I/O.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

import numpy as np
from pyarrow.fs import FileSystem

# Symbols are byte values plus one; 0 is the sentinel that precedes each string.
_MARKER = 0
_ALPHABET = np.arange(256, dtype=np.uint8)

Chunk = tuple[np.ndarray, np.ndarray]


class SuffixIndex(NamedTuple):
    """Sorted suffixes, each with its string index, start offset and LCP with the previous one."""

    string: np.ndarray
    start: np.ndarray
    lcp: np.ndarray


class _Insertions(NamedTuple):
    """Entries to insert in one step, sorted by position in the output file."""

    place: np.ndarray
    cursor: np.ndarray
    lcp: np.ndarray
    next_lcp: np.ndarray


def build_suffix_index(
    strings: Sequence[bytes], temp_dir: str, chunk_size: int = 1 << 18
) -> SuffixIndex:
    """Sort the non-empty suffixes of `strings`, which must not contain 0xFF (UTF-8 never does).

    Temporary files are read `chunk_size` entries at a time. They are written to a new subdirectory
    of the URI `temp_dir`, and that subdirectory is deleted on return.
    """
    if not strings:
        return SuffixIndex(*np.empty((3, 0), np.int64))
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    text = np.frombuffer(b"\xff".join([b"", *strings]), np.uint8) + np.uint8(1)
    # Start shorter strings later, so all finish on the same step and files stay small for longer.
    length_order = np.argsort(-lengths, kind="stable")
    last_offsets = (np.cumsum(lengths + 1) - 1)[length_order]
    lengths = lengths[length_order]
    lcp_type = np.min_scalar_type(lengths[0] + 1)
    extended = _Insertions(*np.empty((2, 0), np.int64), *np.empty((2, 0), lcp_type))
    num_active = 0

    with _workspace(temp_dir, lcp_type) as files:
        for symbols_left in range(lengths[0], -1, -1):
            new_ids = np.flatnonzero(lengths == symbols_left)
            num_active, zero_lcp = num_active + len(new_ids), np.zeros(
                len(new_ids), lcp_type
            )
            # Empty suffixes sort before all others.
            empty_suffixes = _Insertions(
                new_ids, last_offsets[new_ids], zero_lcp, zero_lcp
            )
            extended = extended._replace(place=extended.place + num_active)
            inserts = _Insertions(
                *map(np.concatenate, zip(empty_suffixes, extended, strict=True))
            )
            scanner = _InsertionScanner(inserts)
            files.rewrite(
                scanner.passing(
                    _merge_insertions(files, inserts, text[inserts.cursor], chunk_size)
                )
            )
            extended = scanner.next_insertions(text)
        bwt, lcp = files.read(files.size)
    string_ids, offsets = _recover_suffix_positions(bwt, lengths)
    return SuffixIndex(
        *(column[len(strings) :] for column in (length_order[string_ids], offsets, lcp))
    )


class _IndexFiles:
    """The partial BWT and LCP arrays, stored as two files open for sequential reading."""

    def __init__(self, fs: FileSystem, work_dir: str, lcp_type: np.dtype):
        self._system = fs
        self._folder = work_dir
        self._types = (np.dtype(np.uint8), lcp_type)
        self._paths, self._readers, self.size = [], [], 0

    def read(self, count: int) -> Chunk:
        """Read the next `count` entries from both files."""
        if not count:
            return tuple(np.empty(0, dtype) for dtype in self._types)
        return tuple(
            np.frombuffer(reader.read(count * dtype.itemsize), dtype)
            for reader, dtype in zip(self._readers, self._types, strict=True)
        )

    def rewrite(self, chunks: Iterator[Chunk]) -> None:
        """Replace the current files with `chunks`, which may be read lazily from those files."""
        paths = [f"{self._folder}/{name}-{self.size}" for name in ("bwt", "lcp")]
        size = 0
        open_output = self._system.open_output_stream
        with open_output(paths[0]) as symbol_file, open_output(paths[1]) as lcp_file:
            for symbols, lcp in chunks:
                symbol_file.write(symbols)
                lcp_file.write(lcp)
                size += len(symbols)
        self.close()
        self._paths, self.size = paths, size
        self._readers = [self._system.open_input_stream(path) for path in paths]

    def close(self) -> None:
        """Close and delete the current files."""
        for reader, path in zip(self._readers, self._paths, strict=True):
            reader.close()
            self._system.delete_file(path)
        self._paths, self._readers = [], []


@contextmanager
def _workspace(parent: str, lcp_type: np.dtype) -> Iterator[_IndexFiles]:
    fs, path = FileSystem.from_uri(parent)
    work_dir = f"{path}/{uuid4().hex}"
    fs.create_dir(work_dir)
    files = _IndexFiles(fs, work_dir, lcp_type)
    try:
        yield files
    finally:
        files.close()
        fs.delete_dir(work_dir)


def _merge_insertions(
    files: _IndexFiles, inserts: _Insertions, symbols: np.ndarray, chunk_size: int
) -> Iterator[Chunk]:
    """Yield chunks of the existing entries with the insertions merged in at their positions."""
    total = files.size + len(inserts.place)
    carry_lcp = None
    for offset in range(0, total, chunk_size):
        size = min(chunk_size, total - offset)
        in_chunk = slice(*inserts.place.searchsorted((offset, offset + size)))
        positions = inserts.place[in_chunk] - offset
        is_existing = np.ones(size, bool)
        is_existing[positions] = False
        merged = np.empty(size, np.uint8)
        lcp = np.empty(size + 1, inserts.lcp.dtype)
        merged[is_existing], lcp[:size][is_existing] = files.read(size - len(positions))
        if carry_lcp is not None:
            lcp[0] = carry_lcp
        # An insertion changes the LCP of the following entry, which may be in the next chunk.
        lcp[positions + 1] = inserts.next_lcp[in_chunk]
        carry_lcp = None if is_existing[-1] else lcp[size]
        merged[positions], lcp[positions] = symbols[in_chunk], inserts.lcp[in_chunk]
        yield merged, lcp[:size]


class _InsertionScanner:
    """Computes the next step's insertion positions and LCP values while the BWT is being written.

    By LF mapping, the rank of suffix cS among suffixes starting with c equals the rank of the c
    preceding S among occurrences of c in the BWT. Its LCP with a neighbour cT is one plus the
    minimum LCP between the positions of S and T. A minimum of -1 means there is no such neighbour.
    """

    def __init__(self, inserts: _Insertions):
        count = len(inserts.place)
        self._new = inserts
        self._top = np.iinfo(inserts.lcp.dtype).max
        self._rank = np.empty(count, np.int64)
        self._back = np.empty(count, np.int64)
        self._forward = np.full(count + 1, -1)
        self._seen = np.zeros(256, np.int64)
        self._since_last = np.full(256, -1)
        # Per symbol, the insertion whose forward LCP awaits the next occurrence; `count` if none.
        self._waiting = np.full(256, count)

    def passing(self, chunks: Iterator[Chunk]) -> Iterator[Chunk]:
        """Scan each chunk to update the rank and LCP state, then yield it unchanged."""
        offset = 0
        for symbols, lcp in chunks:
            self._look_at(
                symbols, np.append(lcp, lcp.dtype.type([self._top] * 2)), offset
            )
            offset += len(symbols)
            yield symbols, lcp

    def next_insertions(self, text: np.ndarray) -> _Insertions:
        """Return the suffixes extended by one symbol, positioned among the non-empty suffixes."""
        symbols = text[self._new.cursor]
        order = np.argsort(symbols, kind="stable")[
            np.count_nonzero(symbols == _MARKER) :
        ]
        bucket_starts = np.cumsum(self._seen) - self._seen - self._seen[_MARKER]
        lcp_type = self._new.lcp.dtype
        return _Insertions(
            (bucket_starts[symbols] + self._rank)[order],
            self._new.cursor[order] - 1,
            (self._back + 1).astype(lcp_type)[order],
            (self._forward + 1).astype(lcp_type)[order],
        )

    def _look_at(self, symbols: np.ndarray, lcp: np.ndarray, offset: int) -> None:
        size = len(symbols)
        order = np.argsort(symbols, kind="stable")
        bucket_starts = symbols.take(order).searchsorted(_ALPHABET)
        bucket_ends = np.append(bucket_starts[1:], size)
        present = np.flatnonzero(bucket_starts < bucket_ends)

        boundary_lcp = self._since_last.copy()
        prefix_min = _range_min(
            lcp, np.zeros_like(present), order[bucket_starts[present]]
        )
        boundary_lcp[present] = np.minimum(boundary_lcp[present], prefix_min)
        self._forward[self._waiting[present]] = boundary_lcp[present]
        self._waiting[present] = len(self._rank)

        in_chunk = slice(*self._new.place.searchsorted((offset, offset + size)))
        positions = self._new.place[in_chunk] - offset
        new_symbols = symbols[positions].astype(np.intp)
        inverse_order = np.empty(size, np.int32)
        inverse_order[order] = np.arange(size, dtype=np.int32)
        sorted_pos = inverse_order[positions].astype(np.intp)
        rank = sorted_pos - bucket_starts[new_symbols]
        first_idx = np.flatnonzero(rank == 0)
        last_idx = np.flatnonzero(sorted_pos + 1 == bucket_ends[new_symbols])
        prev_pos = order[sorted_pos - 1]
        next_pos = order.take(sorted_pos + 1, mode="clip")
        prev_pos[first_idx], next_pos[last_idx] = (
            positions[first_idx] - 1,
            positions[last_idx] + 1,
        )

        self._rank[in_chunk] = self._seen[new_symbols] + rank
        self._back[in_chunk] = _range_min(lcp, prev_pos + 1, positions)
        self._back[in_chunk][first_idx] = boundary_lcp[new_symbols[first_idx]]
        self._forward[in_chunk] = _range_min(lcp, positions + 1, next_pos)
        self._forward[in_chunk][last_idx] = -1
        self._waiting[new_symbols[last_idx]] = in_chunk.start + last_idx

        self._seen += bucket_ends - bucket_starts
        np.minimum(self._since_last, lcp.min(), out=self._since_last)
        last_pos = order[bucket_ends[present] - 1]
        self._since_last[present] = _range_min(
            lcp, last_pos + 1, np.full_like(last_pos, size)
        )


def _range_min(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum of `values` over each inclusive range `[starts[i], ends[i]]`."""
    minima = np.minimum(values[starts], values[ends])
    long_ranges = np.flatnonzero(ends - starts > 1)[::-1]
    if len(long_ranges):
        # reduceat also reduces the gaps between ranges; descending order keeps those gaps empty.
        bounds = np.stack([starts[long_ranges], ends[long_ranges] + 1], axis=1).ravel()
        minima[long_ranges] = np.minimum.reduceat(values, bounds)[::2]
    return minima


def _recover_suffix_positions(
    bwt: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Recover each entry's string index and offset by LF-mapping all strings from their ends."""
    lf_mapping = np.empty(len(bwt), np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
    string_ids = np.empty_like(lf_mapping)
    offsets = np.empty_like(lf_mapping)
    active_ids = positions = np.arange(len(lengths))
    for suffix_length in range(lengths.max() + 1):
        starts = lengths[active_ids] - suffix_length
        string_ids[positions], offsets[positions] = active_ids, starts
        active_ids = active_ids[starts > 0]
        positions = lf_mapping[positions[starts > 0]]
    return string_ids, offsets
