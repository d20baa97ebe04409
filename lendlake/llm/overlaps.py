"""Exact pairwise Jaccard similarity checks for the small number of sets in one tile."""

from collections.abc import Iterator, Sequence

import numpy as np

from lendlake.llm.hashing import find_run_starts

# Elements per matrix multiplication; counts up to this size are exact in float32.
_COLUMNS = 1024


def similar_pairs(sets: Sequence[np.ndarray], percent: int) -> np.ndarray:
    """Return a boolean matrix of pairs with Jaccard similarity >= `percent`, without self-pairs."""
    sizes = np.array([len(elements) for elements in sets])
    overlaps = intersection_sizes(sets)
    is_similar = np.empty(overlaps.shape, bool)
    for i, overlap in enumerate(overlaps):
        is_similar[i] = (100 + percent) * overlap.astype(np.int64) >= percent * (
            sizes[i] + sizes
        )
    np.fill_diagonal(is_similar, False)
    return is_similar


def spanning_links(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield `(index, root)` edges from each non-root set to its connected component's root.

    The root is the lowest index in the component.
    """
    unvisited = np.ones(len(adjacency), bool)
    for root in range(len(adjacency)):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while frontier:
            neighbours = np.flatnonzero(adjacency[frontier.pop()] & unvisited).tolist()
            unvisited[neighbours] = False
            frontier += neighbours
            yield from ((neighbour, root) for neighbour in neighbours)


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    set_ids = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order]
    starts = find_run_starts(elements[order])
    frequencies = np.diff(starts, append=len(elements))

    # Order columns by the first set containing each element, so each product has few rows.
    starts = starts[frequencies > 1]
    frequencies = frequencies[frequencies > 1]
    column_order = np.argsort(set_ids[starts], kind="stable")
    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    for offset in range(0, len(starts), _COLUMNS):
        batch = column_order[offset : offset + _COLUMNS]
        counts = frequencies[batch]
        shifts = np.repeat(starts[batch] - np.cumsum(counts) + counts, counts)
        batch_sets, rows = np.unique(
            set_ids[shifts + np.arange(len(shifts))], return_inverse=True
        )
        incidence = np.zeros((len(batch_sets), len(batch)), np.float32)
        incidence[rows, np.repeat(np.arange(len(batch)), counts)] = 1
        overlaps[np.ix_(batch_sets, batch_sets)] += (incidence @ incidence.T).astype(
            np.int32
        )
    return overlaps
