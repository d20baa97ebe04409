"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", 2006).

Similar sets have a small Hamming distance. If the element domain is split into partitions, and each
partition into parts, then in some partition the sets differ in only a few parts and so agree on a
subset of its parts. A set's signatures are its projections onto all these subsets.

The number of partitions required depends on set size, so sets are grouped into size bands. This
implementation uses twice as many partitions as the guarantee requires and applies prefix filtering:
each set emits just enough of its rarest signatures that a similar set must share one. This keeps
empty subsets and common phrases, which unrelated sets share, out of the join with no false
negatives.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from lendlake.llm.hashing import combine_hashes


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme in which two sets with Jaccard similarity >= `percent` share a signature.

    Each partition has `parts` parts, and each signature omits `tolerance` of them.
    """

    percent: int = 75
    parts: int = 3
    tolerance: int = 1

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 <= self.tolerance < self.parts):
            raise ValueError("needs 0 < percent <= 100 and 0 <= tolerance < parts")

    def signatures(self, elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the signatures of a non-empty set of hashed elements.

        `counts` gives the number of sets containing each element. They may be overestimates, but
        must be consistent across sets. Signatures with an element unique to this set are omitted.
        """
        size = len(elements)
        # Band b covers sizes up to 2 ** b, and a pair is matched in the band of its larger set.
        bands = range(
            (size - 1).bit_length(), (size * 100 // self.percent - 1).bit_length() + 1
        )
        return np.concatenate([self._in_band(elements, counts, band) for band in bands])

    def _max_difference(self, size: int, band: int) -> int:
        """Return the maximum Hamming distance to a similar set that fits in the band."""
        max_other_size = min(1 << band, size * 100 // self.percent)
        return (100 - self.percent) * (size + max_other_size) // (100 + self.percent)

    def _in_band(
        self, elements: np.ndarray, counts: np.ndarray, band: int
    ) -> np.ndarray:
        min_partitions = (
            self._max_difference(1 << band, band) // (self.tolerance + 1) + 1
        )
        shape = (2 * min_partitions + 2, self.parts)
        part_ids = (elements % np.uint64(shape[0] * shape[1])).astype(np.intp)
        part_hashes = np.zeros(shape, np.uint64)
        np.add.at(part_hashes.ravel(), part_ids, elements)
        min_counts = np.full(shape, np.iinfo(np.int64).max)
        np.minimum.at(min_counts.ravel(), part_ids, counts)

        subsets = list(
            map(list, combinations(range(self.parts), self.parts - self.tolerance))
        )
        subset_hashes = np.stack(
            [part_hashes.T[subset].sum(0) for subset in subsets], 1
        ).ravel()
        frequencies = np.stack(
            [min_counts.T[subset].min(0) for subset in subsets], 1
        ).ravel()

        order = np.argsort(frequencies, kind="stable")
        prefix = order[
            : self._enough(
                order, len(subsets), self._max_difference(len(part_ids), band)
            )
        ]
        prefix = prefix[frequencies[prefix] > 1]
        return combine_hashes(
            (prefix << 8 | band).astype(np.uint64), subset_hashes[prefix]
        )

    def _enough(self, order: np.ndarray, n_subsets: int, max_difference: int) -> int:
        """Return the prefix length at which some signature survives `max_difference` differences.

        It takes one difference to change any signature of a partition, and `tolerance` more to
        change all of them. The order is the same for all sets, so the prefixes of two similar sets
        both include their first shared signature.
        """
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        rank = np.ascontiguousarray(rank.reshape(-1, n_subsets).T)
        critical_ranks = np.concatenate(
            [rank.min(0), rank.max(0).repeat(self.tolerance)]
        )
        return np.partition(critical_ranks, max_difference)[max_difference] + 1
