"""PartEnum signatures for sets of hashes (Arasu, Ganti and Kaushik, 2006).

Similar sets have a bounded Hamming distance. The hash domain is partitioned into *parts* of three
*cells* each. Every pair of cells in a part yields a signature: the hash of the set's elements in
those cells. Two sets that differ by at most one element within a part share one of its signatures,
and there are enough parts to guarantee that similar sets have at least one such part.

The bound grows with set size, so sizes are bucketed into power-of-two *bands*, each with its own
partitioning. A pair is matched in the band of its smaller set.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tagloom.llm.hashing import mix64

_CELLS_PER_PART = 3
_SUBSETS = np.array(list(combinations(range(_CELLS_PER_PART), _CELLS_PER_PART - 1)))
# Using more than the minimum number of parts lets a set skip empty and high-frequency signatures.
_PARTS_PER_DIFFERENCE = 0.75
_EXTRA_PARTS = 8


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for sets with a Jaccard similarity of at least ``percent / 100``."""

    percent: int

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("the similarity must be between 1 and 100 percent")

    def differences(self, overlap: int) -> int:
        """Return the maximum Hamming distance between similar sets sharing ``overlap`` elements."""
        return overlap * (100 - self.percent) // self.percent

    def bands(self, size: int) -> range:
        """Return the bands a set can match in: its own and those of smaller similar sets."""
        min_match_size = -(-size * self.percent // 100)
        return range(min_match_size.bit_length(), size.bit_length() + 1)

    def signatures(self, elements: np.ndarray, band: int) -> np.ndarray:
        """Return all signatures of a set in the given band, ordered by part."""
        num_parts = (
            int(self.differences(2**band - 1) * _PARTS_PER_DIFFERENCE) + _EXTRA_PARTS
        )
        cell_hashes = mix64(np.arange(num_parts * _CELLS_PER_PART) + (band << 48))
        np.add.at(cell_hashes, elements % len(cell_hashes), elements)
        return (
            cell_hashes.reshape(num_parts, _CELLS_PER_PART)[:, _SUBSETS]
            .sum(axis=2)
            .ravel()
        )

    def cheapest_cover(
        self, costs: np.ndarray, band: int, max_overlap: int
    ) -> np.ndarray:
        """Return a mask of the lowest-cost signatures such that every similar set shares one.

        ``max_overlap`` bounds the size of the set's intersection with any other set. A mismatch on
        one signature of a part implies at least one differing element, and a mismatch on all of
        them implies at least two. Signatures are selected until mismatching all of them would
        exceed the maximum Hamming distance.
        """
        costs_by_part = costs.reshape(-1, len(_SUBSETS))
        is_cheapest = costs_by_part.argmin(axis=1)[:, None] == np.arange(len(_SUBSETS))
        min_costs = costs_by_part.min(axis=1)
        marginal_costs = np.concatenate(
            [min_costs, costs_by_part.sum(axis=1) - min_costs]
        )
        num_required = self.differences(min(max_overlap, 2**band - 1)) + 1
        selected = np.zeros(len(marginal_costs), bool)
        selected[np.argsort(marginal_costs, kind="stable")[:num_required]] = True
        use_cheapest, use_all = selected.reshape(2, -1, 1)
        return (use_cheapest & is_cheapest | use_all).ravel()
