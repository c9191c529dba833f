"""PartEnum signatures for Jaccard similarity (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets have a small Hamming distance. The feature domain is partitioned into enough groups that one of them
contains at most one difference, and each group is split into parts. A signature hashes a set's features in all but
one part of a group. All such subsets are enumerated, so similar sets are guaranteed to share a signature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tidemark.llm.word_hashes import GOLDEN, mix64


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for pairs with similarity of at least `threshold`, using `parts` parts per group."""

    threshold: Fraction
    parts: int = 3

    def signatures(self, features: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (minimum signature overlap with a similar set, signatures) for each size band.

        `features` must be sorted, distinct 64-bit hashes. A pair is matched in the band of its smaller set, so a set
        also emits signatures for the bands of its smallest possible matches.
        """
        size = len(features)
        prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(features)))
        for band_max in self._bands(size):
            # Add a few extra groups so that a set's most frequent signatures can be dropped.
            max_band_distance = self._distance(
                band_max, self._largest_partner(band_max)
            )
            num_groups = max_band_distance // 2 + 1 + max_band_distance // 16
            num_signatures = num_groups * self.parts
            boundaries = np.arange(num_signatures, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // num_signatures
            )
            offsets = np.concatenate((np.searchsorted(features, boundaries), [size]))
            part_sums = np.diff(prefix_sums[offsets]).reshape(num_groups, self.parts)
            subset_sums = (part_sums.sum(axis=1, keepdims=True) - part_sums).ravel()
            labels = (
                np.arange(
                    band_max << 32, (band_max << 32) + num_signatures, dtype=np.uint64
                )
                * GOLDEN
            )

            # The first difference in a group changes all but one of its signatures; a second can change the last one.
            max_distance = self._distance(
                size, self._largest_partner(size) if size <= band_max else band_max
            )
            min_overlap = (
                num_signatures
                - (self.parts - 1) * min(max_distance, num_groups)
                - max(max_distance - num_groups, 0)
            )
            yield min_overlap, mix64(subset_sums + labels).view(np.int64)

    def _bands(self, size: int) -> Iterator[int]:
        """Yield the upper bound of each size band that can contain a similar set no larger than `size`."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        band_min = 1
        while band_min <= size:
            band_max = band_min * 3 // 2
            if band_max * denominator >= size * numerator:
                yield band_max
            band_min = band_max + 1

    def _largest_partner(self, size: int) -> int:
        return size * self.threshold.denominator // self.threshold.numerator

    def _distance(self, size: int, other_size: int) -> int:
        """Return the maximum Hamming distance between two similar sets of the given sizes."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )
