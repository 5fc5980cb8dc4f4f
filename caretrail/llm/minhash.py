"""Word n-gram hashing, MinHash signatures, and LSH banding for a target recall."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from caretrail.llm.arrays import GOLDEN_RATIO_64, group_offsets, expand_groups, mix64


@dataclass(frozen=True)
class Banding:
    """``bands`` LSH bands of ``rows`` MinHash values. Pairs matching in any band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that achieves ``recall`` for pairs at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity match in any band."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one row of band hashes for each text that has n-grams."""
        starts = group_offsets(counts)[:-1][counts > 0]
        values = (ngrams >> np.uint64(32)).astype(np.uint32)
        # The values are already hashes, so an odd multiplier is enough to get a new permutation.
        multipliers = (
            mix64(np.arange(1, self.bands * self.rows + 1)).astype(np.uint32) | 1
        )
        permuted = np.empty_like(values)
        signatures = np.array(
            [
                np.minimum.reduceat(np.multiply(values, m, out=permuted), starts)
                for m in multipliers
            ]
        )
        hashes = mix64(np.arange(1, self.bands + 1))[:, None]
        for row in signatures.reshape(self.rows, self.bands, len(starts)):
            hashes = mix64(hashes + row)
        return hashes.T.astype(np.int64)


def ngram_hashes(
    words: np.ndarray, counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Combine word hashes into n-gram hashes, and return them with each text's n-gram count.

    A non-empty text with fewer than ``n`` words counts as one n-gram.
    """
    text_ids, _ = expand_groups(counts)
    padded = np.zeros(len(words) + (n - 1) * (len(counts) + 1), np.uint64)
    padded[np.arange(len(words)) + (n - 1) * text_ids] = words
    hashes = np.zeros(len(padded) - n + 1, np.uint64)
    for offset in range(n):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[offset : offset + len(hashes)]
    ngram_counts = np.maximum(counts - n + 1, counts > 0)
    text_ids, positions = expand_groups(ngram_counts)
    return (
        mix64(hashes[group_offsets(counts + n - 1)[text_ids] + positions]),
        ngram_counts,
    )
