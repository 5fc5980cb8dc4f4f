"""Suffix array construction using the difference cover {1, 2} modulo 3 (DC3).

Follows Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction"
(2006). Any two positions both fall in the cover after a common shift of at most two. Once the
suffixes in the cover are ranked, any two suffixes can be compared by two symbols and a rank.
"""

from __future__ import annotations

import numpy as np

from caretrail.llm.arrays import sort_with_indices


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of a sequence of positive integers."""
    length = len(symbols)
    if length < 8:
        return np.array(
            sorted(range(length), key=lambda start: symbols[start:].tolist()), np.int64
        )
    # Padding gives all residue classes the same length and ends each with a unique triple. It is
    # descending and smaller than every symbol, so its own suffixes sort first, shortest first.
    n_triples = length // 3 + 1
    padding = np.arange(3 * n_triples + 2 - length)[::-1]
    text = np.concatenate([symbols + np.int64(len(padding)), padding])
    strided = [text[offset::3][:n_triples] for offset in range(5)]
    return _merge_remaining(strided, _sort_sample(strided))[-length:]


def _sort_sample(strided: list[np.ndarray]) -> np.ndarray:
    """Sort the sample suffixes by leading triple, recursing on the triples' ranks to break ties.

    ``strided[k][i]`` is the symbol at ``3 i + k``. The sample is residue class 1, then class 2.
    """
    triples, order = sort_with_indices(_sort_keys(strided[1:4], strided[2:5]))
    sorted_ranks = np.cumsum(np.diff(triples, prepend=-1) > 0)
    if sorted_ranks[-1] == len(order):
        return order
    ranks = np.empty(len(order), np.int32)
    ranks[order] = sorted_ranks
    del triples, order, sorted_ranks
    return suffix_array(ranks)


def _merge_remaining(strided: list[np.ndarray], sample: np.ndarray) -> np.ndarray:
    """Sort the suffixes at multiples of 3 and merge them with the sorted sample."""
    n_triples = len(strided[0])
    sample_indices = np.arange(len(sample))
    ranks = np.empty(len(sample), np.int32)
    ranks[sample] = sample_indices + 1
    ranks_1, ranks_2 = np.split(ranks, 2)
    ranks_4 = np.append(ranks_1[1:], 0)

    pair_keys, class_1_keys = np.split(
        _sort_keys([strided[0], ranks_1], [strided[1], ranks_2]), 2
    )
    triple_keys, class_2_keys = np.split(
        _sort_keys([*strided[:2], ranks_2], [*strided[2:4], ranks_4]), 2
    )
    pair_keys, nonsample = sort_with_indices(pair_keys)
    n_sample_before = np.searchsorted(np.sort(class_1_keys), pair_keys)
    n_sample_before += np.searchsorted(np.sort(class_2_keys), triple_keys[nonsample])
    n_nonsample_before = np.cumsum(
        np.bincount(n_sample_before, minlength=len(sample) + 1)
    )[:-1]

    merged = np.empty(3 * n_triples, np.int64)
    merged[sample_indices[:n_triples] + n_sample_before] = 3 * nonsample
    merged[sample_indices + n_nonsample_before] = (
        3 * sample + 1 - (sample >= n_triples) * (3 * n_triples - 1)
    )
    return merged


def _sort_keys(
    first_columns: list[np.ndarray], second_columns: list[np.ndarray]
) -> np.ndarray:
    """Concatenate two columnar tables and encode each row as a lexicographic integer sort key."""
    keys, *other_columns = (
        np.concatenate(pair, dtype=np.int64)
        for pair in zip(first_columns, second_columns)
    )
    for column in other_columns:
        base = int(column.max()) + 1
        if (int(keys.max()) + 1) * base >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= base
        keys += column
    return keys
