"""Detect candidate duplicate hashes with a pair of blocked Bloom filters.

Each hash sets four bits of one 64-bit word in the seen-once filter. Bits that were already set are
also set in the duplicate (seen-twice) filter. This operation is associative, so tasks build partial
filters independently and shards of words are merged on the executors. The seen-once filter grows
with the input and is never collected to the driver. The duplicate filter is sparse and is folded
to a bounded size for broadcasting. Folding adds false positives but no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.arrays import collect_by_key, flatten_lists, mix64, find_runs
from caretrail.llm.frames import stored

# With at most two hashes per word, the false positive rate for unique hashes is below 1 in 200.
HASHES_PER_WORD = 2
WORDS_PER_SHARD = 1 << 13
# Folding this many words of the duplicate filter into one gives about 1% false positives.
FOLD_BATCH_SIZE = 4

_PARTIAL_FILTER_SCHEMA = (
    "shard long, words array<long>, once array<long>, twice array<long>"
)
_LANE_OFFSETS = range(0, 64, 16)


def build_duplicate_filter(
    hashes_df: DataFrame, n_hashes: int, max_bytes: int
) -> np.ndarray:
    """Build a duplicate filter of at most ``max_bytes`` from about ``n_hashes`` ``hash`` values."""
    n_words = _next_power_of_two(n_hashes // HASHES_PER_WORD)
    shard_words = min(WORDS_PER_SHARD, n_words)

    def build_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, once = _words_and_bits(batch["hash"].to_numpy(), n_words)
            words, once, twice = _merge_word_entries(words, once, np.zeros_like(once))
            yield collect_by_key(
                "shard", shard=words // shard_words, words=words, once=once, twice=twice
            )

    shards = (
        hashes_df.select("hash")
        .mapInArrow(build_partials, _PARTIAL_FILTER_SCHEMA)
        .groupBy("shard")
    )
    filter_df = stored(shards.applyInArrow(_merge_shard, "word long, bits long"))

    max_words = _next_power_of_two(max_bytes // 16 + 1)
    size = min(
        _next_power_of_two(filter_df.count() // FOLD_BATCH_SIZE), n_words, max_words
    )
    folded = filter_df.groupBy(F.col("word") % size).agg(F.bit_or("bits")).toArrow()
    bits = np.zeros(size, np.int64)
    bits[folded[0].to_numpy()] = folded[1].to_numpy()
    return bits


def might_be_duplicate(duplicate_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of duplicate hashes, with possible false positives but no false negatives."""
    words, bits = _words_and_bits(hashes, len(duplicate_filter))
    return duplicate_filter[words] & bits == bits


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _words_and_bits(hashes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index and a bit mask with one bit set per 16-bit lane."""
    mixed_hashes = mix64(hashes).view(np.int64)
    bits = [1 << (lane + (mixed_hashes >> lane & 15)) for lane in _LANE_OFFSETS]
    return hashes & (n_words - 1), np.bitwise_or.reduce(bits)


def _merge_word_entries(
    words: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> list[np.ndarray]:
    """Merge entries by pairwise reduction until one remains per word index."""
    order = np.argsort(words)
    words, once, twice = words[order], once[order], twice[order]
    while True:
        starts, sizes = find_runs(words)
        right_idx = np.flatnonzero(
            (np.arange(len(words)) - np.repeat(starts, sizes)) & 1
        )
        if not len(right_idx):
            return [words, once, twice]
        twice[right_idx - 1] |= twice[right_idx] | (
            once[right_idx - 1] & once[right_idx]
        )
        once[right_idx - 1] |= once[right_idx]
        words, once, twice = (
            np.delete(column, right_idx) for column in (words, once, twice)
        )


def _merge_shard(partials: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    merged = [np.zeros(0, np.int64)] * 3
    for batch in partials:
        batch_columns = (
            flatten_lists(batch[name]) for name in ("words", "once", "twice")
        )
        merged = _merge_word_entries(*map(np.concatenate, zip(merged, batch_columns)))
    words, _, twice = merged
    # Drop words with an all-zero lane, since no hash can match them.
    can_match = np.all([twice >> lane & 0xFFFF for lane in _LANE_OFFSETS], axis=0)
    yield pa.record_batch({"word": words[can_match], "bits": twice[can_match]})
