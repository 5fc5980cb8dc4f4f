"""Texts inside a task: batches of bounded size, and what counts as a word.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caretrail.llm.arrays import (
    group_offsets,
    expand_groups,
    mix64,
    overlapping_view,
    find_runs,
)

# Working arrays take tens of bytes per byte of text. At this size they stay near the CPU's cache.
CHUNK_BYTES = 1 << 20
# A row's number within its chunk fits in this many bits.
ROW_BITS = 14

SPACE = ord(" ")

# For ``bytes.translate``: lower-cases A-Z and turns all that lies between words into spaces.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()

_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches with a binary ``text`` column into chunks, each given with its texts.

    A chunk has about ``CHUNK_BYTES`` of text, or more if it ends in a long one: none is ever cut.
    """
    for batch in batches:
        offsets = group_offsets(np.asarray(pc.binary_length(batch["text"])))[:-1]
        numbers = offsets // CHUNK_BYTES + (np.arange(len(batch)) >> ROW_BITS)
        for first, count in zip(*find_runs(numbers)):
            rows = batch.slice(first, count)
            yield rows, rows["text"].to_pylist()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int
) -> Iterator[pa.Table]:
    """Gather small batches into tables of about ``n_bytes``."""
    block, size = [], 0
    for batch in batches:
        block.append(batch)
        size += batch.nbytes
        if size >= n_bytes:
            yield pa.Table.from_batches(block)
            block, size = [], 0
    if block:
        yield pa.Table.from_batches(block)


def iter_text_chunks(column: pa.Array) -> Iterator[list[bytes]]:
    """The texts of one binary column, cut as by :func:`chunks`."""
    return (texts for _, texts in iter_chunks([pa.record_batch({"text": column})]))


def split_words(text: bytes) -> list[bytes]:
    """The words of one text."""
    return text.translate(WORD_BYTES).split()


class TextBuffer:
    """Texts in one buffer, with a space before each and eight at the end."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.buffer = b" ".join([b"", *texts, b" " * 7])
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = group_offsets(self.lengths + 1)[:-1] + 1
        self.ends = self.starts + self.lengths

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The text and the buffer position of every ``width`` bytes that lie within one text."""
        rows, offsets = expand_groups(np.maximum(self.lengths - width + 1, 0))
        return rows, self.starts[rows] + offsets

    def within(
        self, positions: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`windows`, but only for those that start at the given sorted positions."""
        first = np.searchsorted(positions, self.starts)
        last = np.searchsorted(positions, self.ends - width, "right")
        rows, places = expand_groups(np.maximum(last - first, 0))
        return rows, positions[first[rows] + places]


class TokenisedTexts:
    """The words of several texts: their ``starts`` in the :class:`Joined` buffer, their
    ``lengths``, and the ``counts`` of words per text.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        joined = TextBuffer(texts)
        letters = joined.buffer.translate(WORD_BYTES)
        inside = np.frombuffer(letters, np.uint8) != SPACE
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self._eights = overlapping_view(letters, "<u8")
        self.starts = edges[::2].copy()
        self.lengths = edges[1::2] - self.starts
        self.counts = np.diff(np.searchsorted(self.starts, joined.ends), prepend=0)
        self._heads = (
            self._eights[self.starts] & _PREFIX_MASKS[np.minimum(self.lengths, 8)]
        )

    def heads(self, n_bytes: int = 8) -> np.ndarray:
        """The first bytes of each word, eight at most, as a number."""
        return self._heads & _PREFIX_MASKS[n_bytes]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word."""
        hashes = mix64(self._heads)
        longer = np.flatnonzero(self.lengths > 8)
        owners, places = expand_groups((self.lengths[longer] - 1) // 8)
        words, skipped = longer[owners], 8 * (places + 1)
        tails = self._eights[self.starts[words] + skipped]
        tails &= _PREFIX_MASKS[np.minimum(self.lengths[words] - skipped, 8)]
        np.add.at(hashes, words, mix64(tails ^ mix64(skipped)))
        return hashes
