import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from caretrail.llm.arrays import sliding_min
from caretrail.llm.texts import (
    CHUNK_BYTES,
    ROW_BITS,
    TokenisedTexts,
    split_words,
    iter_text_chunks,
)
from tests.llm.support import tokenize

TEXTS = st.lists(st.text("aAb9_ ,\n\0éÉ語", max_size=40), min_size=1, max_size=5)


@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = TokenisedTexts([text.encode() for text in texts])
    expected = [word for text in texts for word in tokenize(text)]
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )
    assert [word.decode() for word in split_words(texts[0].encode())] == tokenize(
        texts[0]
    )


def test_long_word_hashes_depend_on_all_bytes_and_their_order():
    texts = [
        b"a" * 5000 + b"b",
        b"a" * 5000 + b"c",
        b"x" * 8 + b"y" * 8,
        b"y" * 8 + b"x" * 8,
    ]
    assert len(set(TokenisedTexts(texts).hashes())) == 4


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_min(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert sliding_min(np.array(values), width).tolist() == expected


def test_chunks_respect_byte_and_row_limits_without_splitting_texts():
    texts = [b"x" * (3 * CHUNK_BYTES), *[b"y" * 1000] * 3000, *[b""] * 40_000]
    chunks = list(iter_text_chunks(pa.array(texts)))
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(sum(map(len, chunk[:-1])) < CHUNK_BYTES for chunk in chunks)
    assert max(map(len, chunks)) <= 1 << ROW_BITS
