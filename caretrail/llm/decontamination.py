"""Detect benchmark contamination (leaked questions and answers) in training documents.

The word n-grams of all benchmark items are added to one Aho-Corasick automaton as normalised,
space-delimited words. Each document is normalised in the same way and scanned once, regardless of
the number of items. Matches are then mapped back to character offsets in the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from caretrail.llm.arrays import group_offsets
from caretrail.llm.frames import join_results, num_partitions_for, stored, total, utf8
from caretrail.llm.texts import TokenisedTexts, split_words

_LEAKS_SCHEMA = """struct<
    n_words: long,
    item_ids: array<string>,
    spans: array<struct<start: long, end: long, first_word: long, n_words: long>>
>"""


def find_benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    *,
    window: int = 10,
    max_benchmark_bytes: int = 1 << 19,
) -> DataFrame:
    """Flag documents that share ``window`` consecutive words with a benchmark item.

    ``benchmark`` has an ``item_id`` and the text columns ``fields``, such as question and answer.
    A window never spans two fields, and a non-empty field with fewer words counts as one window.
    Adds ``contaminated`` and ``leaks``, a struct of the text's ``n_words``, the matched
    ``item_ids`` (sorted as strings) and the maximal ``spans`` of matched words. Each span has
    ``start`` and ``end`` (exclusive) in code points of the original text, ``first_word`` and
    ``n_words``.

    The automaton uses about 400 bytes per byte of benchmark text. Up to ``max_benchmark_bytes`` it
    is broadcast whole and no document is shuffled. A larger benchmark gives the same result in
    several passes; raise the limit as far as executor memory allows.

    Null texts and fields have no words. Items with a null id still match but are omitted from
    ``item_ids``. Duplicate items count once; duplicate rows and rows with a null id are scanned as
    usual. Existing columns with the output names are overwritten. An empty benchmark flags nothing,
    and an empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*map(utf8, fields))).alias("text"),
    ).distinct()
    n_passes = num_partitions_for(total(items, F.length("text")), max_benchmark_bytes)
    annotated = docs.withColumn("leaks", F.lit(None).cast(_LEAKS_SCHEMA))
    for pass_id in range(n_passes):
        pass_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == pass_id
        )
        if pass_id:
            annotated = _materialize_leaks(docs, annotated)
        annotated = annotated.withColumn("leaks", _scan_for_leaks(pass_items, window))
    return annotated.withColumn("contaminated", F.size("leaks.spans") > 0)


def _materialize_leaks(docs: DataFrame, annotated: DataFrame) -> DataFrame:
    """Materialize the leaks found so far, without the texts, to release the pass's automaton."""
    digest = F.sha2(utf8(), 256)
    leaks = annotated.where(F.size("leaks.spans") > 0).select(
        digest.alias("digest"), "leaks"
    )
    return join_results(docs, stored(leaks.distinct()), digest=digest)


def _scan_for_leaks(items: DataFrame, window: int) -> Column:
    """Return an expression that merges matches against ``items`` into the ``leaks`` column."""
    automaton = items.sparkSession.sparkContext.broadcast(
        _build_automaton(items.collect(), window)
    )
    leaks_type = DataType.fromDDL(_LEAKS_SCHEMA)
    arrow_type = to_arrow_type(leaks_type)

    def scan_batch(texts: pa.Array, prior_leaks: pa.Array) -> pa.Array:
        rows = zip(texts, prior_leaks.to_pylist())
        leaks = [
            _find_leaks(text.as_py(), automaton.value, prior) for text, prior in rows
        ]
        return pa.array(leaks, arrow_type)

    return F.arrow_udf(scan_batch, leaks_type)(utf8(), "leaks")


def _join_words(words: Sequence[bytes]) -> str:
    """Join and pad the words with spaces, decoding to one character per byte."""
    return (b" %b " % b" ".join(words)).decode("latin-1")


def _build_automaton(
    items: Iterable[tuple[str | None, bytes]], window: int
) -> Automaton:
    """Build an automaton that maps each n-gram to its word count and matching item ids."""
    ids_by_pattern: dict[str, set[str | None]] = defaultdict(set)
    for item_id, text in items:
        words = split_words(bytes(text))
        for start in range(max(len(words) - window + 1, bool(words))):
            ids_by_pattern[_join_words(words[start : start + window])].add(item_id)
    automaton = Automaton()
    for pattern, item_ids in ids_by_pattern.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, tuple(item_ids - {None})))
    automaton.make_automaton()
    return automaton


def _find_leaks(
    text: bytes, automaton: Automaton, prior: dict[str, Any] | None
) -> dict[str, Any]:
    words = split_words(text)
    prior = prior or {"n_words": len(words), "item_ids": [], "spans": []}
    matches = list(automaton.iter(_join_words(words))) if len(automaton) else []
    if not matches:
        return prior

    tokens = TokenisedTexts([text])
    space_offsets = group_offsets(tokens.lengths + 1)
    word_ends = np.searchsorted(space_offsets, [offset for offset, _ in matches])
    mask = np.zeros(len(words), bool)
    item_ids = set(prior["item_ids"])
    for end, (_, (n_words, matched_ids)) in zip(word_ends, matches):
        mask[end - n_words : end] = True
        item_ids.update(matched_ids)
    for span in prior["spans"]:
        mask[span["first_word"] :][: span["n_words"]] = True
    return {
        **prior,
        "item_ids": sorted(item_ids),
        "spans": _matched_spans(text, tokens, mask),
    }


def _matched_spans(
    text: bytes, tokens: TokenisedTexts, mask: np.ndarray
) -> list[dict[str, int]]:
    """Convert runs of matched words to spans with code point offsets in the original text."""
    starts, ends = (
        np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
    )
    offsets = tokens.starts - 1
    byte_bounds = np.column_stack(
        [offsets[starts], (offsets + tokens.lengths)[ends - 1]]
    ).ravel()
    char_counts = (
        len(text[a:b].decode(errors="replace")) for a, b in pairwise([0, *byte_bounds])
    )
    bounds = list(accumulate(char_counts))
    return [
        {"start": start, "end": end, "first_word": first_word, "n_words": n_words}
        for start, end, first_word, n_words in zip(
            bounds[::2], bounds[1::2], starts, ends - starts
        )
    ]
