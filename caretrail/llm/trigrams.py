"""An inverted trigram index, searched with Boolean queries derived from regular expressions.

A text can match ``AKIA[A-Z0-9]+`` only if it has the trigrams ``aki`` and ``kia``. Intersecting
their posting lists leaves few documents to run the regex on (Cox, "Regular Expression Matching
with a Trigram Index", 2012). Trigrams are three UTF-8 bytes with A-Z lower-cased.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _constants as syntax
from re import _parser
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.llm.arrays import collect_by_key, distinct, overlapping_view
from caretrail.llm.frames import utf8
from caretrail.llm.texts import ROW_BITS, TextBuffer, iter_chunks

# A subexpression that expands to more strings than this is treated as matching anything.
MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of ``parts`` if ``needs_all``, otherwise an OR. Parts are trigrams or subqueries."""

    needs_all: bool
    parts: tuple[int | TrigramQuery, ...]

    @property
    def trigrams(self) -> set[int]:
        """All trigrams referenced by the query."""
        nested = (
            part.trigrams if isinstance(part, TrigramQuery) else {part}
            for part in self.parts
        )
        return set().union(*nested)

    def holds(self, doc_trigrams: Column) -> Column:
        """Build a predicate testing whether the array ``doc_trigrams`` satisfies the query."""
        conditions = (
            (
                part.holds(doc_trigrams)
                if isinstance(part, TrigramQuery)
                else F.array_contains(doc_trigrams, part)
            )
            for part in self.parts
        )
        return reduce(
            and_ if self.needs_all else or_, conditions, F.lit(self.needs_all)
        )


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query that all matches of an ASCII-mode regex satisfy; ``MATCH_ALL`` if none."""
    return _sequence_query(_parser.parse(pattern, re.ASCII))


def build_trigram_index(
    docs: DataFrame, trigram_filter: Collection[int] | None = None
) -> DataFrame:
    """Build posting lists (``trigram``, ``doc_ids``), optionally limited to ``trigram_filter``.

    A common trigram spans many rows of bounded size, and no shuffle is needed. A full index can be
    persisted and reused for any future rules. Rows without an id are not indexed.
    """

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = (
            np.ones(1 << 24, bool)
            if trigram_filter is None
            else np.zeros(1 << 24, bool)
        )
        is_indexed[list(trigram_filter or ())] = True
        for chunk, texts in iter_chunks(batches):
            text_buffer = TextBuffer(texts)
            trigrams = overlapping_view(text_buffer.buffer.lower(), "<i4") & 0xFFFFFF
            rows, positions = text_buffer.within(
                np.flatnonzero(is_indexed.take(trigrams)), 3
            )
            entries = distinct(trigrams[positions].astype(np.int64) << ROW_BITS | rows)
            entry_trigrams, rows = np.divmod(entries, 1 << ROW_BITS)
            doc_ids = chunk["doc_id"].to_numpy()[rows]
            yield collect_by_key(
                "trigram", trigram=entry_trigrams.astype(np.int32), doc_ids=doc_ids
            )

    texts = docs.select(F.col("doc_id").cast("long"), utf8().alias("text")).dropna(
        subset="doc_id"
    )
    return texts.mapInArrow(build_postings, "trigram int, doc_ids array<long>")


def search_index(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each matching ``doc_id`` with the indices (``numbers``) of the queries it satisfies.

    ``MATCH_ALL`` queries are skipped.
    """
    query_trigrams = sorted(TrigramQuery(False, tuple(queries)).trigrams)
    doc_trigrams = (
        index.filter(F.col("trigram").isin(query_trigrams))
        .select("trigram", F.explode("doc_ids").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("present"))
    )
    matches = [
        F.when(query.holds(F.col("present")), query_index)
        for query_index, query in enumerate(queries)
        if query != MATCH_ALL
    ]
    query_indices = F.array_compact(F.array(*matches).cast("array<int>")).alias(
        "numbers"
    )
    return doc_trigrams.select("doc_id", query_indices).filter(F.size("numbers") > 0)


def _all_of(parts: Iterable[int | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    parts = tuple(dict.fromkeys(queries))
    return MATCH_ALL if MATCH_ALL in parts else TrigramQuery(False, parts)


def _exact_strings_query(strings: set[bytes]) -> TrigramQuery:
    return _any_of(
        _all_of(int.from_bytes(text[i : i + 3], "little") for i in range(len(text) - 2))
        for text in sorted(strings)
    )


def _sequence_query(nodes: Iterable[tuple[Any, Any]]) -> TrigramQuery:
    """Greedily expand runs of nodes into exact strings, and require a match for every run."""
    clauses, run_strings = [], {b""}
    for node in nodes:
        node_strings = _exact_strings([node])
        if (
            node_strings is not None
            and len(run_strings) * len(node_strings) <= MAX_EXACT_STRINGS
        ):
            run_strings = {
                prefix + suffix for prefix in run_strings for suffix in node_strings
            }
        else:
            clauses += [
                _exact_strings_query(run_strings),
                MATCH_ALL if node_strings else _node_query(*node),
            ]
            run_strings = node_strings or {b""}
    return _all_of([*clauses, _exact_strings_query(run_strings)])


def _node_query(opcode: Any, value: Any) -> TrigramQuery:
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_query, value[1]))
    is_required_repeat = (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[0] > 0
    )
    return (
        _sequence_query(value[-1])
        if is_required_repeat or _is_group(opcode, value)
        else MATCH_ALL
    )


def _is_group(opcode: Any, value: Any) -> bool:
    """Check for a group, excluding Unicode-mode ones, which fold cases that the index does not."""
    return opcode is syntax.SUBPATTERN and not value[1] & re.UNICODE


def _exact_strings(nodes: Iterable[tuple[Any, Any]]) -> set[bytes] | None:
    """Return all lower-cased strings that the nodes match, or None if unknown or too many."""
    strings = {b""}
    for node in nodes:
        alternatives = _expand_alternatives(*node)
        if None in alternatives:
            return None
        strings = {
            prefix + suffix
            for prefix in strings
            for alternative in alternatives
            for suffix in alternative
        }
        if len(strings) > MAX_EXACT_STRINGS:
            return None
    return strings


def _expand_alternatives(opcode: Any, value: Any) -> list[set[bytes] | None]:
    """Return the exact strings for each alternative of a node, or None where not enumerable."""
    if opcode is syntax.LITERAL:
        return [{chr(value).encode(errors="surrogatepass").lower()}]
    if opcode is syntax.AT:
        return [{b""}]
    if opcode is syntax.IN:
        return [_exact_strings([member]) for member in value]
    if opcode is syntax.RANGE and value[1] - value[0] < MAX_EXACT_STRINGS:
        return [
            _exact_strings([(syntax.LITERAL, code)])
            for code in range(value[0], value[1] + 1)
        ]
    if opcode is syntax.BRANCH:
        return [_exact_strings(branch) for branch in value[1]]
    if (
        opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT)
        and value[1] <= MAX_EXACT_STRINGS
    ):
        return [
            _exact_strings([*value[2]] * count)
            for count in range(value[0], value[1] + 1)
        ]
    return [_exact_strings(value[-1]) if _is_group(opcode, value) else None]
