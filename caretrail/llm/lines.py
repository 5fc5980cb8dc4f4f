"""Deduplicate boilerplate lines across documents, such as menus, notices and licence lines.

Most lines are unique. Two Bloom filters (:mod:`caretrail.llm.bloom`) identify candidate duplicates,
and only those are shuffled, to count them by exact text and choose the document that keeps each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, compress
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from caretrail.llm.arrays import expand_groups
from caretrail.llm.bloom import might_be_duplicate, build_duplicate_filter
from caretrail.llm.frames import TEXT_KEY, join_results, keyed_texts, stored, total
from caretrail.llm.texts import iter_chunks
from caretrail.operators.joins import lookup

_KEEP_AGGREGATES = {"first": F.min, "last": F.max}
_CANDIDATE_SCHEMA = "doc_id long, text_hash long, key binary, line_numbers array<int>"


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_chars: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Drop lines that occur in at least ``min_documents`` documents from all but the first or last.

    Lines are split on ``\\n`` and normalised by trimming ASCII whitespace and lowercasing A-Z. Only
    normalised lines of at least ``min_chars`` code points are compared. The first or last document
    by id keeps all its occurrences. Adds ``n_lines``, ``dropped_lines`` (zero-based line numbers)
    and ``kept_text``. ``max_filter_bytes`` caps the broadcast size and does not affect the result.

    A null or empty text counts as one empty line. Rows with the same id count as one document. Rows
    with a null id are not counted and keep all their lines. Existing columns with the output names
    are overwritten, and an empty input returns no rows.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in at least 2 documents")
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(f"keep must be one of {list(_KEEP_AGGREGATES)}")
    candidates = stored(
        find_duplicate_line_candidates(docs, min_chars, max_filter_bytes)
    )
    duplicates = (
        candidates.groupBy("key")
        .agg(
            F.count_distinct("doc_id").alias("n_docs"),
            _KEEP_AGGREGATES[keep]("doc_id").alias("keeper"),
        )
        .filter(F.col("n_docs") >= min_documents)
    )
    line_numbers = F.sort_array(
        F.array_distinct(F.flatten(F.collect_set("line_numbers")))
    )
    lines_to_drop = (
        lookup(candidates, duplicates, ["key"], "inner")
        .filter(F.col("doc_id") != F.col("keeper"))
        .groupBy(*TEXT_KEY)
        .agg(line_numbers.alias("dropped_lines"))
    )
    return _rebuild_text(join_results(docs, stored(lines_to_drop)))


def find_duplicate_line_candidates(
    docs: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return the ``key`` and ``line_numbers`` of lines that may also occur in another document."""
    texts = keyed_texts(docs)

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, contents in iter_chunks(batches):
            keys = chain.from_iterable(_line_keys(text, min_chars) for text in contents)
            yield pa.record_batch({"hash": _hash_keys(keys)})

    n_lines = total(docs, F.regexp_count("text", F.lit("\n")) + 1)
    bloom = build_duplicate_filter(
        texts.mapInArrow(hash_lines, "hash long"), n_lines, max_filter_bytes
    )
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(bloom)

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, contents in iter_chunks(batches):
            key_maps = [_line_keys(text, min_chars) for text in contents]
            keys = list(chain(*key_maps))
            numbers = chain.from_iterable(map(dict.values, key_maps))
            is_candidate = might_be_duplicate(bloom_broadcast.value, _hash_keys(keys))
            row_indices, _ = expand_groups(
                np.array([len(key_map) for key_map in key_maps])
            )
            yield (
                chunk.select(TEXT_KEY)
                .take(row_indices[is_candidate])
                .append_column(
                    "key", pa.array(compress(keys, is_candidate), pa.binary())
                )
                .append_column(
                    "line_numbers",
                    pa.array(compress(numbers, is_candidate), pa.list_(pa.int32())),
                )
            )

    return texts.mapInArrow(probe_filter, _CANDIDATE_SCHEMA)


def _line_keys(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """Map each normalised line of at least ``min_chars`` code points to its line numbers."""
    line_numbers = defaultdict(list)
    for line_number, line in enumerate(text.lower().split(b"\n")):
        key = line.strip()
        if len(key) >= 4 * min_chars or len(key.decode(errors="replace")) >= min_chars:
            line_numbers[key].append(line_number)
    return line_numbers


def _hash_keys(keys: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64).view(np.int64)


def _rebuild_text(annotated: DataFrame) -> DataFrame:
    # ``kept_text`` temporarily holds the line array, so the text is split once and not per line.
    with_lines = annotated.withColumns(
        {
            "dropped_lines": F.coalesce("dropped_lines", F.array()),
            "kept_text": F.split(F.coalesce("text", F.lit("")), "\n"),
        }
    )
    n_lines = F.size("kept_text")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), n_lines - 1), "dropped_lines"
    )
    lines = F.transform(retained_indices, lambda index: F.get("kept_text", index))
    return with_lines.withColumns(
        {"n_lines": n_lines.cast("long"), "kept_text": F.array_join(lines, "\n")}
    )
