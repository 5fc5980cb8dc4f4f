"""Remove long passages that also appear in an earlier document, using suffix arrays.

Only suffixes that share their first ``min_bytes`` bytes (their window) need to be co-located, so
the corpus's suffix array is built in shards, with no ordering across shards:

1. Text that is provably unique is filtered out (:mod:`caretrail.llm.anchors`).
2. Each remaining suffix is keyed by the minimum hash in its window. Neighbouring suffixes usually
   share a key, and are shuffled to its shard together as one text segment.
3. Each shard sorts its suffixes with the difference-cover algorithm
   (:mod:`caretrail.llm.suffix_array`) and compares adjacent prefixes. In a run of equal windows,
   all but those of the earliest document are duplicates.
4. A hot key with too much text for one shard is salted across several. The windows that are not
   duplicates within their own shard are then compared across shards.

Segments and individual windows take many times the space of their source text. Both are therefore
shuffled in passes of at most about the corpus size, and each pass's shuffle files are released
before the next begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.anchors import find_candidate_spans
from caretrail.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_groups,
    mix64,
    overlapping_view,
    find_runs,
    sliding_min,
)
from caretrail.llm.frames import (
    TEXT_KEY,
    join_results,
    keyed_texts,
    num_partitions_for,
    stored,
    stored_meanwhile,
    total,
    utf8,
)
from caretrail.llm.suffix_array import suffix_array
from caretrail.llm.texts import TextBuffer, iter_chunks
from caretrail.operators.joins import append, lookup

MIN_REPEAT_BYTES = 16
# Lower bound on the shuffle budget per pass, regardless of corpus size.
MIN_PASS_BYTES = 64 << 20

_SEGMENT_SCHEMA = "doc_id long, text_hash long, start long, key long, text binary"
_SHARD_RESULT_SCHEMA = (
    "doc_id long, text_hash long, start long, end long, open_text binary"
)
# Segments overlap by a window, so they total about this many times their candidate span's length.
_SEGMENT_OVERLAP = 3
# Approximate shuffle size of the segments, with ids and offsets, relative to the candidate span.
_SEGMENT_SPACE_FACTOR = 5
# Keys are hashes of up to this many bytes. With fewer, every common word would become a hot key.
_KEY_BYTES = 16


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, *, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every window of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes, exactly as they appear in the input. Adds ``removed_spans``,
    the maximal removed ranges as byte offsets ``start`` and ``end`` (exclusive), and
    ``kept_bytes``, the remaining bytes. ``kept_text`` is ``kept_bytes`` as a string, with U+FFFD
    for a truncated character. A task sorts about ``shard_bytes`` suffixes at a time, regardless of
    text length.

    Duplicates within one document, or between rows with the same id, are kept. So are null, empty
    and short texts and rows without an id; null text is returned as empty. Existing columns with
    the output names are overwritten, and an empty input returns no rows.
    """
    if min_bytes < MIN_REPEAT_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_REPEAT_BYTES}")
    texts = keyed_texts(docs)
    pass_bytes = max(total(texts, F.length("text")), MIN_PASS_BYTES)
    spans = _find_spans_to_remove(
        find_candidate_spans(texts, min_bytes), min_bytes, shard_bytes, pass_bytes
    )
    docs_with_spans = join_results(docs, spans)

    affected_text = F.when(F.isnotnull("removed_spans"), utf8())
    deduplicated = F.arrow_udf(_remove_spans, "binary")(
        affected_text, "removed_spans.start", "removed_spans.end"
    )
    return (
        docs_with_spans.withColumn("kept_bytes", F.coalesce(deduplicated, utf8()))
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
        .withColumn("removed_spans", F.coalesce("removed_spans", F.array()))
    )


def _find_spans_to_remove(
    candidates: DataFrame, min_bytes: int, shard_bytes: int, pass_bytes: int
) -> DataFrame:
    """Compute ``removed_spans`` for each text. Each key is processed in exactly one pass."""
    n_bytes = total(candidates, F.length("text"))
    n_passes = num_partitions_for(_SEGMENT_SPACE_FACTOR * n_bytes, pass_bytes)
    n_shards = num_partitions_for(_SEGMENT_OVERLAP * n_bytes, n_passes * shard_bytes)
    hot_keys = stored(_find_hot_keys(candidates, min_bytes, shard_bytes))

    def process_shard(shard: pa.Table) -> pa.Table:
        return _compare_suffixes(shard, min_bytes)

    def run_pass(number: int) -> DataFrame:
        extract = partial(
            _extract_segments, min_bytes=min_bytes, number=number, n_passes=n_passes
        )
        shards = _sharded(
            candidates.mapInArrow(extract, _SEGMENT_SCHEMA), hot_keys, n_shards
        ).groupBy("shard")
        with stored_meanwhile(
            shards.applyInArrow(process_shard, _SHARD_RESULT_SCHEMA)
        ) as shard_results:
            return stored(
                _merge_spans(
                    _resolve_duplicate_spans(shard_results, min_bytes, pass_bytes)
                )
            )

    pass_results = append(map(run_pass, range(n_passes)))
    return _merge_spans(pass_results.select(*TEXT_KEY, F.inline("removed_spans")))


def _find_hot_keys(
    candidates: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Find the keys that need ``n_parts`` > 1 shards. There are few, since each fills a shard."""
    sizes = candidates.mapInArrow(
        partial(_segment_sizes, min_bytes=min_bytes), "key long, n_bytes long"
    )
    n_parts = F.ceil(F.sum("n_bytes") / shard_bytes).alias("n_parts")
    return sizes.groupBy("key").agg(n_parts).filter(F.col("n_parts") > 1)


def _sharded(pieces: DataFrame, hot_keys: DataFrame, n_shards: int) -> DataFrame:
    """Assign each segment a ``shard``, salting hot keys and flagging them as ``split``."""
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.col("n_parts"))
    return pieces.join(F.broadcast(hot_keys), "key", "left").select(
        *TEXT_KEY,
        "start",
        "text",
        F.pmod(F.xxhash64("key", salt), F.lit(n_shards)).alias("shard"),
        F.isnotnull("n_parts").alias("split"),
    )


def _segment_bounds(candidates: TextBuffer, min_bytes: int) -> tuple[np.ndarray, ...]:
    """Return the candidate index, start, end and key of each segment.

    Every window falls in exactly one segment, which has the same key as the window.
    """
    key_width = min(_KEY_BYTES, min_bytes // 2)
    uint64_view = overlapping_view(candidates.buffer, "<u8")
    tails = uint64_view[key_width - 8 :]
    keys = sliding_min(
        (uint64_view[: len(tails)] * GOLDEN_RATIO_64 + tails) * GOLDEN_RATIO_64,
        min_bytes - key_width + 1,
    )
    is_start = np.append(True, keys[1:] != keys[:-1])
    # Periodic text keeps the same key indefinitely, so also split at fixed intervals.
    is_start[:: 64 * min_bytes] = is_start[candidates.starts] = True
    rows, starts = candidates.within(np.flatnonzero(is_start), min_bytes)
    ends = np.minimum(
        np.append(starts[1:], len(keys)) + min_bytes - 1, candidates.ends[rows]
    )
    return rows, starts, ends, keys[starts].view(np.int64)


def _segment_sizes(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for _, texts in iter_chunks(batches):
        _, starts, ends, keys = _segment_bounds(TextBuffer(texts), min_bytes)
        yield pa.record_batch({"key": keys, "n_bytes": ends - starts})


def _extract_segments(
    batches: Iterator[pa.RecordBatch], min_bytes: int, number: int, n_passes: int
) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_chunks(batches):
        text_buffer = TextBuffer(texts)
        bounds = _segment_bounds(text_buffer, min_bytes)
        in_pass = mix64(bounds[-1]) % np.uint64(n_passes) == number
        rows, starts, ends, keys = (column[in_pass] for column in bounds)
        segments = [
            text_buffer.buffer[start:end]
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        offsets = chunk["start"].to_numpy() - text_buffer.starts
        yield (
            chunk.select(TEXT_KEY)
            .take(rows)
            .append_column("start", pa.array(starts + offsets[rows]))
            .append_column("key", pa.array(keys))
            .append_column("text", pa.array(segments, pa.binary()))
        )


def _compare_suffixes(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return a shard's duplicate spans, plus the text that still needs a cross-shard check."""
    doc_ids = shard["doc_id"].to_numpy()
    starts = shard["start"].to_numpy()
    encoded = shard["text"].combine_chunks().dictionary_encode()
    segments = TextBuffer(encoded.dictionary.to_pylist())
    segment_ids = encoded.indices.to_numpy()
    segment_min_doc_ids = np.full(len(segments.starts), doc_ids.max())
    np.minimum.at(segment_min_doc_ids, segment_ids, doc_ids)
    window_min_doc_ids = _min_doc_id_per_window(
        segments, segment_min_doc_ids, min_bytes
    )

    # In a later copy of a segment every window is a duplicate, so the first represents them all.
    n_windows = segments.lengths[segment_ids] - min_bytes + 1
    windows_per_entry = np.where(
        doc_ids > segment_min_doc_ids[segment_ids], n_windows, 1
    )
    rows, offsets = expand_groups(n_windows // windows_per_entry)
    positions = segments.starts[segment_ids][rows] + offsets
    is_duplicate = window_min_doc_ids[positions] < doc_ids[rows]

    def build_results(
        run_starts: np.ndarray, lengths: np.ndarray, texts: pa.Array
    ) -> pa.Table:
        span_starts = starts[rows[run_starts]] + offsets[run_starts]
        keys = {name: shard[name].take(rows[run_starts]) for name in TEXT_KEY}
        return pa.table(
            {
                **keys,
                "start": span_starts,
                "end": span_starts + lengths,
                "open_text": texts,
            }
        )

    run_starts, run_sizes = find_runs(2 * rows + is_duplicate)
    lengths = run_sizes * windows_per_entry[rows[run_starts]] + min_bytes - 1
    is_duplicate_run = is_duplicate[run_starts]
    is_unresolved = shard["split"].to_numpy()[rows[run_starts]] & ~is_duplicate_run
    unresolved_spans = zip(
        positions[run_starts[is_unresolved]].tolist(), lengths[is_unresolved].tolist()
    )
    texts = [segments.buffer[pos : pos + length] for pos, length in unresolved_spans]
    return pa.concat_tables(
        [
            build_results(
                run_starts[is_duplicate_run],
                lengths[is_duplicate_run],
                pa.nulls(is_duplicate_run.sum(), pa.binary()),
            ),
            build_results(
                run_starts[is_unresolved],
                lengths[is_unresolved],
                pa.array(texts, pa.binary()),
            ),
        ]
    )


def _min_doc_id_per_window(
    pieces: TextBuffer, doc_ids: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return the smallest id of any document containing each window, indexed by buffer position."""
    order = suffix_array(np.frombuffer(pieces.buffer, np.uint8) + np.int16(1))
    segment_ids, positions = pieces.windows(min_bytes)
    min_doc_ids = np.zeros(len(order), np.int64)
    is_window = np.zeros(len(order), bool)
    min_doc_ids[positions], is_window[positions] = doc_ids[segment_ids], True
    order = order[is_window[order]]
    run_starts, run_sizes = find_runs(
        overlapping_view(pieces.buffer, f"S{min_bytes}")[order]
    )
    min_doc_ids[order] = np.repeat(
        np.minimum.reduceat(min_doc_ids[order], run_starts), run_sizes
    )
    return min_doc_ids


def _resolve_duplicate_spans(
    shard_results: DataFrame, min_bytes: int, pass_bytes: int
) -> DataFrame:
    """Union the duplicate spans found within shards with the windows duplicated across shards."""
    unresolved = shard_results.filter(F.isnotnull("open_text"))
    max_offset = F.length("open_text") - min_bytes
    offset = F.col("offset")
    windows = unresolved.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), max_offset))
    ).select(
        *TEXT_KEY,
        (F.col("start") + offset).alias("start"),
        F.substring("open_text", offset + 1, min_bytes).alias("open_window"),
    )
    # Each window is shuffled twice: to aggregate its minimum doc id, and to join that id back.
    n_bytes = 2 * min_bytes * total(unresolved, max_offset + 1)
    n_passes = num_partitions_for(n_bytes, pass_bytes) if n_bytes else 0
    assigned_pass = F.pmod(F.xxhash64("open_window"), F.lit(n_passes))
    duplicates = [
        stored(_find_duplicate_windows(windows.filter(assigned_pass == i), min_bytes))
        for i in range(n_passes)
    ]
    return append(
        [shard_results.filter(F.isnull("open_text")).drop("open_text"), *duplicates]
    )


def _find_duplicate_windows(windows: DataFrame, min_bytes: int) -> DataFrame:
    """Return the spans of windows that also occur in an earlier document."""
    shared_windows = (
        windows.groupBy("open_window")
        .agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
        .filter(F.col("earliest") < F.col("latest"))
    )
    duplicates = lookup(windows, shared_windows, ["open_window"], "inner").filter(
        "doc_id > earliest"
    )
    return duplicates.select(
        *TEXT_KEY, "start", (F.col("start") + min_bytes).alias("end")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into ``removed_spans``.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """
    bounds = spans.groupBy(*TEXT_KEY).agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    keep_outermost = F.lit(True)
    starts = F.filter(
        "starts",
        lambda start, i: F.coalesce(start > F.get("ends", i - 1), keep_outermost),
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), keep_outermost)
    )
    merged = F.arrays_zip(starts.alias("start"), ends.alias("end"))
    return bounds.select(*TEXT_KEY, merged.alias("removed_spans"))


def _remove_spans(
    texts: pa.Array, span_starts: pa.Array, span_ends: pa.Array
) -> pa.Array:
    def remove_from_text(
        text: bytes | None, starts: list[int], ends: list[int]
    ) -> bytes | None:
        return text and b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, None]))

    rows = zip(texts, span_starts.to_pylist(), span_ends.to_pylist())
    return pa.array(
        [remove_from_text(text.as_py(), *spans) for text, *spans in rows], pa.binary()
    )
