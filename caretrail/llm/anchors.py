"""Lossless prefilter that drops text which cannot be part of a long cross-document duplicate.

An anchor is a substring of about half the minimum match length whose smallest four-byte hash is
at its start or end (a closed syncmer; Edgar, 2021). Anchor selection is context-free, and every
substring of the minimum match length contains an anchor. A substring with an anchor unique to one
document therefore cannot occur in any other. Hash collisions can only cause false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.arrays import (
    collect_by_key,
    distinct,
    expand_groups,
    flatten_lists,
    mix64,
    overlapping_view,
    find_in_sorted,
    find_runs,
    sliding_min,
)
from caretrail.llm.frames import (
    TEXT_KEY,
    num_partitions_for,
    stored,
    stored_meanwhile,
    total,
)
from caretrail.llm.texts import ROW_BITS, TextBuffer, coalesce_batches, iter_chunks

# Yields about 700,000 anchors per bucket, which one task compares in memory.
TEXT_BYTES_PER_BUCKET = 8 << 20

_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ANCHOR_BUCKET_SCHEMA = "bucket long, doc_ids array<long>, prints array<int>"


def find_candidate_spans(texts_df: DataFrame, min_bytes: int) -> DataFrame:
    """Find spans of at least ``min_bytes`` in which every anchor also occurs in another document.

    Takes the output of ``keyed_texts`` and returns a materialised DataFrame with the text key and
    each span's ``start`` and ``text``.
    """
    n_buckets = num_partitions_for(
        total(texts_df, F.length("text")), TEXT_BYTES_PER_BUCKET
    )
    assign_buckets = partial(_bucket_anchors, min_bytes=min_bytes, n_buckets=n_buckets)

    def find_shared(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_shared_anchors(bucket, n_buckets)

    shared_anchors_df = (
        # Sort so that bucket assignment is deterministic across task retries.
        texts_df.sortWithinPartitions(*TEXT_KEY)
        .mapInArrow(assign_buckets, _ANCHOR_BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(find_shared, _ANCHOR_BUCKET_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_group_by_document, "doc_id long, prints array<int>")
    )
    # Materialise the anchors to release their shuffle files before the texts are shuffled.
    with stored_meanwhile(shared_anchors_df) as anchors_df:
        spans_df = texts_df.join(anchors_df, "doc_id").mapInArrow(
            partial(_extract_candidate_spans, min_bytes=min_bytes),
            "doc_id long, text_hash long, start long, text binary",
        )
        return stored(spans_df)


def _anchor_width(min_bytes: int) -> int:
    """Return the largest width that guarantees an anchor in every substring of ``min_bytes``."""
    return (min_bytes + 5) // 2


def _extract_anchors(
    text_buf: TextBuffer, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, buffer position and hash of each anchor."""
    ngram_hashes = overlapping_view(text_buf.buffer, "<u4") * _NGRAM_HASH_MULTIPLIER
    minima = sliding_min(ngram_hashes, width - 3)
    is_anchor = (minima == ngram_hashes[: len(minima)]) | (
        minima == ngram_hashes[width - 4 :]
    )
    rows, positions = text_buf.within(np.flatnonzero(is_anchor), width)
    uint64_view = overlapping_view(text_buf.buffer, "<u8")
    hashes = np.uint64(0)
    for offset in (*range(0, width - 8, 8), width - 8):
        hashes = mix64(hashes ^ uint64_view[positions + offset])
    return rows, positions, hashes


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Return the upper 32 bits of each hash, which distinguish anchors within a bucket."""
    return (hashes >> np.uint64(32)).astype(np.int32)


def _bucket_anchors(
    batches: Iterator[pa.RecordBatch], min_bytes: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    row_mask = np.uint64((1 << ROW_BITS) - 1)
    for chunk, texts in iter_chunks(batches):
        doc_ids = chunk["doc_id"].to_numpy()
        rows, _, hashes = _extract_anchors(TextBuffer(texts), _anchor_width(min_bytes))
        entries = distinct(hashes & ~row_mask | rows.astype(np.uint64))
        hashes = entries & ~row_mask
        # Salt frequent anchors to avoid skew, leaving only two documents per chunk unsalted.
        # This is safe because two documents in any one bucket prove that an anchor is shared.
        _, doc_counts = find_runs(hashes)
        anchor_indices, ranks = expand_groups(doc_counts)
        needs_salt = (ranks >= 2) & (doc_counts[anchor_indices] >= 4)
        buckets = mix64(hashes + needs_salt * mix64(doc_ids[:1])) % np.uint64(n_buckets)
        yield collect_by_key(
            "bucket",
            bucket=buckets.astype(np.int64),
            doc_ids=doc_ids[entries & row_mask],
            prints=_fingerprints(hashes),
        )


def _find_shared_anchors(
    bucket: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield anchors that occur in multiple documents, rebucketed by document ID.

    Only one document per anchor is retained between batches, so frequent anchors use no extra
    memory.
    """
    fingerprints = np.zeros(0, np.int32)
    doc_ids = np.zeros(0, np.int64)
    for batch in coalesce_batches(bucket, TEXT_BYTES_PER_BUCKET):
        fingerprints = np.concatenate([fingerprints, flatten_lists(batch["prints"])])
        doc_ids = np.concatenate([doc_ids, flatten_lists(batch["doc_ids"])])
        order = np.argsort(fingerprints)
        fingerprints = fingerprints[order]
        doc_ids = doc_ids[order]
        run_starts, doc_counts = find_runs(fingerprints)
        is_shared = np.repeat(doc_counts > 1, doc_counts)
        buckets = (mix64(doc_ids[is_shared]) % np.uint64(n_buckets)).astype(np.int64)
        yield collect_by_key(
            "bucket",
            bucket=buckets,
            doc_ids=doc_ids[is_shared],
            prints=fingerprints[is_shared],
        )
        fingerprints = fingerprints[run_starts]
        doc_ids = doc_ids[run_starts]


def _group_by_document(bucket: pa.Table) -> pa.Table:
    fingerprints = flatten_lists(bucket["prints"])
    doc_ids = flatten_lists(bucket["doc_ids"])
    return pa.table(collect_by_key("doc_id", doc_id=doc_ids, prints=fingerprints))


def _extract_candidate_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    width = _anchor_width(min_bytes)
    for chunk, texts in iter_chunks(batches):
        text_buf = TextBuffer(texts)
        rows, positions, hashes = _extract_anchors(text_buf, width)
        shared_rows, _ = expand_groups(chunk["prints"].value_lengths().to_numpy())
        shared_keys = np.sort((shared_rows << 32) + flatten_lists(chunk["prints"]))
        unique_pos = positions[
            find_in_sorted(shared_keys, (rows << 32) + _fingerprints(hashes)) < 0
        ]

        # A duplicate span cannot contain an entire unique anchor or cross a document boundary.
        boundaries = np.concatenate([[0], text_buf.ends])
        starts = np.sort(np.concatenate([boundaries, unique_pos]))[:-1] + 1
        ends = np.sort(np.concatenate([boundaries, unique_pos + width - 1]))[1:]
        meets_min_length = ends - starts >= min_bytes
        starts, ends = starts[meets_min_length], ends[meets_min_length]

        span_rows = np.searchsorted(text_buf.ends, starts)
        spans = [text_buf.buffer[start:end] for start, end in zip(starts, ends)]
        yield (
            chunk.select(TEXT_KEY)
            .take(span_rows)
            .append_column("start", pa.array(starts - text_buf.starts[span_rows]))
            .append_column("text", pa.array(spans, pa.binary()))
        )
