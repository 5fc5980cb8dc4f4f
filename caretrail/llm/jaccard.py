"""Find near-duplicate documents by the Jaccard similarity of their word n-grams, with MinHash LSH.

Documents with identical word sequences are deduplicated into one node. Nodes are shuffled on their
band hashes, and those that share a bucket are verified on their full n-gram sets.

Near duplicates share most of their buckets. To avoid shuffling them to each one, every node gets an
anchor (the ``home`` column): the smallest node in any of its buckets. Nodes with the same anchor
are verified together, and a bucket is verified only if its nodes have different anchors. Large
anchor groups and buckets are split into slices of bounded size, and a task processes one tile (a
pair of slices) at a time. Pairs are aggregated within the task and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from caretrail.llm.arrays import (
    group_offsets,
    distinct,
    expand_groups,
    flatten_lists,
    to_list_array,
    find_runs,
)
from caretrail.llm.frames import TEXT_KEY, join_results, keyed_texts, stored
from caretrail.llm.links import LINK_SUMMARY_SCHEMA, assign_components, summarise_links
from caretrail.llm.minhash import Banding, ngram_hashes
from caretrail.llm.texts import TokenisedTexts, iter_chunks
from caretrail.operators.joins import lookup

# Per-row overhead added to each text's size, which bounds the number of short texts in a slice.
ROW_BYTES = 2048
# Block size, in cells, for multiplying the text-by-n-gram incidence matrix.
MATRIX_CELLS = 1 << 21

# Sentinel band number that lets anchor groups be processed alongside the LSH buckets.
_HOME_BUCKET = -1
_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, digest binary, n_bytes long, bands array<long>"
)


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    ngram: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 192,
    slice_bytes: int = 2 << 20,
) -> DataFrame:
    """Cluster documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Adds ``n_links``, the number of directly linked documents; ``component_id``, the smallest id in
    the connected component; and ``kept``, true for that document. Pairs below the threshold are
    never linked. A pair exactly at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability. N-grams are compared by 64-bit hashes. ``slice_bytes``
    bounds memory use and does not affect the result.

    A text with fewer than ``ngram`` words counts as one n-gram. A text with no words links only to
    its exact duplicates, and a null text has no links. Rows with the same id count as one document;
    if their texts differ, the one with the smallest hash is used. Rows with a null id have no links
    and are kept. Existing columns with the output names are overwritten, and an empty input returns
    no rows.
    """
    if ngram < 1:
        raise ValueError("ngram must be at least 1")
    banding = Banding.for_recall(threshold, recall, max_hashes)
    texts = keyed_texts(docs.filter(F.isnotnull("text")))
    sketches = texts.mapInArrow(
        partial(_compute_sketches, ngram=ngram, banding=banding), _SKETCH_SCHEMA
    )
    first_sketch = F.min_by(F.struct("*"), "text_hash").alias("sketch")
    sketches = stored(sketches.groupBy("doc_id").agg(first_sketch).select("sketch.*"))
    nodes = stored(
        sketches.groupBy("digest")
        .agg(
            F.min_by(F.struct("*"), "doc_id").alias("first"),
            F.count("*").alias("copies"),
        )
        .select("first.*", F.col("first.doc_id").alias("node"), "copies")
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return summarise_links(tile, *_find_similar_pairs(tile, ngram, threshold))

    tiles = _tiles(
        texts, nodes, stored(_slices(_find_shared_buckets(nodes), slice_bytes))
    )
    summaries = tiles.groupBy("band", "bucket", "low", "high").applyInArrow(
        verify_tile, LINK_SUMMARY_SCHEMA
    )
    copy_counts = nodes.select("digest", "node", "copies")
    members = lookup(sketches.select("doc_id", "digest"), copy_counts, ["digest"])
    return join_results(
        docs, stored(assign_components(members, summaries, "doc_id"))
    ).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "doc_id"),
            "kept": F.coalesce("kept", F.lit(True)),
        }
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], ngram: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for chunk, texts in iter_chunks(batches):
        tokens = TokenisedTexts(texts)
        word_hashes = tokens.hashes()
        sequences = np.split(word_hashes, group_offsets(tokens.counts)[1:-1])
        digests = [
            xxh3_128_digest(seq.tobytes() or text)
            for seq, text in zip(sequences, texts)
        ]
        bands = banding.band_hashes(*ngram_hashes(word_hashes, tokens.counts, ngram))
        yield (
            chunk.select(TEXT_KEY)
            .append_column("digest", pa.array(digests, pa.binary()))
            .append_column("n_bytes", pa.array(map(len, texts), pa.int64()))
            .append_column(
                "bands",
                to_list_array(bands.ravel(), banding.bands * (tokens.counts > 0)),
            )
        )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return one row per ``node`` and shared ``bucket``, with the node's anchor in ``home``."""
    entries = nodes.select(
        "node", "n_bytes", F.posexplode("bands").alias("band", "bucket")
    )
    shared_buckets = stored(
        entries.groupBy("bucket")
        .agg(F.min("node").alias("smallest"), F.count("*").alias("n_nodes"))
        .filter(F.col("n_nodes") > 1)
    )
    anchor = F.min("smallest").over(Window.partitionBy("node")).alias("home")
    collisions = lookup(entries, shared_buckets, ["bucket"], "inner")
    return stored(collisions.select("node", "n_bytes", "band", "bucket", anchor))


def _slices(buckets: DataFrame, slice_bytes: int) -> DataFrame:
    """Return each node's anchor (``home``) and its slice in each group to verify (``seats``)."""
    anchors = buckets.withColumns(
        {"band": F.lit(_HOME_BUCKET), "bucket": F.col("home")}
    ).distinct()
    memberships = buckets.unionByName(anchors)
    is_anchor_group = F.col("band") == _HOME_BUCKET
    spans_anchors = F.min("home") < F.max("home")
    # Texts are never split, so cap each at one slice. Extra slices would only add tiles.
    row_size = F.least(F.col("n_bytes") + ROW_BYTES, F.lit(slice_bytes))
    groups = memberships.groupBy("band", "bucket").agg(
        F.ceil(F.sum(row_size) / slice_bytes).alias("n_slices"),
        (spans_anchors | (is_anchor_group & (F.count("*") > 1))).alias("needed"),
    )
    slice_id = F.pmod(F.xxhash64("node"), F.col("n_slices")).alias("slice")
    return (
        lookup(memberships, groups.filter("needed"), ["band", "bucket"], "inner")
        .groupBy("node", "home")
        .agg(
            F.collect_list(F.struct("band", "bucket", "n_slices", slice_id)).alias(
                "seats"
            )
        )
    )


def _tiles(texts: DataFrame, nodes: DataFrame, slices: DataFrame) -> DataFrame:
    """Replicate each candidate's text to every tile (``low``, ``high``) that includes its slice."""
    candidates = texts.join(nodes.join(slices, "node"), TEXT_KEY).dropDuplicates(
        TEXT_KEY
    )
    slice_rows = candidates.select(
        "node", "copies", "home", "bands", "text", F.inline("seats")
    )
    return (
        slice_rows.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
        )
        .withColumns(
            {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
        )
        .drop("n_slices", "other")
    )


def _find_similar_pairs(
    tile: pa.Table, ngram: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs that meet the threshold and are owned by this tile."""
    left, right = _pairs_assigned_to_tile(tile)
    if not len(left):
        return left, right
    tokens = TokenisedTexts(tile["text"].to_pylist())
    intersections = _intersection_counts(
        *ngram_hashes(tokens.hashes(), tokens.counts, ngram)
    )
    sizes = intersections.diagonal()
    overlap = intersections[left, right]
    is_similar = overlap / (sizes[left] + sizes[right] - overlap) >= threshold
    return left[is_similar], right[is_similar]


def _pairs_assigned_to_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs this tile owns, assigned by common anchor or else by first shared bucket."""
    band, low, high = (tile[name][0].as_py() for name in ("band", "low", "high"))
    slices = tile["slice"].to_numpy()
    anchors = tile["home"].to_numpy()
    low_rows = np.flatnonzero(slices == low)
    high_rows = np.flatnonzero(slices == high)
    owned = (low_rows[:, None] < high_rows) | (low != high)
    if band != _HOME_BUCKET:
        earlier_bands = flatten_lists(tile["bands"]).reshape(len(tile), -1).T[:band]
        for group_ids in (anchors, *earlier_bands):
            owned &= group_ids[low_rows, None] != group_ids[high_rows]
    left, right = np.nonzero(owned)
    return low_rows[left], high_rows[right]


def _intersection_counts(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of the n-gram sets, with set sizes on the diagonal."""
    n_texts = len(counts)
    ngram_ids = np.unique(ngrams, return_inverse=True)[1]
    ngram_ids, text_ids = np.divmod(
        distinct(ngram_ids * n_texts + expand_groups(counts)[0]), n_texts
    )
    _, doc_freqs = find_runs(ngram_ids)
    rows = text_ids[np.repeat(doc_freqs > 1, doc_freqs)]
    columns, _ = expand_groups(doc_freqs[doc_freqs > 1])

    intersections = np.zeros((n_texts, n_texts), np.int32)
    block_width = max(MATRIX_CELLS // n_texts, 1)
    for start, size in zip(*find_runs(columns // block_width)):
        block_columns = columns[start : start + size] % block_width
        incidence = np.zeros((n_texts, block_columns[-1] + 1), np.float32)
        incidence[rows[start : start + size], block_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(intersections, np.bincount(text_ids, minlength=n_texts))
    return intersections
