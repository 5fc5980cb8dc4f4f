"""Find near-duplicate embeddings with an inverted-file, product-quantised (IVF-PQ) index.

Each distinct vector is a member of one inverted list and probes several as a query. Members are
shuffled as PQ codes and queries at half precision, into tiles of bounded size where lookup tables
give each query-member distance. Full vectors are fetched and reranked by exact cosine similarity
only for the few candidates whose distance, minus the member's quantisation error, is within the
threshold. A vector probes every list that the centroids cannot rule out, so neither step misses a
pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.llm.arrays import flatten_lists, to_list_array
from caretrail.llm.frames import join_results, bounded_sample, stored
from caretrail.llm.links import LINK_SUMMARY_SCHEMA, assign_components, summarise_links
from caretrail.llm.quantiser import ProductQuantiser
from caretrail.operators.joins import lookup

# Minimum training vectors per inverted list, which caps the number of lists.
SAMPLES_PER_LIST = 8
# Ratio of members to queries in a tile. A member's codes are this many times smaller than a query.
MEMBERS_PER_QUERY = 8
# Allows for rounding error in the float16 queries and float32 distances.
_DISTANCE_TOLERANCE = 3e-3
# ``probed`` is ``probes`` as a bitmask (one bit per list), which is cheaper to shuffle.
_ENCODED_SCHEMA = "home int, probes array<int>, probed binary, codes binary, error float, query binary"
_CELL_KEY = ["label", "width", "list_id"]
_TILE_KEY = [*_CELL_KEY, "query_block", "member_block"]
_TILE_ROW_KEY = [*_TILE_KEY, "node", "is_member"]


def embedding_classes(
    vectors: DataFrame,
    threshold: float = 0.93,
    *,
    within: str | None = None,
    max_training_rows: int = 20_000,
    block_rows: int = 512,
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) by double-precision cosine similarity.

    Only vectors with the same dimension and the same value in the column ``within`` are compared.
    Adds ``n_links``, the number of directly linked vectors; ``component_id``, the smallest id in
    the connected component; and ``kept``, true for that vector. A pair is linked if and only if its
    similarity is at least ``threshold``. The index covers all vectors but is trained on at most
    ``max_training_rows``, which also bounds its size. A tile has about ``block_rows`` queries.
    Neither setting affects the result.

    A row has no links and is kept if its id or ``within`` value is null, or its vector is null,
    empty, zero or has a null or non-finite component. Rows with the same id count as one item; if
    they differ, the valid row that sorts first is used. Existing columns with the output names are
    overwritten, and an empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    items = stored(_filter_valid_vectors(vectors, within))
    nodes = stored(
        items.groupBy("label", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("width", F.size("vector"))
    )
    quantiser = _train_index(nodes, max_training_rows)
    index = vectors.sparkSession.sparkContext.broadcast(vars(quantiser))
    radius = math.sqrt(2 - 2 * threshold)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode(batches, ProductQuantiser(**index.value), radius)

    def prefilter(tile: pa.Table) -> pa.Table:
        return _filter_candidates(tile, ProductQuantiser(**index.value), radius).select(
            _TILE_ROW_KEY
        )

    def rerank(tile: pa.Table) -> pa.Table:
        return summarise_links(tile, *_find_similar_pairs(tile, threshold))

    encoded = stored(
        nodes.mapInArrow(encode, f"{nodes.schema.toDDL()}, {_ENCODED_SCHEMA}")
    )
    tiles = _tiles(encoded, block_rows)
    candidates = stored(
        tiles.groupBy(_TILE_KEY).applyInArrow(
            prefilter, tiles.select(_TILE_ROW_KEY).schema
        )
    )
    enriched = candidates.join(
        encoded.select("node", "copies", "home", "probed", "vector"), "node"
    )
    summaries = enriched.groupBy(_TILE_KEY).applyInArrow(rerank, LINK_SUMMARY_SCHEMA)
    components = assign_components(
        lookup(items, nodes, ["label", "vector"]), summaries, "vec_id"
    )
    return join_results(vectors, components, vec_id=F.col("vec_id")).withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "vec_id"),
            "kept": F.coalesce("kept", F.lit(True)),
        }
    )


def _filter_valid_vectors(vectors: DataFrame, within: str | None) -> DataFrame:
    """Drop invalid rows and deduplicate to one ``label`` and ``vector`` per ``vec_id``."""
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        (F.col(within) if within else F.lit(0)).alias("label"),
        F.col("embedding").alias("vector"),
    ).dropna()
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_rows = rows.filter(is_finite & F.exists("vector", lambda value: value != 0))
    min_row = F.min(F.struct("label", "vector")).alias("least")
    return valid_rows.groupBy("vec_id").agg(min_row).select("vec_id", "least.*")


def _train_index(nodes: DataFrame, max_rows: int) -> ProductQuantiser:
    """Train an index with up to sqrt(n) lists, for the largest group of n comparable vectors."""
    group_sizes = nodes.groupBy("label", "width").agg(F.count("*").alias("n"))
    largest_group = group_sizes.agg(F.max(F.struct("n", "width"))).first()[0]
    if largest_group is None:
        return ProductQuantiser.fit(np.ones((1, 1)), 1)
    sample = bounded_sample(
        nodes.filter(F.col("width") == largest_group.width), "node", max_rows
    )
    unit_vectors = _normalise(sample.select("vector").toArrow()["vector"])
    n_lists = max(
        min(math.isqrt(largest_group.n), len(unit_vectors) // SAMPLES_PER_LIST), 1
    )
    return ProductQuantiser.fit(unit_vectors, n_lists)


def _normalise(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension, rescaling first to avoid overflow and underflow."""
    matrix = flatten_lists(vectors).astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _encode(
    batches: Iterator[pa.RecordBatch], index: ProductQuantiser, radius: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["width"].to_numpy()
        for dim in set(dims):
            rows = batch.filter(dims == dim)
            unit_vectors = _normalise(rows["vector"])
            assigned_lists, codes, errors = index.encode(unit_vectors)
            probe_mask = index.probes(unit_vectors, assigned_lists, radius)
            list_ids = np.nonzero(probe_mask)[1].astype(np.int32)
            yield (
                rows.append_column("home", pa.array(assigned_lists))
                .append_column(
                    "probes", to_list_array(list_ids, probe_mask.sum(axis=1))
                )
                .append_column("probed", _pack_matrix(np.packbits(probe_mask, axis=1)))
                .append_column("codes", _pack_matrix(codes))
                .append_column("error", pa.array(errors, pa.float32()))
                .append_column("query", _pack_matrix(unit_vectors.astype(np.float16)))
            )


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _unpack_matrix(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), dtype).reshape(len(rows), -1)


def _tiles(encoded: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to its tiles, with one row per tile and role (query or member)."""
    probes = encoded.withColumn("list_id", F.explode("probes"))
    is_member = F.col("list_id") == F.col("home")
    cells = probes.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / block_rows).alias("n_query_blocks"),
        F.ceil(F.count_if(is_member) / (MEMBERS_PER_QUERY * block_rows)).alias(
            "n_member_blocks"
        ),
    )

    def assign_tiles(role: str, other_role: str) -> Column:
        def assign_tile(block: Column) -> Column:
            blocks = {
                role: F.pmod(F.xxhash64("node"), f"n_{role}_blocks"),
                other_role: block,
            }
            block_ids = (
                blocks[name].alias(f"{name}_block") for name in ("query", "member")
            )
            return F.struct(F.lit(role == "member").alias("is_member"), *block_ids)

        return F.transform(
            F.sequence(F.lit(0), F.col(f"n_{other_role}_blocks") - 1), assign_tile
        )

    member_tiles = F.when(is_member, assign_tiles("member", "query")).otherwise(
        F.array()
    )
    tile_rows = lookup(
        probes, cells.filter("n_member_blocks > 0"), _CELL_KEY, "inner"
    ).select("*", F.inline(F.concat(assign_tiles("query", "member"), member_tiles)))
    content = F.when(F.col("is_member"), F.col("codes")).otherwise(F.col("query"))
    return tile_rows.select(*_TILE_ROW_KEY, "error", content.alias("content"))


def _filter_candidates(
    tile: pa.Table, index: ProductQuantiser, radius: float
) -> pa.Table:
    """Keep the queries and members of a tile that may have a match, based on PQ distances."""
    is_member = tile["is_member"].to_numpy()
    nodes = tile["node"].to_numpy()
    queries = tile.filter(~is_member)
    members = tile.filter(is_member)
    if not (queries and members):
        return tile.slice(0, 0)
    distances = index.distances(
        _unpack_matrix(queries["content"], np.float16),
        tile["list_id"][0].as_py(),
        _unpack_matrix(members["content"], np.uint8),
    )
    mask = distances <= radius + members["error"].to_numpy() + _DISTANCE_TOLERANCE
    mask &= nodes[~is_member, None] != nodes[is_member]
    return pa.concat_tables(
        [queries.filter(mask.any(axis=1)), members.filter(mask.any(axis=0))]
    )


def _find_similar_pairs(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs that meet the threshold and are owned by this tile."""
    is_member = tile["is_member"].to_numpy()
    nodes = tile["node"].to_numpy()
    queries = np.flatnonzero(~is_member)
    members = np.flatnonzero(is_member)

    # Vectors that probe each other's lists pair up twice; keep the pair with the smaller query id.
    probed = np.unpackbits(
        _unpack_matrix(tile["probed"], np.uint8)[members], axis=1
    ).view(bool)
    owned = (nodes[queries, None] < nodes[members]) | ~probed.T[
        tile["home"].to_numpy()[queries]
    ]

    unit_vectors = _normalise(tile["vector"])
    left, right = np.nonzero(
        owned & (unit_vectors[queries] @ unit_vectors[members].T >= threshold)
    )
    return queries[left], members[right]
