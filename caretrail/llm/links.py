"""Compute connected components of similarity links without materializing the full edge list.

A group of n near duplicates has O(n^2) links. The task that finds them emits only what the result
needs: each node's link count, and one edge per node to preserve connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.frames import num_partitions_for, stored
from caretrail.operators.components import connected_components
from caretrail.operators.joins import append, lookup

LINK_SUMMARY_SCHEMA = "node long, n_links long, parent long"

EDGES_PER_BLOCK = 500_000


def summarise_links(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate the links between tile rows ``left`` and ``right`` into ``LINK_SUMMARY_SCHEMA``.

    Each row has a ``node`` id and represents ``copies`` items, all of which count as linked.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    parents = nodes[_find_component_roots(len(nodes), left, right)]
    return pa.table({"node": nodes, "n_links": n_links, "parent": parents}).filter(
        n_links > 0
    )


def assign_components(
    members: DataFrame, summaries: DataFrame, id_column: str
) -> DataFrame:
    """Return each item's id with its ``n_links``, ``component_id`` and ``kept`` flag.

    ``members`` maps each item to its ``node``, the smallest id of its ``copies`` exact duplicates.
    """
    summaries = stored(summaries)
    roots = find_components(summaries.select("node", "parent"))
    node_stats = (
        append([summaries.select("node", "n_links"), roots])
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_near"), F.min("root").alias("root"))
    )
    component_id = F.coalesce("root", "node")
    return lookup(members, node_stats, ["node"]).select(
        id_column,
        (F.col("copies") - 1 + F.coalesce("n_near", F.lit(0))).alias("n_links"),
        component_id.alias("component_id"),
        (F.col(id_column) == component_id).alias("kept"),
    )


def find_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    Blocks of (``node``, ``parent``) edges are first contracted to star graphs in memory, so the
    distributed algorithm needs few iterations. Roots themselves are omitted from the output. Node
    ids may be numbers or strings.
    """
    edges = stored(edges.filter(F.col("node") != F.col("parent")))
    blocks = edges.coalesce(num_partitions_for(edges.count(), edges_per_block))
    contract_blocks = partial(_contract_edge_blocks, size=edges_per_block)
    return connected_components(blocks.mapInArrow(contract_blocks, edges.schema))


def _contract_edge_blocks(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    block: list[pa.RecordBatch] = []
    for batch in batches:
        block.append(batch)
        if sum(map(len, block)) >= size:
            yield _contract_to_stars(block)
            block = []
    if block:
        yield _contract_to_stars(block)


def _contract_to_stars(block: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch[name] for name in ("node", "parent") for batch in block]
    )
    nodes = pc.unique(endpoints).sort()
    left, right = np.split(np.asarray(pc.index_in(endpoints, nodes)), 2)
    roots = _find_component_roots(len(nodes), left, right)
    star_edges = pa.record_batch({"node": nodes, "parent": nodes.take(roots)})
    return star_edges.filter(roots != np.arange(len(nodes)))


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, using hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots
