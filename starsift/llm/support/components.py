"""Connected components of a graph whose nodes are long integers."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.support.workers import Columns, map_batches
from starsift.operators.joins import Lookup
from starsift.workspace import Scratch

LINKS_PER_TASK = 500_000


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map every non-root `node` to its `root`, the smallest node in its component.

    `input_edges` has two columns of node ids. In each iteration, every task first reduces a bounded
    chunk of edges to stars. If the graph has not converged, the large-star and small-star steps of
    Kiveris et al. (2014) follow, so the iteration count is logarithmic in component size. Skew from
    high-degree nodes is handled by map-side aggregation and salted joins.
    """
    edges = scratch.store(
        input_edges.toDF("node", "root").filter(F.col("node") != F.col("root"))
    )
    while True:
        n_tasks = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)
        stars = map_batches(
            edges.coalesce(n_tasks), _reduce_to_stars, "node long, root long"
        )
        edges = scratch.store(stars)
        if _is_forest_of_stars(edges):
            return edges
        edges = scratch.store(_large_star(edges, scratch))
        edges = scratch.store(_small_star(edges, scratch))


def with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    """Add `component_id`, the root for the `node` column, defaulting to the node itself."""
    roots = Lookup.measure(components.toDF(node, "component_id"))
    return roots.join_to(rows, node, "left").withColumn(
        "component_id", F.coalesce("component_id", node)
    )


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, for a zero-indexed in-memory graph."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[
        find_component_roots(len(nodes), indices[: len(src)], indices[len(src) :])
    ]
    return nodes[nodes != roots], roots[nodes != roots]


def _reduce_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def build_stars(buffer: list[pa.RecordBatch]) -> Columns:
        return spanning_stars(
            *(nodes.to_numpy() for nodes in pa.Table.from_batches(buffer).columns)
        )

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= LINKS_PER_TASK:
            yield build_stars(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield build_stars(buffer)


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every leaf has exactly one root and no root is also a leaf."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("n")
    )
    return not degrees.filter((F.col("is_leaf") == 1) & (F.col("n") > 1)).count()


def _find_min_roots(edges: DataFrame, scratch: Scratch, key: str) -> Lookup:
    min_roots = edges.groupBy(F.col("node").alias(key)).agg(
        F.min("root").alias("lowest")
    )
    return Lookup.measure(scratch.store(min_roots))


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    joined = _find_min_roots(edges, scratch, "root").join_to(edges, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Connect each node and its other roots to the node's minimum root."""
    joined = _find_min_roots(edges, scratch, "node").join_to(edges, "node")
    src_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        src_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()
