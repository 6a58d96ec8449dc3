"""Compute the k-core of the bipartite product-reviewer graph."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.rows import explode_rows
from starsift.operators.joins import Lookup
from starsift.workspace import Scratch, cut_lineage

log = logging.getLogger(__name__)

# Compact the edge table once the fraction of edges still active drops to this threshold or below.
REWRITE_BELOW_SHARE = 0.7

# Maps the key column of each side of the graph to its output review count column.
_SIDES = {"asin": "product_reviews", "reviewer_id": "reviewer_reviews"}
# Up to this size, the nodes removed in an iteration are pushed down as a filter on the edge scan.
_MAX_FILTER_BYTES = 8_000


def k_core(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Return the largest subset in which every product and reviewer has at least `k` reviews.

    Adds `product_reviews` and `reviewer_reviews`, both counted within that subset. Removing a
    low-degree product can drop a reviewer below `k` and vice versa, so both sides are pruned until
    convergence. Each iteration rewrites the node degrees. Edges are compacted after large
    removals, and are sorted by node so that a small removal reads only a few pages. The reviews
    themselves are joined once, at the end.
    """
    valid_reviews = reviews.dropna(subset=list(_SIDES))
    product, reviewer = map(_node_id, _SIDES)
    directed_edges = [
        {"node": product, "neighbour": reviewer},
        {"node": reviewer, "neighbour": product},
    ]
    pairs = valid_reviews.groupBy(*_SIDES).agg(F.count("*").alias("n"))
    n = F.col("n")

    with Scratch(reviews.sparkSession, "core") as scratch:
        edges = scratch.store(
            pairs.select(explode_rows(directed_edges), n).sortWithinPartitions("node")
        )
        degrees = _sum_by_node(edges)
        n_stored = _total_degree(degrees)
        while not (
            low_degree_nodes := Lookup.measure(degrees.filter(n < k).select("node"))
        ).is_empty:
            use_pushdown = low_degree_nodes.n_bytes <= _MAX_FILTER_BYTES
            if use_pushdown:
                removed_edges = edges.filter(
                    F.col("node").isin(
                        [row.node for row in low_degree_nodes.rows.collect()]
                    )
                )
            else:
                removed_edges = low_degree_nodes.join_to(edges, "node", "left_semi")
            degrees = _sum_by_node(
                degrees.filter(n >= k).union(removed_edges.select("neighbour", -n))
            )
            if (
                not use_pushdown
                and (n_active := _total_degree(degrees))
                <= REWRITE_BELOW_SHARE * n_stored
            ):
                log.info(
                    "Shrinking the edges from %d to %d reviews",
                    n_stored // 2,
                    n_active // 2,
                )
                edges, n_stored = (
                    scratch.store(_filter_edges_by_nodes(degrees, edges)),
                    n_active,
                )

    core = Lookup.measure(degrees)
    for side, count_col in _SIDES.items():
        valid_reviews = core.join_to(
            valid_reviews.withColumn("node", _node_id(side)), "node"
        )
        valid_reviews = valid_reviews.withColumnRenamed("n", count_col)
    return valid_reviews.select(*reviews.columns, *_SIDES.values())


def _node_id(side: str) -> Column:
    """Build a node ID, prefixed by side so that product and reviewer IDs cannot collide."""
    return F.concat(F.lit(side[0]), side)


def _sum_by_node(counts: DataFrame) -> DataFrame:
    # A pruned node only receives negative deltas, so the filter keeps it from reappearing.
    return cut_lineage(
        counts.groupBy("node").agg(F.sum("n").alias("n")).filter(F.col("n") > 0)
    )


def _total_degree(degrees: DataFrame) -> int:
    return degrees.agg(F.sum("n")).first()[0] or 0


def _filter_edges_by_nodes(degrees: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in `degrees`, sorted by node within each partition."""
    active_nodes = Lookup.measure(degrees.select("node"))
    for endpoint in ("node", "neighbour"):
        edges = Lookup(active_nodes.rows.toDF(endpoint), active_nodes.n_bytes).join_to(
            edges, endpoint, "left_semi"
        )
    return edges.sortWithinPartitions("node")
