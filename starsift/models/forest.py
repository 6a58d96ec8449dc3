"""Random forest training on sparse rows, with cost proportional to the non-zero entries.

MLlib's estimator densifies each row over the full vocabulary, a hundred times its sparse size, and
rescans that data at every depth. Here each depth is one aggregation of class counts over sparse
blocks, and only the best split per node is collected. The result is a standard MLlib model.
"""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions.vectors import vector_indices, vector_values
from starsift.models import blocks
from starsift.sources import files
from starsift.workspace import Scratch

# Caps the histogram size per task. A depth with more splittable nodes takes multiple passes.
NODES_PER_PASS = 1_024
MAX_DEPTH = 30

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: long,
    gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>
"""


@dataclass
class _Node:
    """A decision tree node. Rows whose `term` value exceeds `threshold` go to the right child."""

    tree: int
    number: int
    n: int
    n_positive: int
    term: int = -1
    threshold: float = 0.0
    gain: float = -1.0
    children: Sequence["_Node"] = ()

    @property
    def prediction(self) -> float:
        return float(2 * self.n_positive > self.n)

    def split(
        self, term: int, threshold: float, gain: float, n: int, n_positive: int
    ) -> None:
        """Split the node in two. `n` and `n_positive` count the rows above the threshold."""
        self.term, self.threshold, self.gain = term, threshold, gain
        self.children = (
            _Node(self.tree, 2 * self.number, self.n - n, self.n_positive - n_positive),
            _Node(self.tree, 2 * self.number + 1, n, n_positive),
        )

    def pruned(self) -> "_Node":
        """Recursively collapse splits whose two leaves predict the same class, as MLlib does."""
        self.children = [child.pruned() for child in self.children]
        if any(
            child.children or child.prediction != self.prediction
            for child in self.children
        ):
            return self
        return _Node(self.tree, self.number, self.n, self.n_positive)


@dataclass(frozen=True)
class SparseForest:
    """A random forest estimator for `label` (0 or 1), non-negative sparse `features` and `key_hash`.

    Bootstrap counts are derived from each row's key and the seed, and all sums are over integers,
    so the result is independent of partitioning and row order. As in MLlib, a single-tree forest
    considers every term at each split. Blocks are sized for `rows_per_block` fully dense rows and
    hold more when rows are sparse.
    """

    n_terms: int
    n_trees: int
    max_depth: int
    seed: int
    rows_per_block: int

    def __post_init__(self) -> None:
        if self.n_trees < 1 or not 0 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(
                f"A forest needs at least one tree and a depth from 0 to {MAX_DEPTH}"
            )

    def fit(self, rows: DataFrame) -> RandomForestClassificationModel:
        """Train all trees together in one pass over the rows and one per depth over the blocks."""
        rng = np.random.default_rng(self.seed % 2**64)
        salts = rng.integers(2**64, size=self.n_trees, dtype=np.uint64)
        max_bytes = self.rows_per_block * blocks.estimate_row_bytes(self.n_terms)
        pack_blocks = partial(
            blocks.pack, max_bytes=max_bytes, n_terms=self.n_terms, salts=salts
        )
        packed = (
            rows.select(
                "label",
                "key_hash",
                vector_indices("features"),
                vector_values("features"),
            )
            .toDF("label", "key_hash", "indices", "values")
            .mapInArrow(pack_blocks, blocks.BLOCK_SCHEMA)
            .persist(StorageLevel.DISK_ONLY)
        )
        try:
            roots = self._roots(packed)
            self._grow(packed, roots, rng)
        finally:
            packed.unpersist()
        return self._as_model(rows.sparkSession, [root.pruned() for root in roots])

    def _roots(self, packed: DataFrame) -> list[_Node]:
        counts = dict(
            packed.select(F.posexplode("n_drawn")).groupBy("pos").sum("col").collect()
        )
        return [
            _Node(tree, 1, counts.get(2 * tree, 0), counts.get(2 * tree + 1, 0))
            for tree in range(self.n_trees)
        ]

    def _grow(
        self, packed: DataFrame, frontier: list[_Node], rng: np.random.Generator
    ) -> None:
        n_candidates = (
            math.ceil(math.sqrt(self.n_terms)) if self.n_trees > 1 else self.n_terms
        )
        splits = []
        for _ in range(self.max_depth):
            impure_nodes = [node for node in frontier if 0 < node.n_positive < node.n]
            for start in range(0, len(impure_nodes), NODES_PER_PASS):
                nodes = impure_nodes[start : start + NODES_PER_PASS]
                terms = [
                    rng.choice(self.n_terms, n_candidates, replace=False) for _ in nodes
                ]
                build_histograms = partial(
                    blocks.tally, splits=splits, tried=_as_arrays(nodes, terms)
                )
                histograms = packed.mapInArrow(build_histograms, blocks.TALLY_SCHEMA)
                for slot, best_split in _find_best_splits(histograms, nodes).collect():
                    nodes[slot].split(*best_split)
            parents = [node for node in impure_nodes if node.children]
            thresholds = np.array([node.threshold for node in parents])
            splits.append(
                (_as_arrays(parents, [[node.term] for node in parents]), thresholds)
            )
            frontier = [child for node in parents for child in node.children]

    def _as_model(
        self, spark: SparkSession, roots: list[_Node]
    ) -> RandomForestClassificationModel:
        """Write the trees as a saved model and load it, the only way to import trees into MLlib."""
        params = {"impurity": "gini", "maxDepth": self.max_depth, "seed": self.seed}
        sizes = {"numFeatures": self.n_terms, "numClasses": 2, "numTrees": self.n_trees}
        trees, nodes = [], []
        for root in roots:
            tree_metadata = _metadata(spark, "DecisionTree", params)
            trees.append(
                {"treeID": root.tree, "metadata": tree_metadata, "weights": 1.0}
            )
            _add_records(nodes, root, count())
        with Scratch(spark, "forest") as scratch:
            folder = scratch.new_path()
            forest_metadata = _metadata(
                spark, "RandomForest", params | {"numTrees": self.n_trees}, **sizes
            )
            files.write_text(
                spark, files.join(folder, "metadata", "part-00000"), forest_metadata
            )
            tables = {
                "treesMetadata": (trees, _TREE_SCHEMA),
                "data": (nodes, _NODE_SCHEMA),
            }
            for name, (records, schema) in tables.items():
                df = spark.createDataFrame(pa.Table.from_pylist(records), schema)
                df.coalesce(1).write.parquet(files.join(folder, name))
            return RandomForestClassificationModel.load(folder)


def _find_best_splits(histograms: DataFrame, nodes: Sequence[_Node]) -> DataFrame:
    """Return the split with the highest positive Gini gain per `slot`, breaking ties by term."""
    desc_window = Window.partitionBy("slot", "term").orderBy(F.desc("value"))
    n, n_positive = F.col("n"), F.col("n_positive")
    n_total = _lookup_by_slot([node.n for node in nodes])
    n_below = n_total - n
    n_positive_below = _lookup_by_slot([node.n_positive for node in nodes]) - n_positive
    # This formulation gives a gain of exactly 0 when both sides have the same positive rate.
    rate_diff = n_positive / n - F.try_divide(n_positive_below, n_below)
    gain = 2 * (n / n_total) * (n_below / n_total) * rate_diff * rate_diff
    split = F.struct("term", "threshold", "gain", "n", "n_positive")
    return (
        histograms.filter(F.col("value") > 0)
        .repartition("slot")
        .groupBy("slot", "term", "value")
        .agg(F.sum(n).alias("n"), F.sum(n_positive).alias("n_positive"))
        .select(
            "slot",
            "term",
            ((F.col("value") + F.lead("value", 1, 0.0).over(desc_window)) / 2).alias(
                "threshold"
            ),
            F.sum(n).over(desc_window).alias("n"),
            F.sum(n_positive).over(desc_window).alias("n_positive"),
        )
        .withColumn("gain", gain)
        .filter(F.col("gain") > 0)
        .groupBy("slot")
        .agg(F.min_by(split, F.struct(-F.col("gain"), "term", "threshold")))
    )


def _lookup_by_slot(counts: Sequence[int]) -> Column:
    # A SQL string passes hundreds of counts in one JVM call instead of several calls per count.
    return F.expr(f"array({', '.join(f'{n}L' for n in counts)})[slot]")


def _as_arrays(nodes: Sequence[_Node], terms: Sequence[Sequence[int]]) -> blocks.Nodes:
    return blocks.Nodes(
        np.array([node.tree for node in nodes], np.int64),
        np.array([node.number for node in nodes], np.int32),
        np.array(terms, np.int32),
    )


def _add_records(records: list[dict], node: _Node, ids: Iterator[int]) -> int:
    """Append records for a subtree, assigning IDs in preorder, and return the ID of its root."""
    node_id = next(ids)
    left_id, right_id = [
        _add_records(records, child, ids) for child in node.children
    ] or (-1, -1)
    positive_rate = node.n_positive / max(node.n, 1)
    node_data = {
        "id": node_id,
        "prediction": node.prediction,
        "impurity": 2 * positive_rate * (1 - positive_rate),
        "impurityStats": [float(node.n - node.n_positive), float(node.n_positive)],
        "rawCount": node.n,
        "gain": node.gain,
        "leftChild": left_id,
        "rightChild": right_id,
        "split": {
            "featureIndex": node.term,
            "leftCategoriesOrThreshold": [node.threshold] if node.children else [],
            "numCategories": -1,
        },
    }
    records.append({"treeID": node.tree, "nodeData": node_data})
    return node_id


def _metadata(spark: SparkSession, kind: str, params: dict, **sizes: int) -> str:
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.classification.{kind}ClassificationModel",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": f"{kind}Classifier_{uuid.uuid4().hex[:12]}",
            "paramMap": params,
            "defaultParamMap": {},
            **sizes,
        }
    )
