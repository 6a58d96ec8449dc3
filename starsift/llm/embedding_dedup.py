"""Embedding deduplication: cluster vectors by cosine similarity and keep one per cluster.

Exact duplicates are collapsed first. Spherical k-means then assigns each vector to a primary cell
(`home`), and the vector is replicated to every cell whose boundary is within half the distance
threshold. If two linked vectors have different primary cells, at least one is that close to the
boundary, so no link is missed. Within a cell, blocks of primary vectors (`residents`) are
multiplied with each other and with blocks of replicas.

Primary vectors within half the angular threshold of their centroid form the cell's core. They are
all pairwise linked without computing dot products, so many near-duplicates add only linear cost.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm import spherical_kmeans
from starsift.llm.spherical_kmeans import ROUNDING_TOLERANCE
from starsift.llm.support.components import (
    connected_components,
    find_component_roots,
    with_component,
)
from starsift.llm.support.tiles import (
    FIRST_CAMP,
    NO_CAMP,
    SECOND_CAMP,
    assign_blocks,
    map_tiles,
)
from starsift.llm.support.workers import Columns, map_batches
from starsift.operators.joins import Lookup
from starsift.workspace import Scratch, materialize_to_parquet

_CELL = ["label", "n_dimensions", "cell"]
_TILE_COLUMNS = "fingerprint array<long>, id long, n_links long, linked_id long"


@dataclass(frozen=True)
class CellPartitionConfig:
    """Controls how vectors are partitioned for pairwise comparison.

    The largest label gets one cell per `cell_size` distinct vectors, and each task holds at most
    two blocks of about `block_size` vectors. Neither affects results. A `reach` below 1 probes
    fewer cells and may miss links, which can be worthwhile with many hundreds of dimensions.
    """

    cell_size: int = 256
    block_size: int = 1024
    reach: float = 1.0


DEFAULT_LAYOUT = CellPartitionConfig()


def cluster_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = "label",
    layout: CellPartitionConfig = DEFAULT_LAYOUT,
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Two rows are linked if they have the same `within` value and `embedding` length, and their
    double-precision cosine similarity is at least `min_cosine`. The smallest id in each connected
    component becomes its `component_id` and is marked as `kept`.

    A row has no links if its id, label or vector is null, or its vector is empty, all zeros or has
    a null or non-finite element. Duplicate rows count as separate vectors linked to each other,
    and rows with the same id belong to the same component.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"min_cosine must lie above 0 and up to 1, not {min_cosine}")
    vectors = _validate_embeddings(embeddings, within)
    with Scratch(embeddings.sparkSession, "embedding-dedup") as scratch:
        distinct_df = scratch.store(
            vectors.dropna(subset="fingerprint")
            .groupBy("fingerprint", "label", "vector")
            .agg(F.min("vec_id").alias("id"), F.count("*").alias("n_copies"))
        )
        matches = scratch.store(
            _compare_within_cells(distinct_df, min_cosine, layout, scratch)
        )
        duplicate_counts = distinct_df.select(
            "fingerprint", "id", F.col("n_copies") - 1
        )
        degrees = (
            matches.select("fingerprint", "id", "n_links")
            .union(duplicate_counts)
            .filter(F.col("n_links") > 0)
            .groupBy("fingerprint", "id")
            .agg(F.sum("n_links").alias("n_links"))
        )
        members = vectors.select("vec_id", "fingerprint")
        vertices = scratch.store(
            Lookup.measure(scratch.store(degrees)).join_to(
                members, "fingerprint", "left"
            )
        )
        edges = matches.select("id", "linked_id").union(vertices.select("id", "vec_id"))
        clusters = with_component(
            vertices, connected_components(edges, scratch), "vec_id"
        ).select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            "component_id",
            F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
        return materialize_to_parquet(clusters, "embedding-groups")


def _validate_embeddings(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Return `vec_id`, `label`, `vector` and a label/vector `fingerprint`, null if invalid."""
    vectors = embeddings.select(
        F.col("vec_id").cast("bigint"),
        (F.col(within) if within else F.lit(0)).alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above all other numbers, so this check also rejects NaN.
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    fingerprint = F.array(
        *(F.xxhash64(F.lit(salt), "label", "vector") for salt in range(2))
    )
    return vectors.withColumn("fingerprint", F.when(is_valid, fingerprint))


def _compare_within_cells(
    distinct_df: DataFrame,
    min_cosine: float,
    layout: CellPartitionConfig,
    scratch: Scratch,
) -> DataFrame:
    max_label_count = (
        distinct_df.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    n_cells = math.ceil(max_label_count / layout.cell_size)
    centroids = spherical_kmeans.fit_centres(distinct_df, n_cells, min_cosine, scratch)
    centroids_bc = distinct_df.sparkSession.sparkContext.broadcast(centroids)
    margin = layout.reach * math.sqrt(2 - 2 * min_cosine) / 2

    def assign_cells(batch: pa.RecordBatch) -> Columns:
        unit_vectors = spherical_kmeans.unit_vectors(
            batch["vector"], centroids_bc.value.shape[1]
        )
        return *batch.columns, *spherical_kmeans.assign(
            unit_vectors, centroids_bc.value, margin
        )

    schema = (
        f"{distinct_df.schema.toDDL()}, home int, home_cosine double, cells array<int>"
    )
    members = (
        scratch.store(map_batches(distinct_df, partial(map, assign_cells), schema))
        .withColumn("n_dimensions", F.size("vector"))
        .withColumn("cell", F.explode("cells"))
    )
    in_core = (
        F.col("home_cosine") > math.sqrt((1 + min_cosine) / 2) + ROUNDING_TOLERANCE
    )
    role = F.when(F.col("cell") != F.col("home"), SECOND_CAMP).when(in_core, FIRST_CAMP)
    members = members.withColumn("camp", role.otherwise(NO_CAMP))
    blocks = assign_blocks(members, _CELL, F.lit(1 / layout.block_size), scratch)
    matches = map_tiles(
        blocks, _CELL, partial(_compare_blocks, min_cosine), _TILE_COLUMNS
    )
    return matches.union(
        _links_within_cores(members.filter(F.col("camp") == FIRST_CAMP), scratch)
    )


def _links_within_cores(members: DataFrame, scratch: Scratch) -> DataFrame:
    cores = members.groupBy(*_CELL).agg(
        F.sum("n_copies").alias("n"), F.min("id").alias("first")
    )
    joined = Lookup.measure(scratch.store(cores)).join_to(members, _CELL)
    return joined.select("fingerprint", "id", F.col("n") - F.col("n_copies"), "first")


def _compare_blocks(
    min_cosine: float, residents: pa.Table, others: pa.Table
) -> Columns:
    """Return the link count and local component root of each linked vector in a block pair."""
    if not len(residents) or not len(others):
        return [[]] * 4
    left, right = (
        spherical_kmeans.as_matrix(block["vector"]) for block in (residents, others)
    )
    norms = np.sqrt(np.outer(np.square(left).sum(axis=1), np.square(right).sum(axis=1)))
    is_linked = left @ right.T / norms >= min_cosine
    if others is residents:
        vertices = residents
        offset = 0
        is_linked = np.triu(is_linked, 1)
    else:
        vertices = pa.concat_tables([residents, others])
        offset = len(residents)
        is_linked &= ~_share_lower_cell(residents, others)

    src, dst = np.nonzero(is_linked)
    dst += offset
    n_copies = vertices["n_copies"].to_numpy()
    n_links = np.bincount(src, n_copies[dst], len(vertices))
    n_links = (n_links + np.bincount(dst, n_copies[src], len(vertices))).astype(
        np.int64
    )
    linked = np.flatnonzero(n_links)
    ids = vertices["id"].to_numpy()
    roots = find_component_roots(len(vertices), src, dst)[linked]
    fingerprints = vertices["fingerprint"].combine_chunks()
    return fingerprints.take(linked), ids[linked], n_links[linked], ids[roots]


def _share_lower_cell(residents: pa.Table, others: pa.Table) -> np.ndarray:
    """Return a mask of the pairs that are also compared in a lower-numbered cell.

    Vectors replicated to each other's cells are compared twice, but count only in the lower one.
    """
    primary_cells, primary_indices = np.unique(
        others["home"].to_numpy(), return_inverse=True
    )
    cells = residents["cells"].combine_chunks()
    cell_ids = pc.list_flatten(cells).to_numpy()
    row_idx = pc.list_parent_indices(cells).to_numpy()
    mask = np.isin(cell_ids, primary_cells) & (cell_ids < residents["cell"][0].as_py())
    is_replicated = np.zeros((len(residents), len(primary_cells)), bool)
    is_replicated[row_idx[mask], np.searchsorted(primary_cells, cell_ids[mask])] = True
    return is_replicated[:, primary_indices]
