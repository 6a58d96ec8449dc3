"""Spherical k-means with overlapping cells, so that nearby vectors always share a cell."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.support.workers import Columns, map_batches
from starsift.workspace import Scratch

# Centroids are broadcast, so cap their total number of values (32 MB).
MAX_CENTRE_VALUES = 2**22
# Approximate number of training vectors per centroid.
SAMPLE_PER_CELL = 64
N_ITERATIONS = 4
# Tolerance that keeps cosine bounds valid under floating-point rounding.
ROUNDING_TOLERANCE = 1e-7

_DOT_PRODUCTS_PER_BATCH = 2**21


def fit_centres(
    vectors: DataFrame, n_cells: int, max_cosine: float, scratch: Scratch
) -> np.ndarray:
    """Fit up to `n_cells` unit centroids to the distinct arrays in `vector` by Lloyd's algorithm.

    A dense cluster attracts many centroids whose cells would all contain the same vectors, so a
    centroid is dropped if its cosine similarity to an earlier one is at least `max_cosine`.
    """
    n_vectors, n_dimensions = vectors.agg(
        F.count("*"), F.mode(F.size("vector"), True)
    ).first()
    if not n_vectors:
        return np.ones((1, 1))
    n_cells = max(min(n_cells, MAX_CENTRE_VALUES // n_dimensions), 1)
    sample_key = F.xxhash64("vector") / 2.0**64 + 0.5
    is_sampled = sample_key <= n_cells * SAMPLE_PER_CELL / n_vectors
    sample = scratch.store(vectors.select("vector").filter(is_sampled))
    initial_vectors = (
        sample.orderBy(sample_key).limit(n_cells).toArrow()["vector"].combine_chunks()
    )
    centroids = _normalise_rows(unit_vectors(initial_vectors, n_dimensions))
    for _ in range(N_ITERATIONS):
        sums = _sums_by_cell(sample, centroids)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), _normalise_rows(sums), centroids
        )
    is_near_duplicate = [
        (np.tril(centroids[rows] @ centroids.T, rows.start - 1) >= max_cosine).any(
            axis=1
        )
        for rows in _row_ranges(len(centroids), len(centroids))
    ]
    return centroids[~np.concatenate(is_near_duplicate)]


def assign(
    vectors: np.ndarray, centroids: np.ndarray, margin: float
) -> tuple[list, list, list]:
    """Assign unit vectors to cells.

    Return each vector's nearest cell, its cosine similarity to that cell's centroid, and all cells
    within `margin` of the vector, including the nearest.
    """
    nearest_cells = []
    nearest_cosines = []
    candidate_cells = []
    squared_norms = np.square(centroids).sum(axis=1)
    for rows in _row_ranges(len(vectors), len(centroids)):
        cosines = vectors[rows] @ centroids.T
        nearest = cosines.argmax(axis=1)
        distances = np.sqrt(
            np.abs(
                squared_norms[nearest, None]
                + squared_norms
                - 2 * centroids[nearest] @ centroids.T
            )
        )
        is_near = (
            cosines.max(axis=1, keepdims=True) - cosines
            <= margin * distances + ROUNDING_TOLERANCE
        )
        nearest_cells += nearest.tolist()
        nearest_cosines += cosines.max(axis=1).tolist()
        candidate_cells += [np.flatnonzero(row).tolist() for row in is_near]
    return nearest_cells, nearest_cosines, candidate_cells


def unit_vectors(vectors: pa.ListArray, n_dimensions: int) -> np.ndarray:
    """L2-normalise vectors, then truncate or zero-pad them. Resizing never increases distances."""
    lengths = pc.list_value_length(vectors).to_numpy()
    resized = np.zeros((len(vectors), n_dimensions))
    for length in set(lengths.tolist()):
        normalised = _normalise_rows(as_matrix(vectors.filter(lengths == length)))
        resized[lengths == length, :length] = normalised[:, :n_dimensions]
    return resized


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaling each by a power of two so squares stay finite."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _sums_by_cell(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    broadcast_centroids = sample.sparkSession.sparkContext.broadcast(centroids)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros_like(broadcast_centroids.value)
        for batch in batches:
            vectors = unit_vectors(batch["vector"], sums.shape[1])
            for rows in _row_ranges(len(vectors), len(sums)):
                np.add.at(
                    sums,
                    (vectors[rows] @ broadcast_centroids.value.T).argmax(axis=1),
                    vectors[rows],
                )
        flat_indices = np.flatnonzero(sums)
        yield flat_indices, sums.flat[flat_indices]

    partial_sums = map_batches(sample, sum_partition, "slot long, value double")
    flat_indices, values = partial_sums.groupBy("slot").sum("value").toArrow().columns
    broadcast_centroids.unpersist()
    return np.bincount(
        flat_indices.to_numpy(), values.to_numpy(), centroids.size
    ).reshape(centroids.shape)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _row_ranges(n_rows: int, n_columns: int) -> Iterator[slice]:
    batch_size = math.ceil(_DOT_PRODUCTS_PER_BATCH / n_columns)
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))
