import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starsift.llm import embedding_dedup
from starsift.llm.embedding_dedup import CellPartitionConfig, cluster_embeddings
from tests.llm.support import (
    assert_rows,
    reference_connected_components,
    count_tile_rows,
    make_df,
)

EDGE_CASE_VECTORS = [
    *enumerate([None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]] * 2, 9_000),
    (9_100, [3e38, 3e38]),
    (9_101, [1e-40, 1e-40]),
    (9_102, [1, 1, 0, 0, 0]),
    (9_103, [-1, -1]),
]
EDGE_CASE_EMBEDDINGS = [(*row, 0) for row in EDGE_CASE_VECTORS] + [
    (n, [1, 1], None) for n in (9_200, 9_201)
]


def clustered_rows(n_dimensions, noise):
    """Generate clusters near the cosine similarity threshold. One holds a third of the rows."""
    rng = np.random.default_rng(n_dimensions)
    centroids = rng.normal(size=(60, n_dimensions))
    cluster_ids = np.where(np.arange(450) % 3, rng.integers(60, size=450), 0)
    vectors = centroids[cluster_ids] + noise * rng.normal(size=(450, n_dimensions))
    vectors[400:] = vectors[rng.integers(5, size=50)]
    return [(n, vector.tolist(), int(n % 7 == 0)) for n, vector in enumerate(vectors)]


def reference_embedding_dedup(embeddings_df):
    rows = embeddings_df.select("vec_id", "embedding", "label").collect()
    unit_vectors = {
        n: np.array(row.embedding) / np.linalg.norm(row.embedding)
        for n, row in enumerate(rows)
        if None not in tuple(row)
        and any(row[1])
        and np.isfinite(np.array(row[1], float)).all()
    }
    edges = [
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if (rows[a][2], len(unit_vectors[a])) == (rows[b][2], len(unit_vectors[b]))
        if unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    degrees = Counter(n for edge in edges for n in edge)
    find_root = reference_connected_components(
        (rows[a][0], rows[b][0]) for a, b in edges
    )
    return [
        (i, degrees[n], find_root(i), i == find_root(i))
        for n, (i, *_) in enumerate(rows)
    ]


@pytest.mark.parametrize("n_dimensions, noise", [(3, 0.3), (64, 0.145)])
def test_counts_each_edge_once_with_small_cells_and_blocks(spark, n_dimensions, noise):
    embeddings_df = make_df(spark, "embeddings", clustered_rows(n_dimensions, noise))
    expected = reference_embedding_dedup(embeddings_df)
    assert 0 < sum(not degree for _, degree, *_ in expected) < 300
    config = CellPartitionConfig(cell_size=10, block_size=25)
    assert_rows(cluster_embeddings(embeddings_df, layout=config), expected)


def test_counts_dense_near_duplicates_without_pairwise_comparison(spark, monkeypatch):
    tile_row_counts = count_tile_rows(monkeypatch, embedding_dedup)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=64) + 0.05 * rng.normal(size=(3_000, 64))
    embeddings_df = make_df(
        spark, "embeddings", [(n, v.tolist(), 0) for n, v in enumerate(vectors)]
    )
    assert_rows(
        cluster_embeddings(embeddings_df), [(n, 2_999, 0, n == 0) for n in range(3_000)]
    )
    assert tile_row_counts == [0]


def test_handles_edge_case_vectors_and_invalid_keys(spark, either_size):
    invalid_key_rows = [
        (None, [1, 1], 0),
        (7, [2, 2], 0),
        (7, [2, 2], 0),
        (7, [0, 5], 0),
        (8, [0, 1], 0),
    ]
    embeddings_df = make_df(
        spark, "embeddings", EDGE_CASE_EMBEDDINGS + invalid_key_rows
    )
    assert_rows(
        cluster_embeddings(embeddings_df), reference_embedding_dedup(embeddings_df)
    )


def test_cosine_threshold_is_inclusive_when_clustering_across_labels(spark):
    embeddings_df = make_df(
        spark, "embeddings", [(1, [1, 0], 1), (2, [4, 3], None), (3, [3, -4], 3)]
    )
    clusters_df = cluster_embeddings(embeddings_df, min_cosine=0.8, within=None)
    assert_rows(clusters_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])
