import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from starsift.models import blocks, classifiers, forest
from starsift.models.forest import SparseForest
from starsift.models.selection import prepare_dataset
from starsift.operators.terms import TermRules
from tests.support import assert_same_rows, make_corpus, make_separable_reviews

N_TERMS = 9


@pytest.fixture(scope="module")
def data(spark):
    return prepare_dataset(
        make_corpus(spark, make_separable_reviews(range(300))), TermRules(["the", "a"])
    )


@pytest.fixture(scope="module")
def noisy_rows(spark):
    rng, rows = random.Random(3), []
    for key_hash in range(3_000):
        counts = Counter(rng.choices(range(N_TERMS), k=rng.randrange(14)))
        margin = (
            counts[0] + 0.7 * counts[1] - counts[2] - 0.5 * counts[3] + rng.gauss(0, 1)
        )
        values = {term: n * (1 + term / 7) for term, n in counts.items()}
        rows.append((int(margin > 0), Vectors.sparse(N_TERMS, values), key_hash))
    return spark.createDataFrame(rows, ["label", "features", "key_hash"])


def predict_scores(classifier, data):
    return classifier.predict(data.rows).select("review_id", "score")


def read_saved_nodes(spark, model, output_dir):
    model.save(str(output_dir / "model"))
    nodes = spark.read.parquet(str(output_dir / "model" / "data")).collect()
    return {(tree_id, node.id): node for tree_id, node in nodes}


def get_bootstrap_draws(rows, n_trees):
    salts = np.random.default_rng(42).integers(2**64, size=n_trees, dtype=np.uint64)
    return blocks.bootstrap_draws(np.array([row.key_hash for row in rows]), salts)


def test_large_corpus_is_not_downsampled(data, monkeypatch):
    large_data = replace(
        data, counts=Counter({split: n * 10**6 for split, n in data.counts.items()})
    )
    monkeypatch.setattr(classifiers, "_fit", lambda name, estimator, df: df.count())
    assert classifiers.fit_forest(large_data) == data.n_train


def test_forest_is_independent_of_partitioning_and_batch_size(data, monkeypatch):
    baseline_model = classifiers.fit_forest(data)
    monkeypatch.setattr(classifiers, "FOREST_BYTES_PER_TASK", 20_000)
    monkeypatch.setattr(forest, "NODES_PER_PASS", 30)
    monkeypatch.setattr(blocks, "_ENTRIES_PER_MERGE", 100)
    repartitioned_model = classifiers.fit_forest(
        replace(data, rows=data.rows.repartition(3))
    )
    assert_same_rows(
        predict_scores(repartitioned_model, data), predict_scores(baseline_model, data)
    )


def test_single_tree_matches_mllib_on_same_sample(spark, noisy_rows):
    rows = noisy_rows.collect()
    sample = [
        row for row, n in zip(rows, get_bootstrap_draws(rows, 1)[0]) for _ in range(n)
    ]
    mllib_estimator = RandomForestClassifier(numTrees=1, maxDepth=4, bootstrap=False)
    # The MLlib model references its session, which is not serializable once it has observed a query.
    expected = mllib_estimator.fit(spark.newSession().createDataFrame(sample))
    actual = SparseForest(N_TERMS, 1, 4, seed=42, rows_per_block=400).fit(noisy_rows)
    assert actual.totalNumNodes == expected.totalNumNodes > 10
    assert (
        actual.transform(noisy_rows).collect()
        == expected.transform(noisy_rows).collect()
    )
    importances = expected.featureImportances.toArray()
    assert actual.featureImportances.toArray() == pytest.approx(importances)


def test_node_impurity_stats_match_bootstrap_counts(spark, noisy_rows, tmp_path):
    model = SparseForest(N_TERMS, 6, 5, seed=42, rows_per_block=400).fit(noisy_rows)
    nodes = read_saved_nodes(spark, model, tmp_path)
    rows = noisy_rows.collect()
    expected_counts = {node_key: [0, 0] for node_key in nodes}
    for (tree_id, row_index), n in np.ndenumerate(get_bootstrap_draws(rows, 6)):
        label = rows[row_index].label
        values = rows[row_index].features.toArray()
        node_id = 0
        while node_id >= 0:
            expected_counts[tree_id, node_id][label] += int(n)
            node = nodes[tree_id, node_id]
            term, threshold, _ = node.split
            node_id = node.leftChild if [values[term]] <= threshold else node.rightChild
    assert expected_counts == {
        node_key: node.impurityStats for node_key, node in nodes.items()
    }


def test_bootstrap_samples_are_poisson_and_independent():
    salts = np.random.default_rng(0).integers(2**64, size=5, dtype=np.uint64)
    draws = blocks.bootstrap_draws(np.arange(200_000), salts)
    assert draws.mean(1) == pytest.approx(1, abs=0.01)
    assert (draws == 0).mean(1) == pytest.approx(np.exp(-1), abs=0.01)
    assert np.cov(draws) == pytest.approx(np.eye(5), abs=0.02)


def test_sparse_rows_are_packed_into_one_compact_block(spark, monkeypatch):
    def raise_with_blocks(_, packed_df):
        raise InterruptedError(packed_df.toArrow())

    vectors = [Vectors.sparse(1_000, range(50), [1.0 + n % 3] * 50) for n in range(800)]
    rows = [(n % 2, vector, n) for n, vector in enumerate(vectors)]
    rows = spark.createDataFrame(rows, ["label", "features", "key_hash"]).coalesce(1)
    monkeypatch.setattr(SparseForest, "_roots", raise_with_blocks)
    with pytest.raises(InterruptedError) as exc_info:
        SparseForest(1_000, 2, 1, seed=42, rows_per_block=100).fit(rows)
    (packed,) = exc_info.value.args
    assert len(packed) == 1
    assert packed.nbytes < 3 * 50 * 800


def test_tally_counts_every_row_of_large_batch():
    keys = np.arange(70_000)
    salts = np.array([7], np.uint64)
    labels, values = keys % 7 // 6, 1.0 + keys % 3
    columns = [labels, keys, [[0]] * len(keys), values[:, None].tolist()]
    batch = pa.record_batch(columns, names=["label", "key_hash", "indices", "values"])
    root = blocks.Nodes(np.array([0]), np.array([1]), np.array([[0, 1]]))
    histogram = pa.Table.from_batches(
        blocks.tally(blocks.pack([batch], 2**40, 2, salts), [], root)
    )
    actual = histogram.sort_by("value").to_pydict()
    (draws,) = blocks.bootstrap_draws(keys, salts)
    assert actual["n"] == np.bincount(keys % 3, draws).tolist()
    assert actual["n_positive"] == np.bincount(keys % 3, draws * labels).tolist()
