import threading
import time

import pytest
from pyspark.sql import functions as F

from starsift.jobs import experiments
from starsift.models import dataset, features
from starsift.models.dataset import Dataset, select_training_columns
from starsift.operators import terms
from starsift.operators.splitting import TEST, TRAIN, assign_folds
from starsift.operators.terms import TermRules
from starsift.workspace import materialize_to_parquet
from tests.support import make_corpus, make_separable_reviews

RULES = TermRules(["the", "a"], vocabulary_size=25)


@pytest.fixture(scope="module")
def corpus(spark):
    reviews = make_separable_reviews(range(150))
    for n, row in enumerate(reviews):
        rare_terms = [f"x{chr(97 + n * step % 23)}" for step in range(n % 4)]
        row["review_text"] += "  " + " ".join(rare_terms)
    return materialize_to_parquet(
        select_training_columns(make_corpus(spark, reviews + reviews[:5])), "corpus"
    )


def test_batched_folds_match_individually_built_folds(corpus, monkeypatch):
    monkeypatch.setattr(dataset, "ROWS_PER_PARTITION", 100)
    folds_df, folds = assign_folds(corpus), [1, 2, 4]
    fold_datasets = Dataset.holding_out(folds_df, RULES, folds)
    assert (
        len(
            {
                frozenset(data.features.vocabulary["term"].to_pylist())
                for data in fold_datasets
            }
        )
        > 1
    )
    for fold, actual in zip(folds, fold_datasets):
        split_name = F.when(F.col("fold") == fold, TEST).otherwise(TRAIN)
        expected = Dataset.build(
            folds_df.withColumn("split_name", split_name), RULES, TRAIN
        )
        assert actual.counts == expected.counts
        assert (
            actual.features.vocabulary.to_pylist()
            == expected.features.vocabulary.to_pylist()
        )
        assert actual.train_rows().collect() == expected.train_rows().collect()
        holdout_df = expected.test_rows()
        assert (
            actual.test_rows().select(holdout_df.columns).collect()
            == holdout_df.collect()
        )


def test_cross_validation_tokenizes_only_twice(corpus, tmp_path, monkeypatch):
    calls, split_words = [], terms.split_words
    for module in (terms, features):
        monkeypatch.setattr(
            module, "split_words", lambda: calls.append(1) or split_words()
        )
    experiments.tune_penalty(corpus, RULES, tmp_path, penalties=[1])
    assert len(calls) == 2


@pytest.mark.parametrize("rows_per_partition, n_together", [(1_000, 4), (5, 1)])
def test_fits_run_sequentially_when_cluster_is_saturated(
    corpus, monkeypatch, rows_per_partition, n_together
):
    fold_datasets = Dataset.holding_out(assign_folds(corpus), RULES, [1])
    thread_ids = set()

    def fake_fit(*_):
        thread_ids.add(threading.get_ident())
        time.sleep(0.5)

    monkeypatch.setattr(dataset, "ROWS_PER_PARTITION", rows_per_partition)
    monkeypatch.setattr(experiments, "fit_logistic", fake_fit)
    trials = experiments._train_folds(
        fold_datasets, experiments.PENALTIES, experiments.DEFAULT_TRAINING
    )
    assert (len(trials), len(thread_ids)) == (4, n_together)
