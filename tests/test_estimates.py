"""Validate approximate and randomized queries against exact results."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starsift.operators import evaluation, exploration, ranking, splitting, terms
from starsift.plans import corpus, quality, sql, text_features, trends
from tests.support import make_df, make_model_score, run_sql

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "empty_dir"]
)


@pytest.fixture
def data_dir(request, folder):
    return request.getfixturevalue(folder)


def fetch_exact_rows(data_dir, statement):
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def assert_frequent_terms(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {term for term, n in exact_counts.items() if n > total * 0.001} <= {
        row.term for row in actual
    }
    for row in actual:
        assert row.n_tokens == total
        assert exact_counts[row.term] >= total * 0.0005
        assert abs(row.approx_count - exact_counts[row.term]) <= total * 0.00025


@parametrize_data_dirs
def test_frequent_terms(spark, data_dir):
    exact_counts = fetch_exact_rows(
        data_dir, f"{sql.WITH_VOCABULARY} SELECT term, term_count FROM all_terms"
    )
    actual = text_features.approx_frequent_terms(spark, data_dir).collect()
    assert_frequent_terms(actual, dict(exact_counts))


def test_frequent_terms_when_cardinality_exceeds_sketch_size(spark):
    id_col = F.col("id")
    word = F.when(id_col % 2 == 0, id_col).otherwise(-F.floor(F.sqrt(id_col)))
    texts = spark.range(400_000).select(word.cast("string").alias("cleaned_text"))
    actual = terms.frequent_terms(texts, terms.TermRules([])).collect()
    assert actual
    assert_frequent_terms(actual, dict(texts.groupBy("cleaned_text").count().collect()))


@parametrize_data_dirs
def test_monthly_reach(spark, data_dir):
    expected = fetch_exact_rows(
        data_dir,
        f"""{sql.WITH_LABELLED}
        SELECT review_month, count(*), count(DISTINCT reviewer_id), count(DISTINCT asin)
        FROM labelled WHERE review_month IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    actual = sorted(trends.approx_monthly_reach(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2:] for row in actual] == [
        pytest.approx(row[2:], rel=0.05) for row in expected
    ]


def test_monthly_reach_with_high_reviewer_cardinality(spark):
    labelled = spark.range(300_000).select(
        F.lit("2020-01-05").cast("date").alias("review_date"),
        F.col("id").cast("string").alias("reviewer_id"),
        F.lit(None).cast("string").alias("asin"),
    )
    (monthly_row,) = exploration.monthly_reach(labelled).collect()
    assert monthly_row.approx_reviewers == pytest.approx(300_000, rel=0.03)
    assert monthly_row.approx_products == 0


@parametrize_data_dirs
def test_length_quantiles(spark, data_dir):
    lengths = defaultdict(list)
    statement = (
        f"{sql.WITH_LABELLED} SELECT sentiment_text, length(full_review) FROM labelled"
    )
    for sentiment, length in fetch_exact_rows(data_dir, statement):
        lengths[sentiment].append(length)
    actual = trends.approx_length_quantiles(spark, data_dir).collect()
    assert len(actual) == len(lengths) * len(exploration.LENGTH_PERCENTILES)
    for sentiment, percentile, n, n_chars in actual:
        assert n == len(lengths[sentiment])
        assert n_chars in lengths[sentiment]
        assert (
            sum(length < n_chars for length in lengths[sentiment])
            <= (percentile / 100 + 0.001) * n + 1
        )
        assert (
            sum(length <= n_chars for length in lengths[sentiment])
            >= (percentile / 100 - 0.001) * n - 1
        )


@parametrize_data_dirs
def test_binned_auc(spark, data_dir):
    statement = f"""{sql.WITH_PREDICTIONS}
        SELECT model_name, n_positive + n_negative, auc
        FROM ({sql.auc("predictions")}) ORDER BY 1"""
    actual = sorted(quality.binned_roc_auc(spark, data_dir).collect())
    assert actual == [
        pytest.approx(row, abs=0.0025) for row in fetch_exact_rows(data_dir, statement)
    ]


def test_binned_auc_with_minority_class_just_above_many_tied_scores(spark):
    rng = random.Random(2)
    rows = [
        make_model_score(n, "m", 5, 0.9 if n % 4 else rng.random())
        for n in range(60_000)
    ]
    rows += [make_model_score(-n, "m", 1, 0.9 + n * 1e-9) for n in range(1, 8)]
    predictions = evaluation.predictions_from_scores(
        make_df(spark, "model_scores", rows)
    )
    estimate = ranking.approximate_auc(predictions).first().approx_auc
    assert estimate == pytest.approx(
        evaluation.evaluate_predictions(predictions).first().auc, abs=0.0025
    )


@parametrize_data_dirs
def test_split_covers_corpus_and_holds_out_20_percent_of_each_subset(spark, data_dir):
    split = sorted(corpus.train_test_split(spark, data_dir).collect())
    statement = f"{sql.WITH_DOCUMENTS} SELECT review_id, sentiment_label FROM documents ORDER BY 1"
    assert [row[:2] for row in split] == fetch_exact_rows(data_dir, statement)
    midpoint = len(split) // 2
    classes = (
        [row for row in split if row.sentiment_label == label] for label in (0, 1)
    )
    for subset in (split, split[:midpoint], split[midpoint:], *classes):
        n_test = sum(row.split_name == "test" for row in subset)
        assert abs(n_test - len(subset) / 5) <= 1 + 1.6 * math.sqrt(len(subset))


def test_split_assignment_is_stable_as_table_grows_and_varies_with_seed(spark):
    def get_assignments(n_rows, n_partitions, seed):
        df = spark.range(n_rows).toDF("review_id").repartition(n_partitions)
        return set(splitting.split_train_test(df, seed=seed).collect())

    assert get_assignments(500, 1, seed=42) < get_assignments(900, 7, seed=42)
    assert get_assignments(500, 1, seed=42) != get_assignments(500, 1, seed=43)
