"""Schema, key and quality checks for model-dependent queries. All tests share one training run."""

from functools import cache

import numpy as np
import pytest
from pyspark.sql.types import StructType

from starsift.jobs import train
from starsift.models import classifiers
from starsift.plans import inputs, training
from starsift.plans.catalog import QUERIES
from starsift.sources.tables import read_table
from tests.support import pairwise_auc

METRIC_FIELDS = "accuracy double, weighted_f1 double, weighted_precision double, weighted_recall double"
RESPONSE_FIELDS = "sentiment string, confidence double"
SCORE_FIELDS = "probability_positive double, prediction int"
DOCUMENT_FIELDS = "review_id long, sentiment_label int"

# Query name -> (number of leading columns that form the unique key, DDL schema).
EXPECTED_OUTPUTS = {
    "train_and_compare": (
        1,
        "model_name string, n_documents long, tn long, fp long, fn long, tp long, "
        f"{METRIC_FIELDS}, auc double, is_best boolean",
    ),
    "trained_product_insights": (
        1,
        "asin string, n_documents long, review_count long, n_errors long, "
        "avg_predicted_sentiment double, avg_rating double",
    ),
    "logistic_scores": (
        1,
        f"{DOCUMENT_FIELDS}, split_name string, margin double, {SCORE_FIELDS}",
    ),
    "forest_scores": (1, f"{DOCUMENT_FIELDS}, split_name string, {SCORE_FIELDS}"),
    "logistic_term_weights": (
        1,
        "term string, doc_freq long, weight double, intercept double",
    ),
    "forest_term_importance": (
        1,
        "term string, doc_freq long, importance double, place int",
    ),
    "logistic_loss_curve": (
        1,
        "iteration int, n_documents long, positive_share double, loss double",
    ),
    "request_decisive_terms": (
        2,
        "request_id long, place int, term string, contribution double",
    ),
    "cross_validated_logistic": (
        2,
        "penalty double, fold int, n_documents long, n_validation long, auc double, "
        "mean_auc double, is_best boolean",
    ),
    "feature_leakage_check": (
        1,
        "fit_on string, n_documents long, n_test long, n_fitted long, n_terms int, "
        "accuracy double, auc double",
    ),
    "rating_text_conflicts": (
        1,
        "review_id long, asin string, overall int, text_sentiment string, confidence double",
    ),
    "score_new_texts": (0, f"request_id long, {RESPONSE_FIELDS}"),
    "score_unlabelled_reviews": (
        1,
        f"review_id long, asin string, overall int, {RESPONSE_FIELDS}",
    ),
    "score_raw_vs_cleaned": (
        1,
        "request_id long, cleaned_text string, raw_probability double, clean_probability double, "
        "flipped boolean",
    ),
    "evaluate_on_new_reviews": (1, f"{DOCUMENT_FIELDS}, {SCORE_FIELDS}"),
    "refresh_product_sentiment": (
        1,
        "asin string, review_count long, n_from_feed long, avg_probability double, "
        "avg_predicted_sentiment double, avg_rating double",
    ),
    "stream_score_texts": (
        0,
        f"request_id long, received_at timestamp, {RESPONSE_FIELDS}",
    ),
    "stream_hourly_sentiment": (
        1,
        "hour_start timestamp, n_requests long, n_late long, n_positive long, n_negative long, "
        "avg_confidence double",
    ),
}


@pytest.fixture(scope="module")
def result_of(spark, sample_dir, comparison, registry):
    """Run a query on the sample data, validate its schema and return a pandas DataFrame."""

    @cache
    def run_query(name):
        df = QUERIES[name](spark, sample_dir)
        assert (
            df.schema.simpleString()
            == StructType.fromDDL(EXPECTED_OUTPUTS[name][1]).simpleString()
        )
        return df.toPandas()

    logistic = classifiers.fit_logistic(comparison.data)
    forest = classifiers.fit_forest(comparison.data)
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(train, "train_and_publish", lambda *_: comparison)
        monkeypatch.setattr(inputs, "trained_registry", lambda *_: registry)
        monkeypatch.setattr(training, "prepare_dataset", lambda *_: comparison.data)
        monkeypatch.setattr(classifiers, "fit_logistic", lambda _: logistic)
        monkeypatch.setattr(classifiers, "fit_forest", lambda _: forest)
        yield run_query


def auc(df, score_col="probability_positive"):
    return pairwise_auc(zip(df.sentiment_label, df[score_col]))


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_output_schema_and_key_uniqueness(result_of, name):
    df = result_of(name)
    n_key_columns = EXPECTED_OUTPUTS[name][0]
    assert len(df)
    assert not df.iloc[:, :n_key_columns].duplicated().any()
    if "confidence" in df:
        assert df.confidence.between(0.5, 1).all()
    if "prediction" in df:
        assert df.probability_positive.between(0, 1).all()
        assert (df.prediction == (df.probability_positive > 0.5)).all()


def test_comparison_metrics_match_scores_of_both_models(result_of):
    metrics = result_of("train_and_compare").set_index("model_name")
    logistic, forest = (
        result_of(name).query("split_name == 'test'")
        for name in ("logistic_scores", "forest_scores")
    )
    assert metrics.auc["logistic_regression"] == auc(logistic, "margin") >= 0.8
    assert metrics.auc["random_forest"] == pytest.approx(auc(forest), abs=1e-3)
    assert auc(forest) >= 0.7
    assert list(metrics.index[metrics.is_best]) == [metrics.auc.idxmax()]


def test_product_insights_have_low_error_rate(result_of):
    products = result_of("trained_product_insights")
    assert products.review_count.sum() == pytest.approx(
        products.n_documents.sum() / 5, rel=0.15
    )
    assert products.n_errors.sum() <= products.review_count.sum() / 4


def test_exported_weights_reach_high_auc_on_all_documents(spark, sample_dir, result_of):
    terms = QUERIES["tfidf_features"](spark, sample_dir).toPandas()
    terms = terms.merge(result_of("logistic_term_weights"), on="term")
    documents = result_of("logistic_scores").set_index("review_id")
    log_odds = (terms.weight * terms.tfidf).groupby(terms.review_id).sum()
    assert auc(documents.assign(log_odds=log_odds).fillna(0), "log_odds") >= 0.9


def test_most_top_forest_terms_are_class_markers(spark, sample_dir, result_of):
    terms = result_of("forest_term_importance")
    labels = result_of("forest_scores").sentiment_label
    assert terms.importance.sum() == pytest.approx(1)
    assert (terms.importance > 0).sum() <= 1_550
    markers = QUERIES["class_marker_terms"](spark, sample_dir).toPandas()
    top_terms = terms[terms.place <= 20].merge(markers)
    ratio = (top_terms.n_positive / labels.sum()) / (
        top_terms.n_negative / (1 - labels).sum()
    )
    assert (~ratio.between(0.5, 2)).sum() > 10


def test_training_loss_decreases_by_more_than_half(result_of):
    curve = result_of("logistic_loss_curve").sort_values("iteration")
    assert list(curve.iteration) == list(range(len(curve)))[:101]
    assert curve.loss.is_monotonic_decreasing
    assert 0 <= curve.loss.min() < curve.loss.max() / 2


def test_cross_validation_selects_penalty_with_highest_auc(result_of):
    trials = result_of("cross_validated_logistic")
    best = trials[trials.is_best]
    assert (len(trials), len(best), best.n_validation.sum()) == (
        12,
        3,
        trials.n_documents[0],
    )
    assert best.mean_auc.min() == trials.mean_auc.max() >= 0.9


def test_auc_is_high_with_and_without_feature_leakage(result_of):
    assert (result_of("feature_leakage_check").auc >= 0.8).tolist() == [True, True]


def test_conflicts_have_sentiment_opposite_to_rating(result_of):
    conflicts = result_of("rating_text_conflicts")
    assert ((conflicts.overall > 3) == (conflicts.text_sentiment == "Negative")).all()
    assert conflicts.confidence.min() >= 0.9


def test_decisive_terms_are_ranked_by_absolute_contribution(result_of):
    terms = result_of("request_decisive_terms").sort_values("place")
    assert terms.place.max() == 3
    assert (
        terms.contribution.abs().groupby(terms.request_id).is_monotonic_decreasing.all()
    )


def test_batch_and_streaming_predictions_match(spark, sample_dir, result_of):
    batch = result_of("score_new_texts")
    hourly = result_of("stream_hourly_sentiment")
    streamed = result_of("stream_score_texts")[batch.columns]
    deduplicated = batch.drop_duplicates()
    assert len(batch) == read_table(spark, sample_dir, "score_requests").count()
    assert sorted(batch.values.tolist()) == sorted(streamed.values.tolist())
    assert hourly.n_requests.sum() == len(deduplicated) == batch.request_id.nunique()
    assert hourly.n_positive.sum() == (deduplicated.sentiment == "Positive").sum()
    assert hourly.avg_confidence @ hourly.n_requests == pytest.approx(
        deduplicated.confidence.sum()
    )


def test_only_unlabelled_reviews_are_scored(result_of):
    assert set(result_of("score_unlabelled_reviews").overall.fillna(-3)) == {3, -3}


def test_flipped_flags_predictions_changed_by_cleaning(result_of):
    df = result_of("score_raw_vs_cleaned")
    assert df.flipped.any()
    assert df.flipped.equals((df.raw_probability > 0.5) != (df.clean_probability > 0.5))
    assert df.groupby("cleaned_text").clean_probability.nunique().max() == 1


def test_best_model_generalizes_to_new_reviews(result_of):
    assert auc(result_of("evaluate_on_new_reviews")) >= 0.75


def test_predicted_product_sentiment_correlates_with_ratings(result_of):
    products = result_of("refresh_product_sentiment").dropna()
    assert np.corrcoef(products.avg_probability, products.avg_rating)[0, 1] >= 0.4
