import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark import SparkContext
from pyspark.sql import Observation
from pyspark.sql import functions as F

from starsift.jobs import experiments, train
from starsift.models import classifiers, term_reports
from starsift.models.selection import prepare_dataset
from starsift.models.sentiment import ModelRegistry
from starsift.operators.splitting import is_train, split_train_test
from starsift.operators.terms import TermRules
from starsift.plans import training
from starsift.sources.stored import read_stored_table
from starsift.sources.tables import read_table
from tests.support import (
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    assert_same_rows,
    configured,
    make_corpus,
    pairwise_auc,
    make_separable_reviews,
    make_review,
)

TERM_RULES = TermRules(["the", "a"])


@pytest.fixture(scope="module")
def corpus(spark):
    return make_corpus(spark, make_separable_reviews(range(300)))


@pytest.fixture(scope="module")
def data(corpus):
    return prepare_dataset(corpus, TERM_RULES)


@pytest.fixture(scope="module")
def logistic(data):
    return classifiers.fit_logistic(data)


@pytest.fixture(scope="module")
def forest(data):
    return classifiers.fit_forest(data)


def predict_scores(classifier, data):
    return classifier.predict(data.rows).select("review_id", "score")


def test_both_models_meet_auc_thresholds_and_best_is_selected(
    spark, comparison, training_output
):
    model_metrics = (
        read_stored_table(spark, training_output, "model_metrics")
        .orderBy("model_name")
        .collect()
    )
    logistic, forest = model_metrics
    assert logistic.auc >= 0.8
    assert forest.auc >= 0.7
    assert logistic.is_best == (logistic.auc >= forest.auc) != forest.is_best
    assert (
        comparison.winner.name
        == max(model_metrics, key=lambda metrics: metrics.auc).model_name
    )
    for metrics in model_metrics:
        rows = comparison.predictions.where(
            F.col("model_name") == metrics.model_name
        ).collect()
        confusion_counts = Counter(
            (row.sentiment_label, row.prediction) for row in rows
        )
        assert {row.split_name for row in rows} == {"test"}
        assert [metrics.tn, metrics.fp, metrics.fn, metrics.tp] == [
            confusion_counts[divmod(i, 2)] for i in range(4)
        ]
        assert metrics.auc == pairwise_auc(
            (row.sentiment_label, row.margin) for row in rows
        )


def test_best_model_reports_are_consistent(spark, comparison, sample_dir, tmp_path):
    reviews_df = read_table(spark, sample_dir, "reviews")
    report_names = train.write_best_model_reports(comparison, reviews_df, tmp_path)
    reports = {
        name: read_stored_table(spark, tmp_path, name).toPandas()
        for name in report_names
    }
    metrics = comparison.winner_grade().first()
    products = reports["product_insights"]
    by_rating = reports["predictions_by_rating"]
    with_product_df = comparison.winner_predictions().dropna(subset="asin")
    assert (
        products.n_documents.sum() == comparison.data.rows.dropna(subset="asin").count()
    )
    assert products.review_count.sum() == with_product_df.count()
    assert (
        products.n_errors.sum()
        == with_product_df.where("prediction <> sentiment_label").count()
    )
    assert products.avg_rating.isna().equals(products.review_count == 0)
    assert reports["confusion_matrix"].n.sum() == metrics.n_test
    assert by_rating.predicted_negative.sum() == metrics.tn + metrics.fn
    assert reports["error_examples"].n_errors.tolist() == [metrics.fp + metrics.fn] * 3
    assert reports["rating_correlation"].correlation.item() > 0.3


def test_exported_weights_reproduce_log_odds_and_top_contributions(
    corpus, data, logistic
):
    weight_rows = classifiers.logistic_weights(logistic, data.features).collect()
    weights = {row.term: row.weight for row in weight_rows}
    assert (
        min(weights[term] for term in POSITIVE_WORDS)
        > 0
        > max(weights[term] for term in NEGATIVE_WORDS)
    )

    vectors_df = data.features.transform(corpus)
    contributions = defaultdict(dict)
    for row in term_reports.term_weights(vectors_df, data.features).collect():
        contributions[row.review_id][row.term] = weights[row.term] * row.tfidf
    for row in logistic.predict(data.rows).collect():
        log_odds = weight_rows[0].intercept + sum(contributions[row.review_id].values())
        assert row.margin == pytest.approx(log_odds)
        assert row.score == pytest.approx(1 / (1 + math.exp(-row.margin)))
        assert row.prediction == row.sentiment_label

    top_terms = classifiers.top_contributing_terms(
        logistic, data.features, vectors_df, "review_id"
    ).collect()
    assert len(top_terms) == sum(min(len(terms), 3) for terms in contributions.values())
    for review_id, rank, term, contribution in top_terms:
        assert contribution == contributions[review_id][term]
        assert (
            abs(contribution)
            == sorted(map(abs, contributions[review_id].values()))[-rank]
        )


def test_forest_importance_ranks_sentiment_words_highest(data, forest):
    ranked = (
        classifiers.forest_importance(forest, data.features).orderBy("place").collect()
    )
    assert {row.term for row in ranked[:8]} == {*POSITIVE_WORDS, *NEGATIVE_WORDS}
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_loss_starts_at_label_entropy_and_strictly_decreases(data, logistic):
    curve = classifiers.loss_curve(logistic, data).orderBy("iteration").collect()
    losses = [row.loss for row in curve]
    p = curve[0].positive_share
    assert [row.iteration for row in curve] == list(range(len(curve)))
    assert losses[0] == pytest.approx(-p * math.log(p) - (1 - p) * math.log(1 - p))
    assert losses == sorted(set(losses), reverse=True)
    assert 0 <= losses[-1] < losses[0] / 2


def test_models_are_independent_of_test_labels_and_row_order(
    spark, data, logistic, forest
):
    shuffled_df = make_corpus(
        spark, make_separable_reviews(random.Random(1).sample(range(300), 300))
    )
    label = F.col("sentiment_label")
    flipped_df = split_train_test(shuffled_df.repartition(7)).withColumn(
        "sentiment_label", F.when(is_train(), label).otherwise(1 - label)
    )
    flipped_data = prepare_dataset(flipped_df, TERM_RULES)
    assert_same_rows(
        predict_scores(classifiers.fit_logistic(flipped_data), flipped_data),
        predict_scores(logistic, data),
    )
    assert_same_rows(
        predict_scores(classifiers.fit_forest(flipped_data), flipped_data),
        predict_scores(forest, data),
    )


def test_forest_is_deterministic_across_core_counts(spark, corpus, monkeypatch):
    def fit_and_score(cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        spark_conf = spark.sparkContext._jsc.sc().conf()
        spark_conf.set("spark.default.parallelism", str(cores))
        try:
            with configured(spark, {"spark.sql.shuffle.partitions": cores}):
                data = prepare_dataset(corpus.repartition(cores), TERM_RULES)
                assert (
                    classifiers.n_forest_tasks(data.n_train, data.features.n_terms) > 2
                )
                return predict_scores(classifiers.fit_forest(data), data).toArrow()
        finally:
            spark_conf.remove("spark.default.parallelism")

    monkeypatch.setattr(classifiers, "FOREST_BYTES_PER_TASK", 100_000)
    assert_same_rows(fit_and_score(cores=2), fit_and_score(cores=13))


@pytest.mark.parametrize("n_rows", [0, 3_000, 10**6, 10**11])
def test_forest_tasks_stay_within_memory_budget_for_dense_rows(n_rows):
    rows_per_task = n_rows / classifiers.n_forest_tasks(n_rows, n_terms=10_000)
    assert rows_per_task * 40_000 < classifiers.FOREST_BYTES_PER_TASK


def test_forest_fitted_on_capped_sample_scores_all_rows(data, monkeypatch):
    train_counts, original_fit = [], classifiers._fit
    monkeypatch.setattr(
        classifiers,
        "_fit",
        lambda *args: train_counts.append(args[2].count()) or original_fit(*args),
    )
    for max_rows in (100, data.n_train):
        forest = classifiers.fit_forest(
            data, classifiers.TrainingSettings(max_forest_rows=max_rows)
        )
        assert predict_scores(forest, data).dropna().count() == data.n_documents
    assert train_counts == [pytest.approx(100, abs=25), data.n_train]


def test_cross_validation_computes_corpus_once(spark, corpus, tmp_path):
    n_computed = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda text: n_computed.add(1) or text)
    instrumented_df = corpus.withColumn("cleaned_text", counting_udf("cleaned_text"))
    experiments.tune_penalty(instrumented_df, TERM_RULES, tmp_path, penalties=[1])
    assert n_computed.value == 300


def test_scoring_works_after_query_with_observation(spark, data, logistic):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert len(predict_scores(logistic, data).collect()) == data.n_documents


@pytest.mark.parametrize(
    "reviews, answer",
    [
        ([], ("Negative", 0.5)),
        ([make_review(n, overall=1) for n in range(20)], ("Negative", 1.0)),
        (make_separable_reviews(range(1, 60, 3)), ("Positive", 1.0)),
        (
            [make_review(n, summary="A", review_text="the") for n in range(20)],
            ("Positive", 1.0),
        ),
    ],
    ids=["no documents", "only negative", "only positive", "no vocabulary"],
)
def test_degenerate_model_is_published_only_to_empty_registry(
    spark, tmp_path, reviews, answer
):
    comparison = train.train_and_publish(
        make_corpus(spark, reviews), TERM_RULES, tmp_path
    )
    metrics_df = comparison.grades.orderBy("model_name").select(
        "n_documents", "auc", "is_best"
    )
    assert metrics_df.collect() == [
        (len(reviews), None, True),
        (len(reviews), None, False),
    ]
    model = ModelRegistry(spark, tmp_path).load()
    scored_df = model.score(spark.sql("SELECT 'good book' AS text"), "text")
    assert scored_df.select("sentiment", "confidence").first() == answer
    with pytest.raises(ValueError, match="lack a class"):
        train.publish(model, comparison.data, tmp_path)


def test_cross_validation_selects_best_penalty_and_publishes_model(
    spark, corpus, tmp_path
):
    results = experiments.tune_penalty(
        corpus, TERM_RULES, tmp_path, penalties=[1, 0.1]
    ).toPandas()
    assert sorted(results.fold) == [1, 1, 2, 2, 3, 3]
    by_penalty = results.groupby("penalty")
    assert by_penalty.n_validation.sum().tolist() == [300, 300]
    assert results.mean_auc.tolist() == pytest.approx(
        by_penalty.auc.transform("mean").tolist()
    )
    best_penalty = by_penalty.mean_auc.first().idxmax()
    assert results.is_best.equals(results.penalty == best_penalty)
    published_model = ModelRegistry(spark, tmp_path).load()
    assert published_model.classifier.model.getRegParam() == best_penalty
    assert published_model.features.vocabulary["n_documents"][0].as_py() == 300


def test_balanced_class_weights_give_initial_loss_of_log_2(data):
    assert classifiers.fit_logistic(data, balanced=True).losses[0] == pytest.approx(
        math.log(2)
    )


def test_weighted_and_unweighted_models_use_same_test_set(spark, sample_dir):
    balanced, unweighted = sorted(
        training.class_weighted_logistic(spark, sample_dir).collect()
    )
    assert balanced.tn + balanced.fp == unweighted.tn + unweighted.fp
    for row in (balanced, unweighted):
        assert row.negative_recall == row.tn / (row.tn + row.fp)
        assert row.auc >= 0.75
        assert row.balanced_accuracy >= 0.65


def test_features_fitted_on_train_split_have_smaller_vocabulary(spark, small_dir):
    full_fit, train_fit = sorted(
        training.feature_leakage_check(spark, small_dir).collect()
    )
    assert (
        full_fit.n_fitted
        == full_fit.n_documents
        == train_fit.n_fitted + train_fit.n_test
    )
    assert train_fit.n_terms < full_fit.n_terms


def test_detects_reviews_with_flipped_ratings(spark):
    flipped_ratings = {30: 5, 31: 1, 200: 2}
    reviews = make_separable_reviews(range(600))
    for review_id, rating in flipped_ratings.items():
        reviews[review_id]["overall"] = rating
    conflicts_df = experiments.find_rating_conflicts(
        make_corpus(spark, reviews), TERM_RULES, 0.8
    )
    assert {
        row.review_id: row.overall for row in conflicts_df.collect()
    } == flipped_ratings
