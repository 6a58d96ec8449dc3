"""Jobs to train, publish and report on the best model, including the end-to-end run from CSV."""

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.concurrency import map_concurrently
from starsift.functions.labels import NEGATIVE, POSITIVE
from starsift.functions.rows import bigint_literal
from starsift.jobs import ingest, prepare
from starsift.models.classifiers import DEFAULT_TRAINING, TrainingSettings
from starsift.models.dataset import Dataset
from starsift.models.selection import (
    ModelComparison,
    compare_classifiers,
    prepare_dataset,
)
from starsift.models.sentiment import ModelRegistry, SentimentModel
from starsift.operators import errors, evaluation, insights, preparation
from starsift.operators.evaluation import n_rows
from starsift.operators.terms import TermRules
from starsift.sources.stored import store

log = logging.getLogger(__name__)


def train_and_publish(
    corpus: DataFrame,
    rules: TermRules,
    output: str,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> ModelComparison:
    """Train both classifiers, write their `model_metrics`, and publish the best model."""
    dataset = prepare_dataset(corpus, rules, settings)
    log.info(
        "Training on %d documents and testing on %d", dataset.n_train, dataset.n_test
    )
    comparison = compare_classifiers(dataset, settings)
    publish(comparison.winner, dataset, output)
    store(comparison.grades, output, "model_metrics")
    return comparison


def publish(model: SentimentModel, dataset: Dataset, output: str) -> None:
    """Publish a model. It can only replace the active model if it was trained on both classes."""
    registry = ModelRegistry(model.features.spark, output)
    if not dataset.trains_both_classes and registry.live_parts():
        raise ValueError("The training rows lack a class; the model in service stays")
    log.info("Published %s as version %d", model.name, registry.publish(model))


def write_best_model_reports(
    comparison: ModelComparison, reviews: DataFrame, output: str
) -> dict[str, DataFrame]:
    """Write reports on the best model's held-out predictions and return them by table name."""
    predictions = comparison.winner_predictions()
    metrics = comparison.winner_grade()
    reports = {
        "confusion_matrix": evaluation.confusion_matrix(metrics),
        "classification_report": evaluation.classification_report(metrics),
        "actual_vs_predicted": insights.actual_vs_predicted(metrics),
        "product_insights": insights.product_insights(
            comparison.data.rows, predictions
        ),
        "rating_correlation": insights.rating_correlation(predictions),
        "predictions_by_rating": insights.rating_prediction_crosstab(predictions),
        "error_examples": errors.error_examples(
            predictions, reviews, key=comparison.data.key
        ),
    }
    return _write_tables(reviews.sparkSession, reports, output)


def grade_on_corpus(model: SentimentModel, corpus: DataFrame, output: str) -> DataFrame:
    """Evaluate the model on unseen reviews, writing `new_predictions` and `new_metrics`."""
    documents = corpus.select("review_id", "sentiment_label", "cleaned_text")
    scored = model.score(documents, "cleaned_text", bulk=True).select(
        F.lit(model.name).alias("model_name"),
        "review_id",
        "sentiment_label",
        "margin",
        "score",
        "prediction",
    )
    predictions = store(scored, output, "new_predictions")
    metrics = evaluation.unpivot_metrics(
        evaluation.evaluate_predictions(predictions, rank_by="margin")
    )
    for row in store(metrics, output, "new_metrics").take(len(evaluation.METRICS)):
        log.info("%s on new reviews: %s %s", *row)
    return predictions


def run_from_exports(
    spark: SparkSession,
    folder: str,
    output: str,
    rules: TermRules,
    settings: TrainingSettings = DEFAULT_TRAINING,
    options: ingest.LoadOptions = ingest.DEFAULT_LOAD,
) -> DataFrame:
    """Run the pipeline end to end, from a directory of CSV exports to a published model.

    Writes the typed and labelled reviews, the row counts after each filter, the exploration
    report, both models' metrics and the best model's reports. Returns the one-row `summary`.
    """
    key = ingest.EXPORT_KEY
    reviews = ingest.load_exports(spark, folder, output, options=options)
    labelled = prepare.write_labelled(reviews, output, key=key)
    prepare.write_exploration(labelled, output)
    corpus = preparation.clean_corpus(labelled, bulk=True)
    comparison = train_and_publish(corpus, rules, output, replace(settings, key=key))
    write_best_model_reports(comparison, reviews, output)
    return store(
        _build_summary(comparison, n_loaded=reviews.count()), output, "summary"
    )


def _build_summary(comparison: ModelComparison, n_loaded: int) -> DataFrame:
    return comparison.winner_grade().select(
        bigint_literal(n_loaded).alias("n_loaded"),
        "n_documents",
        "n_terms",
        "n_train",
        "n_test",
        F.col("model_name").alias("best_model"),
        "auc",
        "accuracy",
        "weighted_f1",
        "weighted_precision",
        "weighted_recall",
        F.try_divide(100 * n_rows(predicted=POSITIVE), n_rows()).alias("pct_positive"),
        F.try_divide(100 * n_rows(predicted=NEGATIVE), n_rows()).alias("pct_negative"),
    )


def _write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output: str
) -> dict[str, DataFrame]:
    stored = map_concurrently(
        spark, lambda name: store(tables[name], output, name), tables
    )
    return dict(zip(tables, stored))
