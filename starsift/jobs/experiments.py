"""Logistic regression experiments: regularization, class weights, data leakage and label noise."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.concurrency import map_concurrently
from starsift.functions.labels import NEGATIVE, POSITIVE
from starsift.jobs.train import publish
from starsift.models.classifiers import DEFAULT_TRAINING, TrainingSettings, fit_logistic
from starsift.models.dataset import Dataset, FitOn, select_training_columns
from starsift.models.selection import (
    Trial,
    evaluate_trials,
    held_out_predictions,
    prepare_dataset,
    split_and_featurise,
)
from starsift.models.sentiment import SentimentModel
from starsift.operators.evaluation import CONFUSION_CELLS, class_metrics, is_correct
from starsift.operators.insights import with_sentiment_and_confidence
from starsift.operators.splitting import TEST, TRAIN, assign_folds
from starsift.operators.terms import TermRules
from starsift.sources.stored import store
from starsift.workspace import Scratch

log = logging.getLogger(__name__)

PENALTIES = (0.0, 0.01, 0.1, 1.0)


def tune_penalty(
    corpus: DataFrame,
    rules: TermRules,
    output: str,
    penalties: Sequence[float] = PENALTIES,
    n_folds: int = 3,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Select the best penalty by cross-validation, refit on all documents and publish the model.

    The AUC per penalty and fold is written to `cross_validation`.
    """
    *fold_datasets, full_data = _build_fold_datasets(
        corpus, rules, n_folds, settings, and_whole=True
    )
    _, metrics = evaluate_trials(_train_folds(fold_datasets, penalties, settings))
    results = store(_mark_best_penalty(metrics), output, "cross_validation")

    best_settings = replace(
        settings, test_percent=0, penalty=results.filter("is_best").first().penalty
    )
    log.info("Refitting on all documents with penalty %s", best_settings.penalty)
    publish(
        SentimentModel.of(
            full_data, fit_logistic(full_data, best_settings), best_settings
        ),
        full_data,
        output,
    )
    return results


def compare_class_weights(
    corpus: DataFrame, rules: TermRules, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Compare negative-class recall and related metrics with and without balanced class weights."""
    data = prepare_dataset(corpus, rules, settings)

    def fit_trial(weighting: str) -> Trial:
        model = fit_logistic(data, settings, balanced=weighting == "balanced")
        return Trial({"weighting": weighting}, data, model)

    _, metrics = evaluate_trials(
        map_concurrently(corpus.sparkSession, fit_trial, ["none", "balanced"])
    )
    negative_recall, positive_recall = (
        class_metrics(c).recall for c in (NEGATIVE, POSITIVE)
    )
    return metrics.select(
        "weighting",
        "n_documents",
        *CONFUSION_CELLS,
        negative_recall.alias("negative_recall"),
        ((negative_recall + positive_recall) / 2).alias("balanced_accuracy"),
        "auc",
    )


def check_feature_leakage(
    corpus: DataFrame, rules: TermRules, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Compare test metrics for features fitted on all documents versus the training set only."""

    def fit_trial(fit_on: FitOn) -> Trial:
        data = split_and_featurise(
            materialized, rules, replace(settings, fit_features_on=fit_on)
        )
        return Trial({"fit_on": fit_on}, data, fit_logistic(data, settings))

    with Scratch(corpus.sparkSession, "corpus") as scratch:
        materialized = scratch.store(select_training_columns(corpus, settings.key))
        _, metrics = evaluate_trials(
            map_concurrently(corpus.sparkSession, fit_trial, ["all", TRAIN])
        )
    n_fitted = F.when(F.col("fit_on") == TRAIN, F.col("n_train")).otherwise(
        F.col("n_documents")
    )
    return metrics.select(
        "fit_on",
        "n_documents",
        "n_test",
        n_fitted.alias("n_fitted"),
        "n_terms",
        "accuracy",
        "auc",
    )


def find_rating_conflicts(
    corpus: DataFrame,
    rules: TermRules,
    min_confidence: float = 0.9,
    penalty: float = 0.1,
    n_folds: int = 3,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Return documents whose predicted sentiment contradicts their rating with high confidence.

    Predictions are out-of-fold, so no document is scored by a model trained on it. Regularization
    keeps probabilities from saturating, and balanced class weights avoid biasing neutral text
    towards the positive majority class.
    """
    fold_datasets = _build_fold_datasets(corpus, rules, n_folds, settings)
    trials = _train_folds(fold_datasets, [penalty], settings, balanced=True)
    predictions = with_sentiment_and_confidence(held_out_predictions(trials))
    return predictions.filter(
        ~is_correct() & (F.col("confidence") >= min_confidence)
    ).select(
        *settings.key,
        "asin",
        "overall",
        F.col("sentiment").alias("text_sentiment"),
        "confidence",
    )


def _build_fold_datasets(
    corpus: DataFrame,
    rules: TermRules,
    n_folds: int,
    settings: TrainingSettings,
    and_whole: bool = False,
) -> list[Dataset]:
    """Build one dataset per fold, with features fitted on the remaining folds.

    If `and_whole` is set, append a dataset with no holdout.
    """
    # No documents are assigned to fold `n_folds + 1`, so its holdout is empty.
    folds = range(1, n_folds + 1 + and_whole)
    with Scratch(corpus.sparkSession, "corpus") as scratch:
        materialized = scratch.store(select_training_columns(corpus, settings.key))
        with_folds = assign_folds(materialized, n_folds, settings.seed, settings.key)
        return Dataset.holding_out(with_folds, rules, folds, settings.key)


def _train_folds(
    fold_datasets: Sequence[Dataset],
    penalties: Sequence[float],
    settings: TrainingSettings,
    balanced: bool = False,
) -> list[Trial]:
    """Fit one trial for each combination of fold and penalty."""

    def fit_trial(params: tuple[tuple[int, Dataset], float]) -> Trial:
        (fold, data), penalty = params
        model = fit_logistic(data, replace(settings, penalty=penalty), balanced)
        return Trial({"penalty": float(penalty), "fold": fold}, data, model)

    grid = product(enumerate(fold_datasets, start=1), penalties)
    # Each fit caches its own copy of the rows and rescans it on every iteration.
    return map_concurrently(
        fold_datasets[0].rows.sparkSession,
        fit_trial,
        grid,
        fold_datasets[0].n_partitions,
    )


def _mark_best_penalty(metrics: DataFrame) -> DataFrame:
    best_penalty = F.first("penalty").over(
        Window.orderBy(F.desc_nulls_last("mean_auc"), "penalty")
    )
    # Sum the folds in a fixed order so that floating-point error cannot break ties.
    penalty_window = (
        Window.partitionBy("penalty")
        .orderBy("fold")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return metrics.select(
        "penalty",
        "fold",
        "n_documents",
        F.col("n_test").alias("n_validation"),
        "auc",
        F.avg("auc").over(penalty_window).alias("mean_auc"),
    ).withColumn("is_best", F.col("penalty") == best_penalty)
