"""Model selection: train multiple classifiers and evaluate them on a held-out test set."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.concurrency import map_concurrently
from starsift.functions.rows import bigint_literal, create_literal_df
from starsift.models.classifiers import (
    DEFAULT_TRAINING,
    Classifier,
    TrainingSettings,
    fit_forest,
    fit_logistic,
)
from starsift.models.dataset import Dataset, select_training_columns
from starsift.models.sentiment import SentimentModel
from starsift.operators import evaluation
from starsift.operators.splitting import split_train_test
from starsift.operators.terms import TermRules
from starsift.workspace import Scratch, cut_lineage


@dataclass(frozen=True)
class Trial:
    """A fitted classifier, its dataset, and the tag columns that identify the trial."""

    tags: Mapping[str, Any]
    data: Dataset
    classifier: Classifier


@dataclass(frozen=True)
class ModelComparison:
    """The results of training both classifiers on the same train/test split."""

    data: Dataset
    predictions: DataFrame
    grades: DataFrame
    winner: SentimentModel

    def winner_predictions(self) -> DataFrame:
        return self.predictions.filter(F.col("model_name") == self.winner.name)

    def winner_grade(self) -> DataFrame:
        return self.grades.filter("is_best")


def prepare_dataset(
    corpus: DataFrame, rules: TermRules, settings: TrainingSettings = DEFAULT_TRAINING
) -> Dataset:
    """Split and featurise a corpus, materialising it first to avoid recomputation."""
    with Scratch(corpus.sparkSession, "corpus") as scratch:
        materialised_df = scratch.store(select_training_columns(corpus, settings.key))
        return split_and_featurise(materialised_df, rules, settings)


def split_and_featurise(
    corpus: DataFrame, rules: TermRules, settings: TrainingSettings
) -> Dataset:
    """Build a dataset from `select_training_columns` output, which should be cheap to rescan."""
    split_df = split_train_test(
        corpus, settings.test_percent, settings.seed, settings.key
    )
    return Dataset.build(split_df, rules, settings.fit_features_on, settings.key)


def compare_classifiers(
    data: Dataset, settings: TrainingSettings = DEFAULT_TRAINING
) -> ModelComparison:
    """Train both classifiers and select the best by test AUC. Ties go to logistic regression."""
    classifiers = map_concurrently(
        data.rows.sparkSession,
        lambda fit: fit(data, settings),
        [fit_logistic, fit_forest],
    )
    classifiers_by_name = {classifier.name: classifier for classifier in classifiers}
    predictions, metrics = evaluate_trials(
        [Trial({"model_name": c.name}, data, c) for c in classifiers]
    )
    metrics = cut_lineage(evaluation.rank_models(metrics))
    best = classifiers_by_name[metrics.filter("is_best").collect()[0].model_name]
    return ModelComparison(
        data, predictions, metrics, SentimentModel.of(data, best, settings)
    )


def evaluate_trials(trials: Sequence[Trial]) -> tuple[DataFrame, DataFrame]:
    """Return the test set predictions and a per-trial summary of dataset sizes and metrics."""
    tag_cols = list(trials[0].tags)
    predictions = held_out_predictions(trials)
    metrics = evaluation.evaluate_predictions(predictions, tag_cols, rank_by="margin")
    trials_df = create_literal_df(
        predictions.sparkSession, map(_describe_trial, trials)
    )
    # A trial with no test rows has no metrics. Keep its row, with zeros and a null AUC.
    zero_fill_cols = [
        name for name in metrics.columns if name not in (*tag_cols, "auc")
    ]
    return predictions, trials_df.join(metrics, tag_cols, "left").fillna(
        0, zero_fill_cols
    )


def held_out_predictions(trials: Sequence[Trial]) -> DataFrame:
    """Union the tagged test set predictions of all trials, computing them only once."""
    return cut_lineage(reduce(DataFrame.unionByName, map(_predict_test_rows, trials)))


def _predict_test_rows(trial: Trial) -> DataFrame:
    tags = {name: F.lit(value) for name, value in trial.tags.items()}
    return trial.classifier.predict(trial.data.test_rows()).withColumns(tags)


def _describe_trial(trial: Trial) -> dict[str, Any]:
    return {
        **trial.tags,
        "n_documents": bigint_literal(trial.data.n_documents),
        "n_train": bigint_literal(trial.data.n_train),
        "n_test": bigint_literal(trial.data.n_test),
        "n_terms": trial.data.features.n_terms,
    }
