"""Evaluate predictions against ground-truth labels.

A predictions DataFrame has `sentiment_label`, `prediction` and `score`, the probability of the
positive class. Reports are grouped by `model_name`, unless `by` specifies other columns.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import date_from_epoch, month_start
from starsift.functions.labels import (
    CLASS_NAMES,
    FIVE_STARS,
    NEGATIVE,
    POSITIVE,
    RatingScale,
    confidence,
    predicted_label,
)
from starsift.functions.numbers import ratio, fraction_where
from starsift.functions.rows import explode_rows
from starsift.operators import ranking

BY_MODEL = ("model_name",)
# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {
    "tn": (NEGATIVE, NEGATIVE),
    "fp": (NEGATIVE, POSITIVE),
    "fn": (POSITIVE, NEGATIVE),
    "tp": (POSITIVE, POSITIVE),
}
METRICS = ("accuracy", "weighted_f1", "weighted_precision", "weighted_recall", "auc")


class ClassMetrics(NamedTuple):
    """Per-class metrics, as expressions over the confusion counts. 0/0 evaluates to 0."""

    precision: Column
    recall: Column
    f1: Column


def predictions_from_scores(
    scores: DataFrame, scale: RatingScale = FIVE_STARS
) -> DataFrame:
    """Build predictions from a log of `score` and `overall`, dropping rows where scoring failed."""
    return scores.filter(F.col("score").between(0, 1)).withColumns(
        {
            "sentiment_label": scale.label(F.col("overall")),
            "prediction": predicted_label(F.col("score")),
        }
    )


def is_correct() -> Column:
    """Return whether the predicted class matches the actual class."""
    return F.col("sentiment_label") == F.col("prediction")


def confusion_count_aggs() -> list[Column]:
    """Return aggregate expressions for the confusion counts `tn`, `fp`, `fn` and `tp`."""
    label = F.col("sentiment_label")
    prediction = F.col("prediction")
    return [
        F.count_if((label == actual) & (prediction == predicted)).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def n_rows(actual: int | None = None, predicted: int | None = None) -> Column:
    """Sum the confusion counts matching `actual` and `predicted`; None matches any class."""
    first, *rest = (
        F.col(cell)
        for cell, classes in CONFUSION_CELLS.items()
        if actual in (None, classes[0]) and predicted in (None, classes[1])
    )
    return sum(rest, first)


def class_metrics(label: int) -> ClassMetrics:
    """Return precision, recall and F1 for one class."""
    n_correct = n_rows(label, label)
    n_actual = n_rows(label)
    n_predicted = n_rows(predicted=label)
    return ClassMetrics(
        ratio(n_correct, n_predicted),
        ratio(n_correct, n_actual),
        ratio(2 * n_correct, n_actual + n_predicted),
    )


def with_metrics(confusion_counts: DataFrame) -> DataFrame:
    """Add `accuracy` and the support-weighted F1, precision and recall to confusion counts."""
    weighted = _average_class_metrics(n_rows(NEGATIVE), n_rows(POSITIVE))
    accuracy = ratio(F.col("tn") + F.col("tp"), n_rows())
    return confusion_counts.withColumns(
        {
            "accuracy": accuracy,
            "weighted_f1": weighted.f1,
            "weighted_precision": weighted.precision,
            # Support cancels each recall's denominator, so weighted recall equals accuracy.
            "weighted_recall": accuracy,
        }
    )


def compute_confusion_counts(
    predictions: DataFrame, by: Sequence[str] = BY_MODEL
) -> DataFrame:
    """Compute the four confusion counts as columns. Supports streaming DataFrames."""
    return predictions.groupBy(*by).agg(*confusion_count_aggs())


def evaluate_predictions(
    predictions: DataFrame,
    by: Sequence[str] = BY_MODEL,
    rank_by: str = "score",
    borders: Sequence[float] | None = None,
) -> DataFrame:
    """Compute confusion counts and all five metrics per group, with the exact AUC of `rank_by`.

    `borders` (see `ranking.compute_range_boundaries`) only affects partitioning, never the result.
    """
    if borders is None:
        borders = ranking.compute_range_boundaries(predictions, rank_by)
    counts_by_score = (
        predictions.groupBy(*by, F.col(rank_by).alias("score"))
        .agg(*confusion_count_aggs())
        .withColumns({"n_negative": n_rows(NEGATIVE), "n_positive": n_rows(POSITIVE)})
    )
    return with_metrics(ranking.sum_with_auc(counts_by_score, by, borders))


def rank_models(metrics: DataFrame) -> DataFrame:
    """Add the AUC rank (`place`) and `is_best`. Null AUCs rank last; ties are broken by name."""
    rank = F.row_number().over(Window.orderBy(*_model_rank_order()))
    return metrics.withColumn("place", rank).withColumn("is_best", F.col("place") == 1)


def best_model(metrics: DataFrame) -> DataFrame:
    """Return the row that `rank_models` ranks first."""
    return metrics.orderBy(*_model_rank_order()).limit(1)


def get_best_model_predictions(predictions: DataFrame) -> DataFrame:
    """Return the predictions of the model with the highest AUC."""
    best_row = (
        best_model(evaluate_predictions(predictions)).select("model_name").first()
    )
    return predictions.filter(
        F.col("model_name") == (best_row.model_name if best_row else None)
    )


def unpivot_metrics(metrics: DataFrame) -> DataFrame:
    """Unpivot metrics to one row per model and metric."""
    return metrics.unpivot("model_name", list(METRICS), "metric", "metric_value")


def confusion_matrix(confusion_counts: DataFrame) -> DataFrame:
    """Unpivot confusion counts to four rows per model, including zero counts."""
    return confusion_counts.select(
        "model_name",
        explode_rows(
            {
                "actual": CLASS_NAMES[actual],
                "predicted": CLASS_NAMES[predicted],
                "n": F.col(cell),
            }
            for cell, (actual, predicted) in CONFUSION_CELLS.items()
        ),
    )


def classification_report(confusion_counts: DataFrame) -> DataFrame:
    """Return five rows per model: one per class, accuracy, macro average and weighted average."""

    def build_row(name: str, metrics: ClassMetrics, actual: int | None = None) -> dict:
        return {
            "report_row": name,
            "model_name": F.col("model_name"),
            "precision_score": metrics.precision,
            "recall_score": metrics.recall,
            "f1_score": metrics.f1,
            "support": n_rows(actual),
            "predicted_negative": n_rows(actual, NEGATIVE),
            "predicted_positive": n_rows(actual, POSITIVE),
        }

    null_metric = F.lit(None).cast("double")
    accuracy = ratio(F.col("tn") + F.col("tp"), n_rows())
    rows = [
        *(
            build_row(name, class_metrics(label), label)
            for label, name in CLASS_NAMES.items()
        ),
        build_row("accuracy", ClassMetrics(null_metric, null_metric, accuracy)),
        build_row("macro avg", _average_class_metrics(F.lit(1), F.lit(1))),
        build_row(
            "weighted avg", _average_class_metrics(n_rows(NEGATIVE), n_rows(POSITIVE))
        ),
    ]
    return confusion_counts.select(explode_rows(rows))


def threshold_sweep(predictions: DataFrame) -> DataFrame:
    """Compute confusion counts and negative-class metrics at each threshold from 1% to 99%.

    Each row is counted once, in the bucket of the lowest threshold that classifies it as negative.
    Cumulative sums over those 100 buckets then give every confusion matrix.
    """
    score = F.col("score")
    label = F.col("sentiment_label")
    # Compare with the threshold itself so floating-point error cannot misplace scores like 0.07.
    nearest_pct = F.rint(score * 100).cast("int")
    min_threshold_pct = F.greatest(
        nearest_pct + (score > nearest_pct / 100).cast("int"), F.lit(1)
    )
    bucket_counts = predictions.groupBy(
        "model_name", min_threshold_pct.alias("threshold_pct")
    ).agg(
        F.struct(
            F.count_if(label == NEGATIVE).alias("negatives"),
            F.count_if(label == POSITIVE).alias("positives"),
        ).alias("step")
    )
    all_thresholds = (
        bucket_counts.groupBy("model_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("threshold_pct", "step"))).alias(
                "steps"
            )
        )
        .withColumn("threshold_pct", F.explode(F.sequence(F.lit(1), F.lit(100))))
        .withColumn("step", F.try_element_at("steps", "threshold_pct"))
    )

    model_window = Window.partitionBy("model_name")
    cumulative_window = model_window.orderBy("threshold_pct")
    negatives, positives = (
        F.sum(F.coalesce(f"step.{name}", F.lit(0)))
        for name in ("negatives", "positives")
    )
    confusion_counts = all_thresholds.select(
        "model_name",
        "threshold_pct",
        negatives.over(cumulative_window).alias("tn"),
        (negatives.over(model_window) - negatives.over(cumulative_window)).alias("fp"),
        positives.over(cumulative_window).alias("fn"),
        (positives.over(model_window) - positives.over(cumulative_window)).alias("tp"),
    ).filter(F.col("threshold_pct") < 100)
    negative_metrics = class_metrics(NEGATIVE)._asdict()
    rank = F.row_number().over(
        model_window.orderBy(F.desc("negative_f1"), "threshold_pct")
    )
    return confusion_counts.withColumns(
        {f"negative_{name}": metric for name, metric in negative_metrics.items()}
    ).withColumn("is_best", rank == 1)


def calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare predicted probabilities with observed outcomes in equal-width score bins."""
    score = F.col("score")
    bin_index = F.least(F.floor(score * n_bins).cast("int"), F.lit(n_bins - 1))
    return predictions.groupBy("model_name", bin_index.alias("band")).agg(
        F.count("*").alias("n"),
        F.avg(score).alias("avg_score"),
        F.avg("sentiment_label").alias("positive_share"),
        F.avg(confidence(score)).alias("avg_confidence"),
        fraction_where(is_correct()).alias("accuracy"),
    )


def pairwise_disagreement(predictions: DataFrame) -> DataFrame:
    """For each pair of models, count how often they disagree and which one is correct.

    Assumes one prediction per review and model. Reviews are first aggregated by their pattern of
    outcomes, so model pairs are generated once per distinct pattern rather than once per review.
    """
    outcome = F.struct("model_name", "prediction", is_correct().alias("is_right"))
    pattern_counts = (
        predictions.groupBy("review_id")
        .agg(F.sort_array(F.collect_list(outcome)).alias("verdicts"))
        .groupBy("verdicts")
        .count()
    )
    remaining_outcomes = F.slice("verdicts", F.col("position") + 2, F.size("verdicts"))
    pairs = pattern_counts.select(
        "*", F.posexplode("verdicts").alias("position", "a")
    ).withColumn("b", F.explode(remaining_outcomes))
    a_correct = F.col("a.is_right")
    b_correct = F.col("b.is_right")
    conditions = {
        "n_shared": F.lit(True),
        "n_disagree": F.col("a.prediction") != F.col("b.prediction"),
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
        "both_wrong": ~a_correct & ~b_correct,
    }
    return pairs.groupBy(
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")
    ).agg(
        *(
            F.sum(condition.cast("int") * F.col("count")).alias(name)
            for name, condition in conditions.items()
        )
    )


def monthly_metrics(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each model's accuracy and AUC by review month."""
    month = month_start(date_from_epoch(F.col("unix_review_time")))
    review_months = reviews.select("review_id", month.alias("review_month")).dropna()
    by = ("model_name", "review_month")
    metrics = evaluate_predictions(
        predictions.join(review_months, "review_id"),
        by,
        borders=ranking.compute_range_boundaries(predictions),
    )
    return metrics.select(*by, n_rows().alias("n"), "n_negative", "accuracy", "auc")


def _average_class_metrics(
    negative_weight: Column, positive_weight: Column
) -> ClassMetrics:
    total_weight = negative_weight + positive_weight
    return ClassMetrics._make(
        ratio(negative * negative_weight + positive * positive_weight, total_weight)
        for negative, positive in zip(class_metrics(NEGATIVE), class_metrics(POSITIVE))
    )


def _model_rank_order() -> list[Column]:
    return [F.desc_nulls_last("auc"), F.asc("model_name")]
