"""ROC curves and AUC, computed without sorting a model's scores in a single task.

Rows are first aggregated per distinct score, which handles ties. The scores are then bucketed into
quantile ranges. Cumulative counts are computed within each range in parallel, then offset by the
totals of the other ranges, of which there are at most a few thousand.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starsift.operators.exploration import class_count_aggs
from starsift.operators.sketches import approx_quantiles, coalesce_for_sketching

_RANGES_PER_PARTITION = 8
# Capped because the quantile sketch grows with the number of range boundaries.
_MAX_RANGES = 4_096


def compute_range_boundaries(
    predictions: DataFrame, score_col: str = "score"
) -> list[float]:
    """Return score boundaries that split the predictions into ranges of roughly equal size."""
    n_partitions = int(
        predictions.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_ranges = min(n_partitions * _RANGES_PER_PARTITION, _MAX_RANGES)
    probs = [i / n_ranges for i in range(1, n_ranges)]
    return coalesce_for_sketching(predictions).approxQuantile(
        score_col, probs, relativeError=0.25 / n_ranges
    )


def sum_with_auc(
    counts: DataFrame, by: Sequence[str], boundaries: Sequence[float]
) -> DataFrame:
    """Sum the counts per group and add the exact `auc`, which is null if a class is absent.

    `counts` has one row per group and `score`. All its other columns are counts and must include
    `n_negative` and `n_positive`.
    """
    sum_aggs = [
        F.sum(name).alias(name) for name in counts.columns if name not in (*by, "score")
    ]
    range_window = Window.partitionBy("score_range", *by).orderBy("score")
    range_totals = (
        _with_score_range(counts, boundaries)
        .withColumn("points", _concordance_points(range_window, for_ties=1))
        .groupBy(*by, "score_range")
        .agg(*sum_aggs, F.sum("points").alias("points"))
    )
    cross_range_points = _concordance_points(
        Window.partitionBy(*by).orderBy("score_range"), for_ties=0
    )
    return (
        range_totals.withColumn("points", F.col("points") + cross_range_points)
        .groupBy(*by)
        .agg(*sum_aggs, _auc_agg().alias("auc"))
    )


def roc_curve(predictions: DataFrame) -> DataFrame:
    """Compute each model's ROC curve, using every distinct score as an inclusive threshold."""
    return _cumulative_counts(predictions).select(
        "model_name",
        "score",
        "tp",
        "fp",
        F.try_divide("tp", "all_positive").alias("tpr"),
        F.try_divide("fp", "all_negative").alias("fpr"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision_score"),
    )


def auc_intervals(predictions: DataFrame, confidence_level: float = 0.95) -> DataFrame:
    """Compute each model's AUC, standard error (DeLong et al., 1988) and confidence interval.

    A row's placement value is the fraction of the other class it is ranked correctly against. The
    AUC is the mean placement value of either class, and the standard error is derived from the
    variance in both. The standard error is null unless both classes have at least two rows.
    """
    n_positive = F.col("n_positive")
    n_negative = F.col("n_negative")
    auc = F.col("auc")
    positive_placement = 1 - F.try_divide(F.col("fp") - n_negative / 2, "all_negative")
    negative_placement = F.try_divide(F.col("tp") - n_positive / 2, "all_positive")
    moments = (
        _cumulative_counts(predictions)
        .groupBy("model_name")
        .agg(
            F.sum(n_positive).alias("n_positive"),
            F.sum(n_negative).alias("n_negative"),
            _weighted_mean(positive_placement, n_positive).alias("auc"),
            _weighted_mean(positive_placement**2, n_positive).alias("positive_square"),
            _weighted_mean(negative_placement**2, n_negative).alias("negative_square"),
        )
    )
    positive_variance = F.try_divide(F.col("positive_square") - auc**2, n_positive - 1)
    negative_variance = F.try_divide(F.col("negative_square") - auc**2, n_negative - 1)
    # Floating-point error can make a zero variance slightly negative.
    std_error = F.sqrt(F.abs(positive_variance + negative_variance))
    half_width = NormalDist().inv_cdf((1 + confidence_level) / 2) * std_error
    return moments.withColumns(
        {
            "std_error": std_error,
            "auc_low": auc - half_width,
            "auc_high": auc + half_width,
        }
    ).drop("positive_square", "negative_square")


def approximate_auc(predictions: DataFrame, n_points: int = 1_000) -> DataFrame:
    """Estimate each model's AUC from about `n_points` ROC points, in one scan with no input sort.

    A quantile sketch summarizes each class as `n_points // 2` evenly spaced quantiles. Every step
    of the curve covers the same fraction of its class, so the error is at most about
    `2 / n_points`, regardless of class imbalance or score skew.
    """
    n_quantiles = n_points // 2
    scores = approx_quantiles(
        F.col("score"), [(i + 0.5) / n_quantiles for i in range(n_quantiles)]
    )
    class_quantiles = (
        coalesce_for_sketching(predictions)
        .groupBy("model_name", "sentiment_label")
        .agg(F.count("*").alias("n_class"), scores.alias("scores"))
    )
    model_window = Window.partitionBy("model_name")
    counts = (
        class_quantiles.withColumn("n_model", F.sum("n_class").over(model_window))
        .withColumn("score", F.explode("scores"))
        .groupBy("model_name", "n_model", "score")
        .agg(*class_count_aggs())
    )
    return (
        counts.withColumn(
            "points", _concordance_points(model_window.orderBy("score"), for_ties=1)
        )
        .groupBy("model_name", F.col("n_model").alias("n"))
        .agg(_auc_agg().alias("approx_auc"))
    )


def _cumulative_counts(predictions: DataFrame) -> DataFrame:
    """Count each class per model and score, adding counts at or above that score and totals."""
    counts = _with_score_range(
        predictions.groupBy("model_name", "score").agg(*class_count_aggs()),
        compute_range_boundaries(predictions),
    )
    model_window = Window.partitionBy("model_name")
    descending_window = model_window.orderBy(F.desc("score_range"))
    positives = F.sum("n_positive")
    negatives = F.sum("n_negative")
    range_offsets = counts.groupBy("model_name", "score_range").agg(
        (F.sum(positives).over(descending_window) - positives).alias("positive_above"),
        (F.sum(negatives).over(descending_window) - negatives).alias("negative_above"),
        F.sum(positives).over(model_window).alias("all_positive"),
        F.sum(negatives).over(model_window).alias("all_negative"),
    )
    range_window = Window.partitionBy("score_range", "model_name").orderBy(
        F.desc("score")
    )
    return counts.join(range_offsets, ["score_range", "model_name"]).withColumns(
        {
            "tp": F.col("positive_above") + positives.over(range_window),
            "fp": F.col("negative_above") + negatives.over(range_window),
        }
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return F.try_divide(F.sum(value * weight), F.sum(weight))


def _with_score_range(counts: DataFrame, boundaries: Sequence[float]) -> DataFrame:
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    return Bucketizer(
        splits=splits, inputCol="score", outputCol="score_range"
    ).transform(counts)


def _concordance_points(ascending_window: WindowSpec, for_ties: int) -> Column:
    """Score a row's positives: 2 per negative in preceding rows, `for_ties` per tied negative."""
    negatives = F.col("n_negative")
    per_positive = (
        2 * (F.sum(negatives).over(ascending_window) - negatives) + for_ties * negatives
    )
    # Cast to double: an integer product of two row counts overflows at about three billion rows.
    return F.col("n_positive").cast("double") * per_positive


def _auc_agg() -> Column:
    """Build the AUC aggregate: total concordance points divided by the maximum possible."""
    n_pairs = F.sum("n_positive").cast("double") * F.sum("n_negative")
    return F.try_divide(F.sum("points"), 2 * n_pairs)
