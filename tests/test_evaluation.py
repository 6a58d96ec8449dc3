import math
import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from starsift.functions.rows import create_literal_df
from starsift.operators import evaluation, ranking
from starsift.plans import inputs
from tests.support import make_df, make_model_score, pairwise_auc


def test_metrics_match_mllib_evaluators(spark, sample_dir):
    predictions = inputs.predictions(spark, sample_dir).filter(
        "model_name = 'random_forest'"
    )
    (metrics,) = evaluation.evaluate_predictions(predictions).collect()
    mllib_df = predictions.select(
        F.col("sentiment_label").alias("label"),
        F.col("prediction").cast("double"),
        F.col("score").alias("rawPrediction"),
    )
    metric_names = ["accuracy", "f1", "weightedPrecision", "weightedRecall"]
    expected = [
        MulticlassClassificationEvaluator(metricName=n).evaluate(mllib_df)
        for n in metric_names
    ]
    expected.append(BinaryClassificationEvaluator(numBins=0).evaluate(mllib_df))
    assert [metrics[metric] for metric in evaluation.METRICS] == pytest.approx(expected)


@pytest.mark.parametrize(
    "borders", [None, [], [0.5], [step / 20 for step in range(21)]]
)
def test_auc_is_exact_for_any_range_boundaries(spark, borders):
    rng = random.Random(5)
    rows = [
        make_model_score(n, "m", rng.choice([1, 5, 5]), rng.randrange(21) / 20)
        for n in range(300)
    ]
    predictions = evaluation.predictions_from_scores(
        make_df(spark, "model_scores", rows)
    )
    expected = pairwise_auc((row["overall"] == 5, row["score"]) for row in rows)
    assert (
        evaluation.evaluate_predictions(predictions, borders=borders).first().auc
        == expected
    )


def test_auc_supports_unbounded_margins(spark):
    pairs = [
        (0, -math.inf),
        (1, -3.0),
        (0, 0.0),
        (1, -0.0),
        (0, math.inf),
        (1, math.inf),
    ]
    rows = [
        {"sentiment_label": label, "prediction": 1, "margin": value}
        for label, value in pairs
    ]
    metrics = evaluation.evaluate_predictions(
        create_literal_df(spark, rows), by=(), rank_by="margin"
    ).first()
    assert metrics.auc == pairwise_auc(pairs)


def test_auc_does_not_overflow_with_trillions_of_rows(spark):
    n_rows = 10**12
    score_counts = [
        {"score": 0.2, "n_negative": 3 * n_rows, "n_positive": n_rows},
        {"score": 0.8, "n_negative": n_rows, "n_positive": 3 * n_rows},
    ]
    assert (
        ranking.sum_with_auc(create_literal_df(spark, score_counts), (), [0.5])
        .first()
        .auc
        == 0.75
    )


def test_ranges_are_balanced_for_scores_skewed_towards_one(spark):
    skewed_df = spark.range(1, 20_001).select((1 - 1 / F.col("id") ** 2).alias("score"))
    boundaries = ranking.compute_range_boundaries(skewed_df)
    cumulative_counts = skewed_df.agg(
        *(F.count_if(F.col("score") < boundary) for boundary in boundaries)
    ).first()
    sizes = [
        upper - lower
        for lower, upper in zip((0, *cumulative_counts), (*cumulative_counts, 20_000))
    ]
    assert max(sizes) < 2 * 20_000 / len(sizes)
