"""Model evaluation queries over the logged prediction scores."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import evaluation, ranking
from starsift.plans import inputs, sql
from starsift.sources.tables import read_table


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy, weighted F1, weighted precision, weighted recall and AUC."""
    return evaluation.unpivot_metrics(
        evaluation.evaluate_predictions(inputs.predictions(spark, data_dir))
    )


MODEL_COMPARISON_SQL = f"""{sql.WITH_CLASS_QUALITY},
metrics AS (
    SELECT model_name, auc, sum(hits) / sum(support) AS accuracy,
           weighted_avg(f1, support) AS weighted_f1, weighted_avg(p, support) AS weighted_precision,
           weighted_avg(r, support) AS weighted_recall
    FROM class_quality JOIN ({sql.auc("predictions")}) USING (model_name) GROUP BY ALL)
FROM metrics UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE model_name)))
"""


def best_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification report and confusion counts of the model with the highest AUC."""
    metrics = evaluation.evaluate_predictions(inputs.predictions(spark, data_dir))
    return evaluation.classification_report(evaluation.best_model(metrics))


BEST_MODEL_REPORT_SQL = f"""{sql.WITH_CLASS_QUALITY},
entries AS (
    SELECT *, unnest([{sql.class_name("class")}, 'accuracy', 'macro avg', 'weighted avg'])
              AS report_row,
           unnest([1, support, 1, support]) AS weight
    FROM class_quality WHERE model_name = ({sql.BEST_MODEL}))
SELECT report_row, model_name,
       if(report_row = 'accuracy', NULL, weighted_avg(p, weight)) AS precision_score,
       if(report_row = 'accuracy', NULL, weighted_avg(r, weight)) AS recall_score,
       if(report_row = 'accuracy', sum(hits) / sum(support), weighted_avg(f1, weight)) AS f1_score,
       sum(support)::BIGINT AS support,
       sum(support - predicted_positive)::BIGINT AS predicted_negative,
       sum(predicted_positive)::BIGINT AS predicted_positive
FROM entries GROUP BY report_row, model_name
"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    counts = evaluation.compute_confusion_counts(inputs.predictions(spark, data_dir))
    return evaluation.confusion_matrix(counts)


CONFUSION_MATRIX_SQL = f"""{sql.WITH_CLASS_QUALITY}
SELECT model_name, {sql.class_name("class")} AS actual,
       unnest(['Negative', 'Positive']) AS predicted,
       unnest([support - predicted_positive, predicted_positive]) AS n
FROM class_counts
"""


def roc_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by exact ROC AUC."""
    ranked = evaluation.rank_models(
        evaluation.evaluate_predictions(inputs.predictions(spark, data_dir))
    )
    return ranked.select(
        "model_name", "n_positive", "n_negative", "auc", "place", "is_best"
    )


ROC_AUC_RANKING_SQL = f"""{sql.WITH_PREDICTIONS}
SELECT *, row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name)::INT AS place,
       place = 1 AS is_best
FROM ({sql.auc("predictions")})
"""


def auc_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's AUC and 95% confidence interval, to gauge if a lead is significant."""
    return ranking.auc_intervals(inputs.predictions(spark, data_dir))


AUC_CONFIDENCE_INTERVALS_SQL = f"""{sql.WITH_PREDICTIONS},
placements AS (
    SELECT model_name, label,
           (rank() OVER both_classes + count(*) OVER both_classes
            - rank() OVER own_class - count(*) OVER own_class) / 2 AS others_below,
           count(*) OVER (PARTITION BY model_name)
               - count(*) OVER (PARTITION BY model_name, label) AS n_others,
           if(label = 1, others_below, n_others - others_below) / nullif(n_others, 0) AS share_right
    FROM predictions
    WINDOW both_classes AS (PARTITION BY model_name ORDER BY score),
           own_class AS (PARTITION BY model_name, label ORDER BY score))
SELECT model_name, count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (label = 0) AS n_negative, avg(share_right) AS auc,
       sqrt(var_samp(share_right) FILTER (label = 1) / n_positive
            + var_samp(share_right) FILTER (label = 0) / n_negative) AS std_error,
       auc - 1.959963984540054 * std_error AS auc_low,
       auc + 1.959963984540054 * std_error AS auc_high
FROM placements GROUP BY model_name
"""


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUC in a single scan, using a curve of about 1,000 points."""
    return ranking.approximate_auc(inputs.predictions(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's full ROC and precision-recall curves, one point per distinct score."""
    return ranking.roc_curve(inputs.predictions(spark, data_dir))


ROC_CURVE_SQL = f"""{sql.WITH_PREDICTIONS}
SELECT DISTINCT model_name, score, count(*) FILTER (label = 1) OVER downwards AS tp,
       count(*) FILTER (label = 0) OVER downwards AS fp,
       tp / nullif(count(*) FILTER (label = 1) OVER model, 0) AS tpr,
       fp / nullif(count(*) FILTER (label = 0) OVER model, 0) AS fpr,
       tp / (tp + fp) AS precision_score
FROM predictions
WINDOW model AS (PARTITION BY model_name), downwards AS (model ORDER BY score DESC)
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute negative-class precision, recall and F1 per threshold, and flag the best by F1."""
    return evaluation.threshold_sweep(inputs.predictions(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""{sql.WITH_PREDICTIONS},
cells AS (
    SELECT model_name, threshold_pct,
           count(*) FILTER (label = 0 AND score <= threshold_pct / 100) AS tn,
           count(*) FILTER (label = 0 AND score > threshold_pct / 100) AS fp,
           count(*) FILTER (label = 1 AND score <= threshold_pct / 100) AS fn,
           count(*) FILTER (label = 1 AND score > threshold_pct / 100) AS tp,
           {sql.ratio("tn", "tn + fn")} AS negative_precision,
           {sql.ratio("tn", "tn + fp")} AS negative_recall,
           {sql.ratio("2 * tn", "2 * tn + fn + fp")} AS negative_f1
    FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM predictions)
    GROUP BY model_name, threshold_pct)
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY negative_f1 DESC, threshold_pct) = 1
          AS is_best
FROM cells
"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed outcomes in ten score bins."""
    return evaluation.calibration(inputs.predictions(spark, data_dir))


SCORE_CALIBRATION_SQL = f"""{sql.WITH_PREDICTIONS}
SELECT model_name, least(floor(10 * score), 9)::INT AS band, count(*) AS n,
       avg(score) AS avg_score, avg(label) AS positive_share, avg(confidence) AS avg_confidence,
       avg((label = prediction)::INT) AS accuracy
FROM predictions GROUP BY ALL
"""


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of models, count how often they disagree and how often each is correct."""
    return evaluation.pairwise_disagreement(inputs.predictions(spark, data_dir))


MODEL_DISAGREEMENT_SQL = f"""{sql.WITH_PREDICTIONS},
verdicts AS (SELECT *, label = prediction AS is_right FROM predictions)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
       count(*) FILTER (a.prediction <> b.prediction) AS n_disagree,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong
FROM verdicts a JOIN verdicts b ON a.review_id = b.review_id AND a.model_name < b.model_name
GROUP BY ALL
"""


def monthly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's accuracy and AUC by review month."""
    reviews = read_table(spark, data_dir, "reviews")
    return evaluation.monthly_metrics(inputs.predictions(spark, data_dir), reviews)


MONTHLY_MODEL_QUALITY_SQL = f"""{sql.WITH_PREDICTIONS},
dated AS (
    SELECT predictions.*, date_trunc('month', {sql.EPOCH_DATE})::DATE AS review_month
    FROM predictions JOIN reviews USING (review_id) WHERE review_month IS NOT NULL)
SELECT model_name, review_month, count(*) AS n, n_negative,
       avg((label = prediction)::INT) AS accuracy, auc
FROM dated JOIN ({sql.auc("dated", "model_name, review_month")}) USING (model_name, review_month)
GROUP BY ALL
"""
