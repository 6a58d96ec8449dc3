"""Queries that run each streaming job until all available input files are processed."""

from pyspark.sql import DataFrame, SparkSession

from starsift.plans import inputs, sql
from starsift.sources.tables import stream_table
from starsift.streaming import reviews, scoring
from starsift.workspace import new_scratch_path


def stream_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly counts of negative and positive reviews from the review stream."""
    job = reviews.MonthlyVolume(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "reviews"))


STREAM_MONTHLY_VOLUME_SQL = f"""{sql.WITH_LABELLED}
SELECT review_month, count(*) AS n, count(*) FILTER (overall <= 2) AS n_negative,
       count(*) FILTER (overall > 2) AS n_positive
FROM labelled WHERE review_month IS NOT NULL GROUP BY review_month
"""


def stream_prepare_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a labelled, cleaned corpus from the inserts and updates in the feed."""
    job = reviews.LiveCorpus(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "review_feed"))


STREAM_PREPARE_FEED_SQL = f"""{sql.WITH_CURRENT_FEED}
SELECT review_id, change_id, asin, (overall > 2)::INT AS sentiment_label,
       {sql.cleaned()} AS cleaned_text
FROM current_feed WHERE {sql.IS_LABELLED} AND cleaned_text <> ''
"""


def stream_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each product's class counts and mean rating over the latest versions in the feed."""
    job = reviews.ProductRatings(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "review_feed"))


STREAM_PRODUCT_RATINGS_SQL = f"""{sql.WITH_CURRENT_FEED}
SELECT asin, count(*) AS review_count, count(*) FILTER (overall <= 2) AS n_negative,
       count(*) FILTER (overall > 2) AS n_positive, avg(overall) AS avg_rating
FROM current_feed WHERE asin IS NOT NULL AND {sql.IS_LABELLED} GROUP BY asin
"""


def stream_rolling_negative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's share of negative review events over a sliding seven-day window."""
    job = reviews.RollingNegativeShare(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "review_feed"))


STREAM_ROLLING_NEGATIVE_SHARE_SQL = f"""
WITH postings AS (
    SELECT DISTINCT change_id, asin, overall, make_timestamp(epoch_us(posted_at))::DATE AS day
    FROM review_feed WHERE asin IS NOT NULL AND posted_at IS NOT NULL AND {sql.IS_LABELLED})
SELECT asin, window_start, count(*) AS n, count(*) FILTER (overall <= 2) AS n_negative,
       n_negative / n AS negative_share
FROM (SELECT *, day - unnest(range(7))::INT AS window_start FROM postings)
GROUP BY asin, window_start
"""


def stream_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each model's confusion counts, accuracy and weighted F1 from the score log."""
    job = scoring.ModelQuality(spark, new_scratch_path(spark, "stream"))
    return job.catch_up(stream_table(spark, data_dir, "model_scores"))


STREAM_MODEL_QUALITY_SQL = f"""{sql.WITH_CLASS_QUALITY}
SELECT model_name, max(hits) FILTER (class = 0) AS tn, max(support - hits) FILTER (class = 0) AS fp,
       max(support - hits) FILTER (class = 1) AS fn, max(hits) FILTER (class = 1) AS tp,
       sum(hits) / sum(support) AS accuracy, weighted_avg(f1, support) AS weighted_f1
FROM class_quality GROUP BY model_name
"""


def stream_score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request as it arrives, using a model trained before the stream starts."""
    registry = inputs.trained_registry(spark, data_dir)
    job = scoring.Scorer(spark, new_scratch_path(spark, "stream"), registry)
    return job.catch_up(stream_table(spark, data_dir, "score_requests")).drop(
        "model_version"
    )


def stream_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, late arrivals, predicted classes and mean confidence by hour."""
    registry = inputs.trained_registry(spark, data_dir)
    job = scoring.HourlySentiment(spark, new_scratch_path(spark, "stream"), registry)
    return job.catch_up(stream_table(spark, data_dir, "score_requests"))
