"""Inference with the best model. Each query trains and saves a model, then reloads it to score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.jobs.refresh import ProductReport
from starsift.jobs.train import grade_on_corpus
from starsift.operators import preparation
from starsift.plans import inputs
from starsift.sources.tables import read_repartitioned, read_table
from starsift.workspace import new_scratch_path


def score_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment and confidence for every request, including duplicate and empty ones."""
    model = inputs.trained_registry(spark, data_dir).load()
    predictions = model.score(
        read_repartitioned(spark, data_dir, "score_requests"), "request_text"
    )
    return predictions.select("request_id", "sentiment", "confidence")


def score_unlabelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sentiment for three-star and unrated reviews."""
    model = inputs.trained_registry(spark, data_dir).load()
    texts = preparation.get_unlabelled_texts(
        read_repartitioned(spark, data_dir, "reviews"), bulk=True
    )
    predictions = model.score(texts, "cleaned_text")
    return predictions.select("review_id", "asin", "overall", "sentiment", "confidence")


def score_raw_vs_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct request's raw and cleaned text to find where the predictions differ."""
    model = inputs.trained_registry(spark, data_dir).load()
    requests = inputs.read_distinct_requests(spark, data_dir)
    return model.compare_cleaning(requests, "request_text").drop("request_text")


def evaluate_on_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reviews that arrived after training, write the metrics and return the predictions."""
    model = inputs.trained_registry(spark, data_dir).load()
    corpus = preparation.clean_corpus(
        inputs.read_new_labelled_reviews(spark, data_dir), bulk=True
    )
    return grade_on_corpus(model, corpus, new_scratch_path(spark, "evaluation")).select(
        "review_id",
        "sentiment_label",
        F.col("score").alias("probability_positive"),
        "prediction",
    )


def refresh_product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and aggregate predicted sentiment per product over current reviews."""
    registry = inputs.trained_registry(spark, data_dir)
    report = ProductReport(spark, new_scratch_path(spark, "products"), registry)
    report.start_from(read_repartitioned(spark, data_dir, "reviews"))
    return report.refresh(read_table(spark, data_dir, "review_feed"))
