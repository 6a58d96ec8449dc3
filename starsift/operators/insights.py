"""Summaries of predictions by product and rating. See `evaluation` for the input schema."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.labels import (
    CLASS_NAMES,
    NEGATIVE,
    POSITIVE,
    confidence,
    label_name,
)
from starsift.functions.numbers import percentage, round_even, fraction_where
from starsift.functions.rows import explode_rows
from starsift.operators.evaluation import is_correct, n_rows


def with_sentiment_and_confidence(predictions: DataFrame) -> DataFrame:
    """Add the predicted class name (`sentiment`) and its probability (`confidence`)."""
    return predictions.withColumns(
        {
            "sentiment": label_name(F.col("prediction")),
            "confidence": confidence(F.col("score")),
        }
    )


def product_sentiment(predictions: DataFrame) -> DataFrame:
    """Compute the review count, mean predicted class and mean rating per model and product."""
    return (
        _drop_null_products(predictions)
        .groupBy("model_name", "asin")
        .agg(*_product_summary_aggs())
    )


def product_insights(documents: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each product's document count with a summary of one model's held-out predictions."""
    combined = documents.select("asin", F.lit(True).alias("is_document")).unionByName(
        predictions.select("asin", "overall", "sentiment_label", "prediction"),
        allowMissingColumns=True,
    )
    review_count, *mean_aggs = _product_summary_aggs()
    return (
        _drop_null_products(combined)
        .groupBy("asin")
        .agg(
            F.count("is_document").alias("n_documents"),
            review_count,
            F.count_if(~is_correct()).alias("n_errors"),
            *mean_aggs,
        )
    )


def most_negative_products(
    predictions: DataFrame, n: int = 20, min_reviews: int = 5
) -> DataFrame:
    """Return each model's top `n` products by share of reviews predicted negative."""
    product_stats = (
        _drop_null_products(predictions)
        .groupBy("model_name", "asin")
        .agg(
            F.count("*").alias("review_count"),
            fraction_where(F.col("prediction") == NEGATIVE).alias("negative_share"),
            F.avg("overall").alias("avg_rating"),
        )
        .filter((F.col("review_count") >= min_reviews) & (F.col("negative_share") > 0))
    )
    # Spark limits each task to its top n products per model before shuffling for this window.
    rank_window = Window.partitionBy("model_name").orderBy(
        F.desc("negative_share"), F.desc("review_count"), "asin"
    )
    return product_stats.select(
        "model_name",
        F.row_number().over(rank_window).alias("place"),
        *product_stats.columns[1:],
    ).filter(F.col("place") <= n)


def rating_correlation(predictions: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of rating and predicted class; null if either is constant."""
    # Merging partial aggregates leaves floating-point error in a constant column's variance, so
    # detect constants with min and max. `corr` would raise on such a column in ANSI mode.
    both_vary = (F.min("overall") < F.max("overall")) & (
        F.min("prediction") < F.max("prediction")
    )
    stddev_product = F.sqrt(F.var_pop("overall") * F.var_pop("prediction"))
    pearson = F.try_divide(F.covar_pop("overall", "prediction"), stddev_product)
    clamped_pearson = F.when(F.abs(pearson) > 1, F.signum(pearson)).otherwise(pearson)
    return predictions.groupBy("model_name").agg(
        F.count("*").alias("n"), F.when(both_vary, clamped_pearson).alias("correlation")
    )


def rating_prediction_crosstab(predictions: DataFrame) -> DataFrame:
    """Count each model's negative and positive predictions per star rating."""
    return predictions.groupBy("model_name", "overall").agg(
        F.count_if(F.col("prediction") == NEGATIVE).alias("predicted_negative"),
        F.count_if(F.col("prediction") == POSITIVE).alias("predicted_positive"),
    )


def actual_vs_predicted(confusion_counts: DataFrame) -> DataFrame:
    """Convert confusion counts to actual and predicted totals, one row per model and class."""
    return confusion_counts.select(
        "model_name",
        explode_rows(
            {
                "sentiment_text": name,
                "n_actual": n_rows(actual=label),
                "n_predicted": n_rows(predicted=label),
                "pct_predicted": percentage(n_rows(predicted=label), n_rows()),
            }
            for label, name in CLASS_NAMES.items()
        ),
    )


def _drop_null_products(df: DataFrame) -> DataFrame:
    return df.filter(F.col("asin").isNotNull())


def _product_summary_aggs() -> list[Column]:
    return [
        F.count("prediction").alias("review_count"),
        round_even(F.avg("prediction")).alias("avg_predicted_sentiment"),
        round_even(F.avg("overall")).alias("avg_rating"),
    ]
