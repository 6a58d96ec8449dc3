"""Product, rating and error analysis of the logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from starsift.operators import errors, evaluation, insights
from starsift.plans import inputs, sql
from starsift.sources.tables import read_repartitioned, read_stop_words, read_table

_PRODUCT_SUMMARY = f"""count(*) AS review_count,
       {sql.round_three_decimals("avg(prediction)")} AS avg_predicted_sentiment,
       {sql.round_three_decimals("avg(overall)")} AS avg_rating"""

_WITH_TEXTS = f"""{sql.WITH_PREDICTIONS},
texts AS (SELECT review_id, {sql.cleaned()} AS cleaned_text FROM reviews)"""

_WITH_ERRORS = f"""{_WITH_TEXTS},
errors AS (
    SELECT *, {sql.class_name("label")} AS actual, {sql.class_name("prediction")} AS predicted
    FROM predictions LEFT JOIN texts USING (review_id) WHERE label <> prediction)"""


def prediction_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged probability to a predicted class and its confidence."""
    predictions = insights.with_sentiment_and_confidence(
        inputs.predictions(spark, data_dir)
    )
    return predictions.select(
        "review_id", "model_name", "prediction", "sentiment", "confidence"
    )


PREDICTION_CONFIDENCE_SQL = f"""{sql.WITH_PREDICTIONS}
SELECT review_id, model_name, prediction, {sql.class_name("prediction")} AS sentiment, confidence
FROM predictions
"""


def product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review count, mean predicted class and mean rating per model and product."""
    return insights.product_sentiment(inputs.predictions(spark, data_dir))


PRODUCT_SENTIMENT_SQL = f"""{sql.WITH_PREDICTIONS}
SELECT model_name, asin, {_PRODUCT_SUMMARY}
FROM predictions WHERE asin IS NOT NULL GROUP BY model_name, asin
"""


def first_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best model's sentiment summary for the first ten products by id."""
    best_predictions = evaluation.get_best_model_predictions(
        inputs.predictions(spark, data_dir)
    )
    page = insights.product_sentiment(best_predictions).orderBy("asin").limit(10)
    return page.select("asin", *page.drop("asin").columns)


FIRST_PRODUCTS_SQL = f"""{sql.WITH_PREDICTIONS}
SELECT asin, model_name, {_PRODUCT_SUMMARY}
FROM predictions WHERE asin IS NOT NULL AND model_name = ({sql.BEST_MODEL})
GROUP BY asin, model_name ORDER BY asin LIMIT 10
"""


def most_negative_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top twenty products by share of negative predictions."""
    return insights.most_negative_products(inputs.predictions(spark, data_dir))


MOST_NEGATIVE_PRODUCTS_SQL = f"""{sql.WITH_PREDICTIONS}
SELECT model_name,
       row_number() OVER (PARTITION BY model_name
                          ORDER BY negative_share DESC, review_count DESC, asin)::INT AS place,
       * EXCLUDE model_name
FROM (SELECT model_name, asin, count(*) AS review_count,
             count(*) FILTER (prediction = 0) / count(*) AS negative_share,
             avg(overall) AS avg_rating
      FROM predictions WHERE asin IS NOT NULL GROUP BY ALL)
WHERE review_count >= 5 AND negative_share > 0 QUALIFY place <= 20
"""


def rating_prediction_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between predicted class and star rating for each model."""
    return insights.rating_correlation(inputs.predictions(spark, data_dir))


RATING_PREDICTION_CORRELATION_SQL = f"""{sql.WITH_PREDICTIONS}
SELECT model_name, count(*) AS n,
       CASE WHEN min(overall) < max(overall) AND min(prediction) < max(prediction)
            THEN corr(overall, prediction) END AS correlation
FROM predictions GROUP BY model_name
"""


def rating_prediction_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's negative and positive predictions per star rating."""
    return insights.rating_prediction_crosstab(inputs.predictions(spark, data_dir))


RATING_PREDICTION_CROSSTAB_SQL = f"""{sql.WITH_PREDICTIONS}
SELECT model_name, overall, count(*) FILTER (prediction = 0) AS predicted_negative,
       count(*) FILTER (prediction = 1) AS predicted_positive
FROM predictions GROUP BY ALL
"""


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual and predicted class distributions for each model."""
    confusion_counts = evaluation.compute_confusion_counts(
        inputs.predictions(spark, data_dir)
    )
    return insights.actual_vs_predicted(confusion_counts)


ACTUAL_VS_PREDICTED_SQL = f"""{sql.WITH_CLASS_QUALITY}
SELECT model_name, {sql.class_name("class")} AS sentiment_text, support AS n_actual, n_predicted,
       round_even(1000 * n_predicted / total, 0) / 10 AS pct_predicted
FROM (SELECT *, sum(support) OVER (PARTITION BY model_name) AS total FROM class_counts)
"""


def misclassified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every misclassification with its rating, confidence and cleaned text."""
    reviews = read_table(spark, data_dir, "reviews")
    return errors.misclassified_reviews(inputs.predictions(spark, data_dir), reviews)


MISCLASSIFIED_REVIEWS_SQL = f"""{_WITH_ERRORS}
SELECT model_name, review_id, asin, overall, actual, predicted, confidence, cleaned_text FROM errors
"""


def error_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's error count and its first three errors with text snippets."""
    reviews = read_table(spark, data_dir, "reviews")
    return errors.error_examples(inputs.predictions(spark, data_dir), reviews)


ERROR_EXAMPLES_SQL = f"""{_WITH_ERRORS}
SELECT model_name, review_id, count(*) OVER (PARTITION BY model_name) AS n_errors, actual,
       predicted, overall, left(cleaned_text, 100) || '...' AS snippet
FROM errors QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY review_id) <= 3
"""


def error_rate_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error rate per review length bucket."""
    reviews = read_table(spark, data_dir, "reviews")
    return errors.error_rate_by_length(inputs.predictions(spark, data_dir), reviews)


ERROR_RATE_BY_LENGTH_SQL = f"""{sql.WITH_PREDICTIONS}
SELECT model_name,
       CASE WHEN review_text <> '' THEN (2 ** floor(log2(length(review_text))))::INT ELSE 0 END
           AS min_chars,
       count(*) AS n, count(*) FILTER (label < prediction) AS fp,
       count(*) FILTER (label > prediction) AS fn, (fp + fn) / n AS error_rate
FROM predictions JOIN reviews USING (review_id) GROUP BY model_name, min_chars
"""


def error_prone_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error rate per term, for terms appearing in at least ten reviews."""
    return errors.error_prone_terms(
        inputs.predictions(spark, data_dir),
        read_repartitioned(spark, data_dir, "reviews"),
        read_stop_words(spark, data_dir),
    )


ERROR_PRONE_TERMS_SQL = f"""{_WITH_TEXTS}
SELECT model_name, term, count(*) AS n, count(*) FILTER (label <> prediction) AS n_errors,
       n_errors / n AS error_rate
FROM (SELECT *, unnest(list_distinct({sql.words("cleaned_text")})) AS term
      FROM predictions JOIN texts USING (review_id))
WHERE term <> '' AND {sql.not_stop_word()} GROUP BY model_name, term HAVING n >= 10
"""
