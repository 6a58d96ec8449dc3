"""Error analysis of predictions joined to their source reviews.

Reviews are joined on their unique key, so the joins are not skewed. Text is cleaned after the
join, so only the reviews included in a report are processed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions import text
from starsift.functions.labels import confidence, label_name
from starsift.operators.evaluation import confusion_count_aggs, is_correct, n_rows
from starsift.operators.joins import Lookup
from starsift.operators.splitting import REVIEW_KEY
from starsift.operators.terms import TermRules


def filter_misclassified(predictions: DataFrame) -> DataFrame:
    """Return the misclassified rows, adding the class names as `actual` and `predicted`."""
    return predictions.filter(~is_correct()).withColumns(
        {
            "actual": label_name(F.col("sentiment_label")),
            "predicted": label_name(F.col("prediction")),
        }
    )


def misclassified_reviews(
    predictions: DataFrame, reviews: DataFrame, key: Sequence[str] = REVIEW_KEY
) -> DataFrame:
    """Return each error with its confidence and cleaned text (null if the review is missing)."""
    full_review = F.col("full_review")
    return (
        filter_misclassified(predictions)
        .join(_select_review_texts(reviews, key), list(key), "left")
        .select(
            "model_name",
            *key,
            "asin",
            "overall",
            "actual",
            "predicted",
            confidence(F.col("score")).alias("confidence"),
            F.when(full_review.isNotNull(), text.clean_text(full_review)).alias(
                "cleaned_text"
            ),
        )
    )


def error_examples(
    predictions: DataFrame,
    reviews: DataFrame,
    n: int = 3,
    key: Sequence[str] = REVIEW_KEY,
) -> DataFrame:
    """Return each model's first `n` errors by key, with text snippets and its total error count."""
    errors = filter_misclassified(predictions)
    error_counts = errors.groupBy("model_name").agg(F.count("*").alias("n_errors"))
    rank = F.row_number().over(Window.partitionBy("model_name").orderBy(*key))
    columns = ["model_name", *key, "n_errors", "actual", "predicted", "overall"]
    examples = Lookup.of(
        errors.withColumn("place", rank)
        .filter(F.col("place") <= n)
        .join(error_counts, "model_name")
        .select(*columns)
    )
    # Semi-join first to avoid shuffling the full review table in the outer join.
    texts = _select_review_texts(reviews, key).join(
        examples.hinted(), list(key), "left_semi"
    )
    snippet = text.snippet(text.clean_text(F.col("full_review"))).alias("snippet")
    snippets = texts.select(*key, snippet)
    return examples.rows.join(snippets, list(key), "left").select(*columns, "snippet")


def error_rate_by_length(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each model's error rate by review body length, in power-of-two buckets."""
    length = F.length(text.null_to_empty(F.col("review_text")))
    highest_bit = F.pow(2.0, F.length(F.bin(length)) - 1).cast("int")
    buckets = reviews.select(
        "review_id", F.least(highest_bit, length).alias("min_chars")
    )
    grouped = predictions.join(buckets, "review_id").groupBy("model_name", "min_chars")
    return grouped.agg(*confusion_count_aggs()).select(
        "model_name",
        "min_chars",
        n_rows().alias("n"),
        "fp",
        "fn",
        ((F.col("fp") + F.col("fn")) / n_rows()).alias("error_rate"),
    )


def error_prone_terms(
    predictions: DataFrame,
    reviews: DataFrame,
    stop_words: Sequence[str],
    min_reviews: int = 10,
) -> DataFrame:
    """Compute the error rate per model and term, over the reviews containing that term."""
    # Collect all models' outcomes per review so that its text is tokenized only once.
    outcome = F.struct("model_name", (~is_correct()).alias("is_wrong"))
    outcomes = predictions.groupBy("review_id").agg(
        F.collect_list(outcome).alias("verdicts")
    )
    words = text.split_words(text.clean_text(F.col("full_review")))
    return (
        outcomes.join(_select_review_texts(reviews, REVIEW_KEY), "review_id")
        .select("verdicts", F.explode(F.array_distinct(words)).alias("term"))
        .filter(TermRules(stop_words, keep_empty_tokens=False).is_term(F.col("term")))
        .select(F.inline("verdicts"), "term")
        .groupBy("model_name", "term")
        .agg(F.count("*").alias("n"), F.count_if("is_wrong").alias("n_errors"))
        .filter(F.col("n") >= min_reviews)
        .withColumn("error_rate", F.col("n_errors") / F.col("n"))
    )


def _select_review_texts(reviews: DataFrame, key: Sequence[str]) -> DataFrame:
    return reviews.select(*key, text.full_review().alias("full_review"))
