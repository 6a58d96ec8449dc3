"""Shared inputs for the named queries, loaded from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.train import train_and_publish
from starsift.models.sentiment import ModelRegistry
from starsift.operators import evaluation, preparation, revisions
from starsift.operators.terms import TermRules
from starsift.sources.tables import read_repartitioned, read_stop_words, read_table
from starsift.workspace import new_scratch_path


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and label the reviews."""
    return preparation.label_reviews(read_table(spark, data_dir, "reviews"))


def read_new_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and label the latest version of each review that appears only in the feed."""
    feed, reviews = (
        read_table(spark, data_dir, name) for name in ("review_feed", "reviews")
    )
    return preparation.label_reviews(revisions.get_new_reviews(feed, reviews))


def corpus(spark: SparkSession, data_dir: str, bulk: bool = False) -> DataFrame:
    """Return the labelled reviews with their cleaned text."""
    reviews = read_repartitioned(spark, data_dir, "reviews")
    return preparation.clean_corpus(preparation.label_reviews(reviews), bulk)


def load_term_rules(spark: SparkSession, data_dir: str) -> TermRules:
    """Return the default term rules with the stop words from `data_dir`."""
    return TermRules(read_stop_words(spark, data_dir))


def load_corpus_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TermRules]:
    """Load the corpus and term rules needed to fit a model."""
    return corpus(spark, data_dir), load_term_rules(spark, data_dir)


def load_training_input(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TermRules]:
    """Like `load_corpus_and_rules`, but clean in bulk, as training needs Python workers anyway."""
    return corpus(spark, data_dir, bulk=True), load_term_rules(spark, data_dir)


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of the score log, with their actual and predicted classes."""
    return evaluation.predictions_from_scores(
        read_table(spark, data_dir, "model_scores")
    )


def read_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each request's id and text, deduplicating repeated deliveries."""
    requests = read_table(spark, data_dir, "score_requests")
    return requests.select("request_id", "request_text").distinct()


def trained_registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    """Train on the reviews in `data_dir` and return a new registry containing the best model."""
    output_dir = new_scratch_path(spark, "training")
    train_and_publish(*load_training_input(spark, data_dir), output_dir)
    return ModelRegistry(spark, output_dir)
