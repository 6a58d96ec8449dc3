"""Classifier training and model interpretation queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import tokenize
from starsift.jobs import experiments, train
from starsift.models import classifiers
from starsift.models.dataset import Dataset
from starsift.models.selection import prepare_dataset
from starsift.operators.evaluation import CONFUSION_CELLS, METRICS
from starsift.plans import inputs
from starsift.sources.tables import read_table
from starsift.workspace import new_scratch_path


def train_and_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both classifiers, evaluate them on held-out reviews and save the best by AUC."""
    corpus, rules = inputs.load_training_input(spark, data_dir)
    comparison = train.train_and_publish(
        corpus, rules, new_scratch_path(spark, "training")
    )
    return comparison.grades.select(
        "model_name", "n_documents", *CONFUSION_CELLS, *METRICS, "is_best"
    )


def trained_product_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the models, write all reports for the best one and return the per-product report."""
    output_dir = new_scratch_path(spark, "training")
    comparison = train.train_and_publish(
        *inputs.load_training_input(spark, data_dir), output_dir
    )
    reports = train.write_best_model_reports(
        comparison, read_table(spark, data_dir, "reviews"), output_dir
    )
    return reports["product_insights"]


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's logistic regression log-odds, probability and predicted class."""
    dataset = _load_dataset(spark, data_dir)
    return _score_documents(classifiers.fit_logistic(dataset), dataset)


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's random forest probability and predicted class."""
    dataset = _load_dataset(spark, data_dir)
    return _score_documents(classifiers.fit_forest(dataset), dataset).drop("margin")


def logistic_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients, showing which class each term favours."""
    dataset = _load_dataset(spark, data_dir)
    return classifiers.logistic_weights(
        classifiers.fit_logistic(dataset), dataset.features
    )


def request_decisive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each request's logistic regression prediction by its top three contributing terms."""
    dataset = _load_dataset(spark, data_dir)
    requests = inputs.read_distinct_requests(spark, data_dir)
    vectors = dataset.features.transform(requests, tokenize(F.col("request_text")))
    logistic = classifiers.fit_logistic(dataset)
    return classifiers.top_contributing_terms(
        logistic, dataset.features, vectors, key="request_id"
    )


def forest_term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vocabulary terms by random forest feature importance."""
    dataset = _load_dataset(spark, data_dir)
    return classifiers.forest_importance(
        classifiers.fit_forest(dataset), dataset.features
    )


def logistic_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression training loss per iteration, to check convergence."""
    dataset = _load_dataset(spark, data_dir)
    return classifiers.loss_curve(classifiers.fit_logistic(dataset), dataset)


def cross_validated_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AUC per penalty and fold, and save a model refitted with the best penalty."""
    corpus, rules = inputs.load_training_input(spark, data_dir)
    return experiments.tune_penalty(corpus, rules, new_scratch_path(spark, "tuning"))


def class_weighted_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether class weights help logistic regression detect the minority negative class."""
    return experiments.compare_class_weights(
        *inputs.load_training_input(spark, data_dir)
    )


def feature_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test metrics for features fitted with and without the test documents."""
    return experiments.check_feature_leakage(
        *inputs.load_training_input(spark, data_dir)
    )


def rating_text_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews whose text clearly contradicts their star rating, for manual moderation."""
    return experiments.find_rating_conflicts(
        *inputs.load_training_input(spark, data_dir)
    )


def _load_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    return prepare_dataset(*inputs.load_training_input(spark, data_dir))


def _score_documents(classifier: classifiers.Classifier, data: Dataset) -> DataFrame:
    return (
        classifier.predict(data.rows)
        .select(
            "review_id",
            "sentiment_label",
            "split_name",
            "margin",
            "score",
            "prediction",
        )
        .withColumnRenamed("score", "probability_positive")
    )
