"""Training, scoring and inspection of logistic regression and random forest classifiers."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.functions.labels import CLASS_NAMES, POSITIVE, predicted_label
from starsift.functions.rows import bigint_literal, create_literal_df
from starsift.functions.vectors import vector_indices, vector_values
from starsift.models.blocks import estimate_row_bytes
from starsift.models.dataset import Dataset, FitOn
from starsift.models.features import TfidfFeatures
from starsift.models.forest import SparseForest
from starsift.operators.splitting import REVIEW_KEY, TRAIN
from starsift.sources import files

LOGISTIC = "logistic_regression"
FOREST = "random_forest"

# Forest tasks process one block of rows at a time, sized to fit even if the rows are fully dense.
FOREST_BYTES_PER_TASK = 192 * 2**20

_MODEL_TYPES = {
    LOGISTIC: LogisticRegressionModel,
    FOREST: RandomForestClassificationModel,
}


@dataclass(frozen=True)
class TrainingSettings:
    """Train/test split settings and classifier hyperparameters.

    `key` lists the columns that identify a document and determine its split. With
    `fit_features_on="train"`, the vocabulary and weights are fitted without the test rows.
    `penalty` is the L2 penalty on the logistic model's standardized coefficients. The forest uses
    all training rows unless `max_forest_rows` limits it to a random sample of about that size.
    """

    key: Sequence[str] = REVIEW_KEY
    test_percent: int = 20
    seed: int = 42
    fit_features_on: FitOn = "all"
    max_iterations: int = 100
    n_trees: int = 50
    max_depth: int = 5
    penalty: float = 0.0
    max_forest_rows: int | None = None


DEFAULT_TRAINING = TrainingSettings()


@dataclass(frozen=True)
class Classifier:
    """A named, fitted MLlib model. `losses` is set by training and is not persisted."""

    name: str
    model: LogisticRegressionModel | RandomForestClassificationModel
    losses: Sequence[float] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        """Load a classifier written by `save`."""
        name = files.read_text(spark, files.join(folder, "name.txt"))
        return cls(name, _MODEL_TYPES[name].load(files.join(folder, "mllib")))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new directory in MLlib format."""
        self.model.save(files.join(folder, "mllib"))
        files.write_text(spark, files.join(folder, "name.txt"), self.name)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Replace `features` with `margin`, `score` (positive-class probability) and `prediction`.

        `margin` is the log-odds for logistic regression and the sum of votes for the forest. It
        ranks rows like `score`, but still distinguishes those whose probability rounds to 0 or 1.
        """
        if self.name == LOGISTIC:
            score = 1 / (1 + F.exp(-F.col("margin")))
        else:
            score = vector_values("probability")[POSITIVE]
        return (
            self.model.transform(rows)
            .withColumn("margin", vector_values("rawPrediction")[POSITIVE])
            .withColumn("score", score)
            .drop("features", "rawPrediction", "probability", "prediction")
            .withColumn("prediction", predicted_label(F.col("score")))
        )


def fit_logistic(
    data: Dataset, settings: TrainingSettings = DEFAULT_TRAINING, balanced: bool = False
) -> Classifier:
    """Fit a logistic regression. With `balanced`, each class gets half the total sample weight."""
    estimator = LogisticRegression(
        maxIter=settings.max_iterations, regParam=settings.penalty
    )
    train_df = data.train_rows()
    if balanced:
        class_counts = [max(data.counts[TRAIN, label], 1) for label in CLASS_NAMES]
        class_weights = F.lit(
            [sum(class_counts) / (2 * count) for count in class_counts]
        )
        train_df = train_df.withColumn("weight", class_weights[F.col("label")])
        estimator.setWeightCol("weight")
    return _fit(LOGISTIC, estimator, train_df)


def fit_forest(
    data: Dataset, settings: TrainingSettings = DEFAULT_TRAINING
) -> Classifier:
    """Fit a random forest with bootstrap sampling, Gini impurity and sqrt(n) features per split.

    Sampling is deterministic by key, so the same rows produce the same forest on any cluster.
    """
    train_df = data.train_rows()
    n_terms = max(data.features.n_terms, 1)
    if settings.max_forest_rows is not None:
        uniform = F.xxhash64(F.lit(settings.seed), "key_hash") / 2.0**64 + 0.5
        train_df = train_df.filter(uniform * data.n_train <= settings.max_forest_rows)
    rows_per_block = max(data.n_train // n_forest_tasks(data.n_train, n_terms), 1)
    forest = SparseForest(
        n_terms, settings.n_trees, settings.max_depth, settings.seed, rows_per_block
    )
    return _fit(FOREST, forest, train_df)


def n_forest_tasks(n_rows: int, n_terms: int) -> int:
    """Return the number of tasks needed to keep each within `FOREST_BYTES_PER_TASK`."""
    return n_rows * estimate_row_bytes(n_terms) // FOREST_BYTES_PER_TASK + 1


def logistic_weights(logistic: Classifier, features: TfidfFeatures) -> DataFrame:
    """Return each term's coefficient per TF-IDF unit; positive values favor the positive class."""
    return features.table(weight=logistic.model.coefficients.toArray()).select(
        "term", "doc_freq", "weight", F.lit(logistic.model.intercept).alias("intercept")
    )


def top_contributing_terms(
    logistic: Classifier,
    features: TfidfFeatures,
    vectors: DataFrame,
    key: str,
    n: int = 3,
) -> DataFrame:
    """Return the top `n` terms of each featurized document by absolute log-odds contribution.

    A document's `margin` is the sum of all its contributions plus the intercept. Terms are ranked
    within each row, so no shuffle is needed.
    """
    weights = Vectors.dense(logistic.model.coefficients.toArray())
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="features", outputCol="contributions"
    )
    entries = F.zip_with(
        vector_values("contributions"),
        vector_indices("contributions"),
        lambda value, index: F.struct(-F.abs(value), index, value),
    )
    top_entries = F.posexplode(F.slice(F.sort_array(entries), 1, n)).alias(
        "position", "entry"
    )
    top_terms = (
        scaler.transform(vectors)
        .select(key, top_entries)
        .select(key, F.col("position") + 1, "entry.*")
        .toDF(key, "place", "sort_key", "term_index", "contribution")
    )
    return features.name_terms(top_terms).select(key, "place", "term", "contribution")


def forest_importance(forest: Classifier, features: TfidfFeatures) -> DataFrame:
    """Return each term's feature importance (its share of the impurity decrease) and rank."""
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), "term"))
    return features.table(importance=forest.model.featureImportances.toArray()).select(
        "term", "doc_freq", "importance", rank.alias("place")
    )


def loss_curve(logistic: Classifier, data: Dataset) -> DataFrame:
    """Return a newly fitted model's training loss per iteration; iteration 0 is intercept-only."""
    run_summary = {
        "losses": list(logistic.losses),
        "n_documents": bigint_literal(data.n_documents),
        "positive_share": F.try_divide(
            bigint_literal(data.counts[TRAIN, POSITIVE]), bigint_literal(data.n_train)
        ),
    }
    return (
        create_literal_df(data.rows.sparkSession, [run_summary])
        .select("*", F.posexplode("losses").alias("iteration", "loss"))
        .select("iteration", "n_documents", "positive_share", "loss")
    )


def _fit(
    name: str, estimator: LogisticRegression | SparseForest, rows: DataFrame
) -> Classifier:
    model = estimator.fit(rows)
    if not model.hasSummary:
        return Classifier(name, model)
    # Drop consecutive duplicates: a failed line search repeats the loss but is not an iteration.
    losses = [loss for loss, _ in itertools.groupby(model.summary.objectiveHistory)]
    # Clear the summary. In Spark 4.1 it references the session, which is no longer serializable
    # once any code in the application has used an `Observation`. Scoring would then fail.
    model._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
    return Classifier(name, model, losses)
