"""An end-to-end sentiment model and the registry that publishes it for serving."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.concurrency import map_concurrently
from starsift.functions.labels import predicted_label
from starsift.functions.text import (
    clean_text,
    null_to_empty,
    split_words,
    tokenize,
    normalize_for_tokenization,
)
from starsift.models.classifiers import Classifier, TrainingSettings
from starsift.models.dataset import Dataset, text_hash
from starsift.models.features import TfidfFeatures
from starsift.operators.insights import with_sentiment_and_confidence
from starsift.sources import files
from starsift.sources.stored import Part, VersionedFolder

_SETTINGS_FILE = "training.json"


@dataclass(frozen=True)
class SentimentModel:
    """A classifier bundled with its features, training settings and training data provenance."""

    features: TfidfFeatures
    classifier: Classifier
    settings: TrainingSettings
    trained_on: DataFrame

    @classmethod
    def of(
        cls, data: Dataset, classifier: Classifier, settings: TrainingSettings
    ) -> "SentimentModel":
        """Build a model from a classifier and the dataset it was fitted on."""
        return cls(data.features, classifier, settings, data.trained_on())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SentimentModel":
        """Load a model written by `save`."""
        trained_on_path = files.escape_glob(files.join(folder, "trained_on"))
        return cls(
            TfidfFeatures.load(spark, files.join(folder, "features")),
            Classifier.load(spark, files.join(folder, "classifier")),
            TrainingSettings(
                **json.loads(files.read_text(spark, files.join(folder, _SETTINGS_FILE)))
            ),
            spark.read.schema("review_id long, text_hash long").parquet(
                trained_on_path
            ),
        )

    def save(self, folder: str) -> None:
        """Write the model to a new folder."""
        spark = self.features.spark
        writers = [
            lambda: self.features.save(files.join(folder, "features")),
            lambda: self.classifier.save(spark, files.join(folder, "classifier")),
            lambda: self.trained_on.write.parquet(files.join(folder, "trained_on")),
        ]
        map_concurrently(spark, lambda write: write(), writers)
        files.write_text(
            spark, files.join(folder, _SETTINGS_FILE), json.dumps(asdict(self.settings))
        )

    def unseen(self, corpus: DataFrame) -> DataFrame:
        """Exclude documents whose `review_id` or text hash appears in the training data."""
        return (
            corpus.join(self.trained_on, "review_id", "left_anti")
            .withColumn("text_hash", text_hash())
            .join(
                self.trained_on.select("text_hash").distinct(), "text_hash", "left_anti"
            )
            .select(corpus.columns)
        )

    @property
    def name(self) -> str:
        return self.classifier.name

    def score(
        self, df: DataFrame, text_col: str, clean: bool = False, bulk: bool = False
    ) -> DataFrame:
        """Score every row of a batch or streaming DataFrame, treating null text as empty.

        Adds or overwrites `margin`, `score`, `prediction`, `sentiment` and `confidence`. If `clean`
        is set, the text is cleaned the same way as in training. Otherwise it is only lowercased
        and split, so words with attached punctuation are out of vocabulary.
        `bulk` gives the same predictions more cheaply on large tables, but drops the text column.
        """
        text = F.col(text_col)
        # Nest the input columns in a struct to avoid name collisions with MLlib's columns.
        if bulk:
            input_cols = [name for name in df.columns if name != text_col]
            row_struct = F.struct(*input_cols).alias("row")
            words = null_to_empty(text) if clean else normalize_for_tokenization(text)
            features_df = self.features.transform_batches(
                df, [row_struct], words, clean
            )
        else:
            input_cols = df.columns
            words = split_words(clean_text(text)) if clean else tokenize(text)
            nested_df = df.select(F.struct("*").alias("row"), words.alias("words"))
            features_df = self.features.transform(nested_df, F.col("words")).select(
                "row", "features"
            )
        predictions = with_sentiment_and_confidence(
            self.classifier.predict(features_df)
        )
        output_cols = predictions.columns[1:]
        passthrough_cols = [
            F.col("row")[name].alias(name)
            for name in input_cols
            if name not in output_cols
        ]
        return predictions.select(*passthrough_cols, *output_cols)

    def compare_cleaning(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add `cleaned_text`, the raw and cleaned probabilities, and whether the class changes."""
        raw_scores = self.score(df, text_col).select(
            *df.columns,
            clean_text(F.col(text_col)).alias("cleaned_text"),
            F.col("score").alias("raw_probability"),
        )
        is_flipped = predicted_label(F.col("raw_probability")) != F.col("prediction")
        return self.score(raw_scores, "cleaned_text").select(
            *raw_scores.columns,
            F.col("score").alias("clean_probability"),
            is_flipped.alias("flipped"),
        )


class ModelRegistry(VersionedFolder):
    """Versioned models in an output folder. The most recently published version is active."""

    _loaded: tuple[Part, SentimentModel] | None = None

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, "model")

    def publish(self, model: SentimentModel) -> int:
        """Save a model and return its version. It becomes active only once fully written."""
        with self.new_part(0, self.next_version()) as part:
            model.save(part.path)
        return part.last

    def in_service(self) -> tuple[int, SentimentModel]:
        """Return the active version and model, caching the model until it changes."""
        part = self.newest_part()
        if self._loaded is None or self._loaded[0] != part:
            self._loaded = part, SentimentModel.load(self.spark, part.path)
        return part.last, self._loaded[1]

    def load(self) -> SentimentModel:
        """Return the active model."""
        return self.in_service()[1]
