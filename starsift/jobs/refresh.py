"""Incremental refresh of review predictions and the product sentiment report."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import text
from starsift.functions.numbers import round_even
from starsift.models.sentiment import ModelRegistry, SentimentModel
from starsift.operators import revisions
from starsift.sources import files
from starsift.sources.stored import ReviewTable, TotalsTable, store
from starsift.workspace import Scratch

log = logging.getLogger(__name__)

# Decimal sums are exact, so an update retracts precisely what the previous version added.
_EXACT_DECIMAL_TYPE = "decimal(38, 24)"


class ProductReport:
    """Scores each review version once, rated or not, and applies the delta to product totals.

    `review_predictions` has one row per current review. Its `score` is null if the text is empty
    after cleaning; the row still prevents a stale version from being applied. `product_sentiment`
    holds the report. The report pins a copy of whichever model is active at its first use.

    Each step is a single atomic write, so an interrupted refresh leaves all tables readable and the
    next run completes it. The feed may be batched arbitrarily, arrive out of order or be replayed.
    """

    def __init__(self, spark: SparkSession, output: str, models: ModelRegistry):
        self.spark = spark
        self.output = output
        self.models = models
        self.predictions = ReviewTable(spark, output, "review_predictions")
        self.totals = TotalsTable(spark, output, "product_totals", keys=["asin"])

    def start_from(self, reviews: DataFrame) -> None:
        """Score reviews with unique ids as the initial load, unless predictions already exist."""
        if not self.predictions.live_parts():
            self.predictions.replace(
                self._score(revisions.as_initial_versions(reviews))
            )

    def refresh(self, feed: DataFrame) -> DataFrame:
        """Score the new and updated reviews in the feed, then write and return the report."""
        self._total_last_changes()
        with Scratch(self.spark, "refresh") as scratch:
            existing = (
                self.predictions.read()
                if self.predictions.live_parts()
                else feed.limit(0)
            )
            changes = scratch.store(revisions.get_effective_changes(existing, feed))
            log.info("Scoring %d new or edited reviews", changes.count())
            self.predictions.append(self._score(changes))
        self._total_last_changes()

        review_count = F.col("review_count")
        report = self.totals.read().select(
            "asin",
            review_count,
            "n_from_feed",
            (F.col("score_sum").cast("double") / review_count).alias("avg_probability"),
            round_even(F.col("n_positive") / review_count).alias(
                "avg_predicted_sentiment"
            ),
            round_even(F.try_divide("rating_sum", "n_rated")).alias("avg_rating"),
        )
        return store(report, self.output, "product_sentiment")

    @cached_property
    def _model(self) -> SentimentModel:
        pinned_registry = ModelRegistry(
            self.spark, files.join(self.output, "product_report")
        )
        if not pinned_registry.live_parts():
            pinned_registry.publish(self.models.load())
        return pinned_registry.load()

    def _score(self, versions: DataFrame) -> DataFrame:
        base_cols = ["review_id", *revisions.VERSION_ORDER, "asin", "overall"]
        texts = versions.select(*base_cols, text.full_review().alias("text"))
        texts = texts.withColumn("has_text", text.has_letters(F.col("text")))
        has_text = F.col("has_text")
        outputs = (
            F.when(has_text, F.col(name)).alias(name)
            for name in ("score", "prediction")
        )
        return self._model.score(texts, "text", clean=True, bulk=True).select(
            *base_cols, *outputs
        )

    def _total_last_changes(self) -> None:
        """Apply the latest version of the predictions to the totals, unless already applied."""
        version = self.totals.next_version()
        if version == self.predictions.next_version():
            return
        after = self.predictions.last_changes()
        before = self.predictions.find(after, before=version)
        self.totals.append(
            _amounts(after, 1).unionByName(_amounts(before, -1)), version
        )


def _amounts(predictions: DataFrame, sign: int) -> DataFrame:
    counts = {
        "review_count": F.lit(1),
        "n_from_feed": F.col("change_id").isNotNull(),
        "n_positive": F.col("prediction"),
        "n_rated": F.col("overall").isNotNull(),
        "rating_sum": F.zeroifnull("overall"),
    }
    return predictions.dropna(subset=["asin", "score"]).select(
        "asin",
        *((count.cast("bigint") * sign).alias(name) for name, count in counts.items()),
        (F.col("score") * sign).cast(_EXACT_DECIMAL_TYPE).alias("score_sum"),
    )
