"""Streaming jobs for incoming CSV exports and the change feed of new and edited reviews."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.dates import utc_date
from starsift.functions.labels import FIVE_STARS, NEGATIVE
from starsift.jobs.ingest import DEFAULT_LOAD, LoadOptions
from starsift.operators import csv_records, exploration, preparation
from starsift.operators.revisions import VERSION_ORDER, get_latest_versions
from starsift.sources import csv_files, schemas
from starsift.sources.stored import ReviewTable, StoredTable, TotalsTable
from starsift.sources.tables import FILES_PER_BATCH, file_stream_reader
from starsift.streaming.base import StreamJob, deduplicate_stream
from starsift.workspace import Scratch


class CsvLoader(StreamJob):
    """Ingests each CSV export in a landing directory once and records per-file load statistics.

    An unreadable export never fails the stream. Records from `options.set_aside` are included
    only in batch 0.
    """

    name = "loaded_reviews"
    result_schema = "file_name string, n_loaded long, n_with_body long, body_chars long"

    def __init__(
        self, spark: SparkSession, output: str, options: LoadOptions = DEFAULT_LOAD
    ):
        super().__init__(spark, output)
        self.options = options
        self.reviews = StoredTable(spark, output, self.name)
        self.quarantine = StoredTable(spark, output, "quarantined_records")
        self.ledger = TotalsTable(spark, output, "file_ledger", keys=["file_name"])

    def watch(self, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        reader = file_stream_reader(self.spark, files_per_batch)
        return csv_files.read_lines(reader, folder)

    def write(self, batch: DataFrame, version: int) -> None:
        options = replace(self.options, set_aside=None) if version else self.options
        with Scratch(self.spark, "exports") as scratch:
            reviews, rejected = options.sort(csv_files.assemble_records(batch, scratch))
            loaded = self.reviews.append(reviews, version)
            self.quarantine.append(rejected, version)
        self.ledger.append(csv_records.summarise_files(loaded), version)

    def read(self) -> DataFrame:
        return self.ledger.read()


class MonthlyVolume(StreamJob):
    """Counts reviews per month and sentiment class. Late-arriving reviews are never dropped."""

    name = "monthly_volume"
    input_schema = schemas.REVIEWS
    result_schema = "review_month date, n long, n_negative long, n_positive long"
    # The state has one row per calendar month, so it needs no watermark to stay small.
    output_mode = "complete"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.months = StoredTable(spark, output, self.name)

    def transform(self, stream: DataFrame) -> DataFrame:
        return exploration.monthly_volume(preparation.label_reviews(stream))

    def write(self, batch: DataFrame, version: int) -> None:
        self.months.replace(batch)

    def read(self) -> DataFrame:
        return self.months.read()


class LiveCorpus(StreamJob):
    """Keeps the labelled, cleaned corpus in sync with the review feed."""

    name = "live_corpus"
    input_schema = schemas.REVIEW_FEED
    result_schema = "review_id long, change_id long, asin string, sentiment_label int, cleaned_text string"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.corpus = ReviewTable(spark, output, self.name)

    def transform(self, stream: DataFrame) -> DataFrame:
        # Keep an unusable version as a null-text tombstone, so a late older one cannot replace it.
        cleaned_text = F.when(preparation.is_document(), preparation.cleaned_review())
        return stream.select(
            "review_id",
            *VERSION_ORDER,
            "asin",
            FIVE_STARS.label(F.col("overall")).alias("sentiment_label"),
            cleaned_text.alias("cleaned_text"),
        )

    def write(self, batch: DataFrame, version: int) -> None:
        self.corpus.append(batch, version)

    def read(self) -> DataFrame:
        return (
            self.corpus.read()
            .filter(F.col("cleaned_text").isNotNull())
            .drop("posted_at")
        )


class ProductRatings(StreamJob):
    """Maintains review counts and mean rating per product, retracting superseded versions.

    A narrow table tracks each review's contribution. Each batch looks up only its own reviews
    there and adds the delta to the totals, so no product needs a full recomputation.
    """

    name = "product_ratings"
    input_schema = schemas.REVIEW_FEED
    result_schema = "asin string, review_count long, n_negative long, n_positive long, avg_rating double"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.contributions = ReviewTable(spark, output, "rating_contributions")
        self.totals = TotalsTable(spark, output, self.name, keys=["asin"])

    def transform(self, stream: DataFrame) -> DataFrame:
        asin_if_labelled = F.when(preparation.is_labelled(), F.col("asin"))
        return stream.select(
            "review_id", *VERSION_ORDER, asin_if_labelled.alias("asin"), "overall"
        )

    def write(self, batch: DataFrame, version: int) -> None:
        incoming = self.contributions.append(batch, version)
        before = self.contributions.find(incoming, before=version)
        after = get_latest_versions(before.unionByName(incoming))
        self.totals.append(
            self._amounts(after, 1).unionByName(self._amounts(before, -1)), version
        )

    def read(self) -> DataFrame:
        review_count = F.col("review_count")
        return self.totals.read().select(
            "asin",
            review_count,
            "n_negative",
            (review_count - F.col("n_negative")).alias("n_positive"),
            (F.col("rating_sum") / review_count).alias("avg_rating"),
        )

    @staticmethod
    def _amounts(contributions: DataFrame, sign: int) -> DataFrame:
        rating = F.col("overall").cast("bigint")
        return contributions.filter(F.col("asin").isNotNull()).select(
            "asin",
            F.lit(sign).alias("review_count"),
            F.when(FIVE_STARS.label(rating) == NEGATIVE, sign)
            .otherwise(0)
            .alias("n_negative"),
            (rating * sign).alias("rating_sum"),
        )


class RollingNegativeShare(StreamJob):
    """Tracks each product's share of negative review events in sliding windows.

    A new window starts at every UTC midnight.
    """

    name = "rolling_negative_share"
    input_schema = schemas.REVIEW_FEED
    result_schema = (
        "asin string, window_start date, n long, n_negative long, negative_share double"
    )
    output_mode = "update"
    remembers_every_key = True

    def __init__(self, spark: SparkSession, output: str, days: int = 7):
        super().__init__(spark, output)
        self.days = days
        self.windows = TotalsTable(
            spark, output, self.name, keys=["asin", "window_start"]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        labelled = preparation.label_reviews(
            stream.dropna(subset=["asin", "posted_at"])
        )
        events = labelled.select("change_id", "asin", "posted_at", "sentiment_label")
        return deduplicate_stream(events, "change_id")

    def write(self, batch: DataFrame, version: int) -> None:
        counts = batch.groupBy(
            "asin", F.window("posted_at", f"{self.days} days", "1 day")
        ).agg(*exploration.class_count_aggs())
        window_start = utc_date("window.start").alias("window_start")
        self.windows.append(
            counts.select("asin", window_start, "n", "n_negative"), version
        )

    def read(self) -> DataFrame:
        return self.windows.read().withColumn(
            "negative_share", F.col("n_negative") / F.col("n")
        )
