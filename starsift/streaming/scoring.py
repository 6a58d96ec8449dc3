"""Streaming jobs for model inference and monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.dates import utc_hour
from starsift.models.sentiment import ModelRegistry
from starsift.operators import evaluation
from starsift.sources import schemas
from starsift.sources.stored import StoredTable, TotalsTable
from starsift.streaming.base import StreamJob, deduplicate_stream

_MICROSECONDS_PER_MINUTE = 60_000_000


class Scorer(StreamJob):
    """Scores every request and appends the predictions to a table.

    Each batch uses the currently active model, so a promotion takes effect without a restart.
    """

    name = "answers"
    input_schema = schemas.SCORE_REQUESTS
    result_schema = (
        "request_id long, received_at timestamp, sentiment string, confidence double, "
        "model_version int"
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        models: ModelRegistry,
        clean: bool = False,
    ):
        super().__init__(spark, output)
        self.models = models
        self.clean = clean
        self.answers = StoredTable(spark, output, self.name)

    def write(self, batch: DataFrame, version: int) -> None:
        model_version, model = self.models.in_service()
        requests = batch.select("request_id", "received_at", "request_text")
        scored = model.score(requests, "request_text", self.clean, bulk=True).select(
            "request_id", "received_at", "sentiment", "confidence"
        )
        self.answers.append(
            scored.withColumn("model_version", F.lit(model_version)), version
        )

    def read(self) -> DataFrame:
        return self.answers.read()


class HourlySentiment(StreamJob):
    """Aggregates deduplicated requests by the UTC hour in which they were sent.

    Reports total, late and per-class request counts, along with mean confidence.
    Requests are scored by the model that is active when the stream starts.
    """

    name = "hourly_sentiment"
    input_schema = schemas.SCORE_REQUESTS
    result_schema = (
        "hour_start timestamp, n_requests long, n_late long, n_positive long, n_negative long, "
        "avg_confidence double"
    )
    output_mode = "update"
    remembers_every_key = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        models: ModelRegistry,
        clean: bool = False,
        late_minutes: int = 10,
    ):
        super().__init__(spark, output)
        self.models = models
        self.clean = clean
        self.late_minutes = late_minutes
        self.hours = TotalsTable(spark, output, self.name, keys=["hour_start"])

    def transform(self, stream: DataFrame) -> DataFrame:
        deadline = (
            F.unix_micros("sent_at") + self.late_minutes * _MICROSECONDS_PER_MINUTE
        )
        requests = stream.select("request_id", "sent_at", "received_at", "request_text")
        scored = (
            self.models.load()
            .score(requests, "request_text", self.clean, bulk=True)
            .select(
                "request_id",
                utc_hour(F.coalesce("sent_at", "received_at")).alias("hour_start"),
                (F.unix_micros("received_at") > deadline).alias("is_late"),
                "prediction",
                "confidence",
            )
        )
        return deduplicate_stream(scored, "request_id")

    def write(self, batch: DataFrame, version: int) -> None:
        hourly_totals = batch.groupBy("hour_start").agg(
            F.count("*").alias("n_requests"),
            F.count_if("is_late").alias("n_late"),
            F.sum("prediction").alias("n_positive"),
            F.sum("confidence").alias("confidence_sum"),
        )
        self.hours.append(hourly_totals, version)

    def read(self) -> DataFrame:
        n_requests = F.col("n_requests")
        return self.hours.read().select(
            "hour_start",
            n_requests,
            "n_late",
            "n_positive",
            (n_requests - F.col("n_positive")).alias("n_negative"),
            (F.col("confidence_sum") / n_requests).alias("avg_confidence"),
        )


class ModelQuality(StreamJob):
    """Updates each model's confusion matrix, accuracy and weighted F1 as logged scores arrive."""

    name = "model_quality"
    input_schema = schemas.MODEL_SCORES
    result_schema = "model_name string, tn long, fp long, fn long, tp long, accuracy double, weighted_f1 double"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.quality = StoredTable(spark, output, self.name)

    def transform(self, stream: DataFrame) -> DataFrame:
        counts = evaluation.compute_confusion_counts(
            evaluation.predictions_from_scores(stream)
        )
        return evaluation.with_metrics(counts).select(
            *counts.columns, "accuracy", "weighted_f1"
        )

    def write(self, batch: DataFrame, version: int) -> None:
        self.quality.replace(batch)

    def read(self) -> DataFrame:
        return self.quality.read()
