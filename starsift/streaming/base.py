"""Base class for streaming jobs: a checkpoint beside the tables, and one version per batch."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starsift.sources import files
from starsift.sources.tables import FILES_PER_BATCH, stream_parquet

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that maintains tables in an output directory.

    When restarted on the same directory, it resumes from its checkpoint. Spark replays the
    in-flight batch with the same rows and version, which stored tables handle idempotently.
    """

    name: str
    input_schema: StructType
    result_schema: str
    output_mode = "append"
    # Unbounded per-key state would outgrow the heap, so jobs that set this flag use RocksDB
    # unless the session already configures a state store.
    remembers_every_key = False

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    def watch(self, folder: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream this job's input from a directory. Files must be added atomically."""
        return stream_parquet(self.spark, folder, self.input_schema, files_per_batch)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def write(self, batch: DataFrame, version: int) -> None:
        """Write one micro-batch of the transformed stream to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's result from the stored tables."""

    def result(self) -> DataFrame:
        """Return the result so far, empty before the first batch. Safe while the stream runs."""
        try:
            return self.read()
        except FileNotFoundError:
            return self.spark.createDataFrame([], self.result_schema)

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval` (e.g. `1 minute`), or else `availableNow`."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", files.join(self.output, "checkpoints", self.name)
            )
            .trigger(**trigger)
            .foreachBatch(self.write)
        )
        # A streaming query copies the session configuration when it starts.
        with _with_default_settings(
            self.spark, _ROCKSDB_STATE_SETTINGS if self.remembers_every_key else {}
        ):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all pending input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per key, in the batch where it first appears. Requires `update` output mode.

    Unlike `dropDuplicates`, an aggregation combines duplicates map-side before the shuffle, so a
    hot key cannot overload one task. Duplicates may arrive arbitrarily late, so there is no
    watermark: the state keeps one narrow row per key.
    """
    value_columns = [name for name in stream.columns if name != key]
    # In a streaming query this is the batch start time, which is preserved on replay.
    timestamped = stream.withColumn("batch_time", F.current_timestamp())
    return (
        timestamped.groupBy(key)
        .agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            *(F.first(name).alias(name) for name in value_columns),
        )
        .filter("is_new")
        .drop("is_new")
    )


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
