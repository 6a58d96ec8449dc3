"""Readers for the input tables, each a file or directory at `<data_dir>/<name>.parquet`."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starsift.sources import files, schemas

FILES_PER_BATCH = 10_000
MAX_STOP_WORDS = 100_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, glob-escaped for Spark readers."""
    return files.escape_glob(files.join(data_dir, f"{name}.parquet"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table into at least one partition per core, for expensive per-row work.

    The table is shuffled only if it has fewer file splits than there are cores.
    """
    df = read_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of existing and newly arriving files."""
    return stream_parquet(
        spark, files.join(data_dir, f"{name}.parquet"), schemas.TABLE_SCHEMAS[name]
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with the given schema."""
    # File streams require a directory or glob; empty braces turn a file path into a glob.
    pattern = files.escape_glob(path) + ("{}" if files.is_file(spark, path) else "")
    return file_stream_reader(spark, files_per_batch).schema(schema).parquet(pattern)


def file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a stream reader that processes each file once, regardless of its age."""
    # By default Spark skips a file that is a week older than the newest one it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Collect the stop words to the driver. They are configuration, inlined in the query plan."""
    rows = read_table(spark, data_dir, "stop_words").take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"A stop list may hold at most {MAX_STOP_WORDS:,} words")
    return [row.word for row in rows]


def reviews_from_rows(
    spark: SparkSession, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a typed reviews DataFrame from tuples in column order or dicts keyed by column."""
    return spark.createDataFrame(list(rows), schemas.REVIEWS)
