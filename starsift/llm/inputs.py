"""Readers for the corpus tables in a data directory and for tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.bpe import BytePairCodec
from starsift.sources import files
from starsift.sources.tables import table_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# A Parquet file up to this size may be a single row group, which cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. If it is a single small file, repartition it to use all cores."""
    df = spark.read.parquet(table_path(data_dir, name))
    path = files.join(data_dir, f"{name}.parquet")
    if (
        files.is_file(spark, path)
        and files.get_size_bytes(spark, path) <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return table(spark, data_dir, "documents")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `item_id` and `text` of benchmark items that must be excluded from training."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `doc_id` and `wanted`, which flags high-quality documents not labelled as toxic."""
    is_wanted = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.select("doc_id", is_wanted.alias("wanted"))


def tokenizer(file_name: str, folder: str | None = None) -> BytePairCodec:
    """Load a tokenizer file from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return BytePairCodec.from_file(
        Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], file_name)
    )
