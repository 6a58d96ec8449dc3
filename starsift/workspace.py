"""Shared storage for intermediate results, so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from starsift.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    Only local sessions may leave it unset; they get a temporary directory that is deleted at exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starsift-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, truncating the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage like `cut_lineage`, using Parquet for compactness and column pruning."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, prefix))


class Scratch:
    """A temporary directory under the checkpoint directory, deleted when the `with` block exits."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        fs, hadoop_path = files.get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def new_path(self) -> str:
        """Return a unique path under this directory."""
        return files.join(self._folder, uuid.uuid4().hex)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` in this directory. The result is valid until the block exits."""
        return _write_and_read(rows, self.new_path())


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(files.escape_glob(path))
