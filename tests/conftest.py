import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from starsift.jobs.train import train_and_publish
from starsift.models.sentiment import ModelRegistry
from starsift.plans import inputs
from starsift.sources.schemas import TABLE_SCHEMAS
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a negative, fractional-hour UTC offset to expose time zone dependencies.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample of about 4,000 reviews, enough to train the models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def scattered_dir(small_dir, tmp_path_factory):
    """Shuffle each table and split it across files to exercise merging of partial results."""
    output_dir = tmp_path_factory.mktemp("scattered")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(Path(small_dir, f"{name}.parquet"))
        permutation = np.random.default_rng(0).permutation(len(table))
        (output_dir / f"{name}.parquet").mkdir()
        for part, indices in enumerate(np.array_split(permutation, 7)):
            pq.write_table(
                table.take(indices), output_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(output_dir)


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def training_output(tmp_path_factory):
    return str(tmp_path_factory.mktemp("training"))


@pytest.fixture(scope="session")
def comparison(spark, sample_dir, training_output):
    """Train once on the sample and share the result across read-only tests."""
    return train_and_publish(
        *inputs.load_corpus_and_rules(spark, sample_dir), training_output
    )


@pytest.fixture(scope="session")
def registry(spark, comparison, training_output):
    return ModelRegistry(spark, training_output)
