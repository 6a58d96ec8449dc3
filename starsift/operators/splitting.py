"""Deterministic hash-based splits.

Each row is assigned by a hash of its key and the seed. Unlike `randomSplit`, this needs no sort,
and assignments are stable across task retries, table growth and repartitioning.
The hash is MD5, so any other tool can reproduce the split.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN = "train"
TEST = "test"
REVIEW_KEY = ("review_id",)


def split_train_test(
    df: DataFrame,
    test_percent: int = 20,
    seed: int = 42,
    key: Sequence[str] = REVIEW_KEY,
) -> DataFrame:
    """Add `split_name`: `test` for about `test_percent` percent of rows, otherwise `train`."""
    if not 0 <= test_percent <= 100:
        raise ValueError(f"test_percent must lie from 0 to 100, not {test_percent}")
    split_name = F.when(
        _hash_bucket(key, seed, 100) < 100 - test_percent, TRAIN
    ).otherwise(TEST)
    return df.withColumn("split_name", split_name)


def assign_folds(
    df: DataFrame, n_folds: int = 3, seed: int = 42, key: Sequence[str] = REVIEW_KEY
) -> DataFrame:
    """Add `fold`, uniformly distributed from 1 to `n_folds`."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")
    return df.withColumn("fold", _hash_bucket(key, seed, n_folds) + 1)


def is_train() -> Column:
    """Return a predicate that matches rows in the training split."""
    return F.col("split_name") == TRAIN


def _hash_bucket(key: Sequence[str], seed: int, n_buckets: int) -> Column:
    """Hash the key and seed to a uniformly distributed integer in `[0, n_buckets)`."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), *key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % n_buckets).cast(
        "int"
    )
