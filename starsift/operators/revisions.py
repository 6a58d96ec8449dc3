"""Deduplicate edited and redelivered reviews to their latest version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The latest version has the greatest `posted_at`; ties are broken by the greater `change_id`.
VERSION_ORDER = ("posted_at", "change_id")

_ALL_PARTITIONS = 2**31 - 1


def get_latest_versions(
    versions: DataFrame,
    key: str = "review_id",
    order_cols: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Return the latest row per key by `order_cols`, treating nulls as oldest.

    Spark keeps only each task's top row per key before the shuffle, so a review with many versions
    or duplicates does not cause skew.
    """
    newest_first = Window.partitionBy(key).orderBy(*map(F.desc_nulls_last, order_cols))
    ranked = versions.withColumn("_age", F.row_number().over(newest_first))
    return ranked.filter(F.col("_age") == 1).drop("_age")


def get_effective_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest change per review, unless `base` has the same or a newer version.

    Only the id and version columns of `base` are read.
    """
    latest = get_latest_versions(changes)
    stale = base.join(
        _select_candidate_versions(latest),
        _review_id_matches() & ~_candidate_is_newer(),
        "left_semi",
    )
    return latest.join(stale.select("review_id"), "review_id", "left_anti")


def apply_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into `base`, which has one row per review, keeping the latest versions.

    The text columns of `base` are read once. They are shuffled at most once, and not at all if the
    set of changed ids is small enough for Spark to broadcast.
    """
    candidates = _select_candidate_versions(get_latest_versions(changes))
    unchanged = base.join(
        candidates, _review_id_matches() & _candidate_is_newer(), "left_anti"
    )
    # Spark 4.1 assumes a union of two inputs partitioned by id is also partitioned by id, but may
    # not execute it that way, which breaks downstream joins. This coalesce merges no partitions;
    # it only hides the output partitioning from the planner.
    changed = get_effective_changes(base, changes).coalesce(_ALL_PARTITIONS)
    return unchanged.unionByName(changed)


def as_initial_versions(reviews: DataFrame) -> DataFrame:
    """Add null version columns so that any feed row supersedes these reviews."""
    return reviews.withColumns(
        {
            "change_id": F.lit(None).cast("bigint"),
            "posted_at": F.lit(None).cast("timestamp"),
        }
    )


def get_new_reviews(feed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the latest version of each feed review that is not in `reviews`."""
    return get_latest_versions(feed).join(
        reviews.select("review_id"), "review_id", "left_anti"
    )


def _select_candidate_versions(versions: DataFrame) -> DataFrame:
    return versions.select("review_id", F.struct(*VERSION_ORDER)).toDF(
        "offered_id", "offered"
    )


def _review_id_matches() -> Column:
    return F.col("review_id") == F.col("offered_id")


def _candidate_is_newer() -> Column:
    # Structs compare field by field with nulls first, which matches the version ordering.
    return F.struct(*VERSION_ORDER) < F.col("offered")
