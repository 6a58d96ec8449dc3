"""Helpers for building report rows from expressions and literals."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression that emits one row per mapping.

    Each mapping pairs column names with expressions or literals. Every row is emitted, so reports
    also include categories with no matching input.
    """
    structs = [
        F.struct(*(F.lit(expr).alias(name) for name, expr in row.items()))
        for row in rows
    ]
    return F.inline(F.array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame of literals. Unlike `createDataFrame`, it needs no Python worker."""
    return spark.range(1, numPartitions=1).select(explode_rows(rows))


def bigint_literal(count: int) -> Column:
    """Return a count as a `bigint` literal so that its type does not depend on its magnitude."""
    return F.lit(count).cast("bigint")
