"""Sketch-based approximate aggregates that use fixed memory and avoid shuffling rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SKETCHING_TASKS = 20_000

# 2**14 registers give a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error of an estimated quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4_000


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce to at most `MAX_SKETCHING_TASKS` partitions.

    Every task sends a sketch of up to a few hundred kilobytes to a single merge task. With one
    task per file split, the merge would take longer than the scan on a very large table.
    """
    return df.coalesce(MAX_SKETCHING_TASKS)


def approx_distinct(column: Column) -> Column:
    """Build an aggregate that estimates the number of distinct non-null values."""
    # Hash the values first because the HLL sketch ignores empty strings.
    hashed = F.when(column.isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _DISTINCT_SKETCH_BITS))


def approx_quantiles(column: Column, probs: Sequence[float]) -> Column:
    """Build an aggregate that estimates the quantiles at `probs`, without interpolation."""
    # A single SQL expression takes one JVM call, rather than several for each of hundreds of
    # probabilities.
    prob_array = F.expr(f"array({', '.join(f'{prob}D' for prob in probs)})")
    return F.percentile_approx(column, prob_array, _QUANTILE_ACCURACY)
