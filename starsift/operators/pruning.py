"""Pushdown filters that enable file and page skipping on tables sorted by ID."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64
_N_BINS = 4096


def build_id_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate of at most `MAX_RANGES` ranges that covers every ID in `df`.

    Unlike a join, the predicate can be pushed down to a Parquet scan. It excludes only the widest
    gaps between IDs, so it may also match IDs that are not in `df`.
    """
    id_col = F.col(column)
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return F.lit(False)
    bin_index = F.shiftright(id_col, ((max_id - min_id) // _N_BINS).bit_length())
    bin_bounds = df.groupBy(bin_index).agg(F.min(id_col), F.max(id_col))
    bins = sorted(row[1:] for row in bin_bounds.collect())
    gaps = [
        (left[1], right[0]) for left, right in pairwise(bins) if right[0] > left[1] + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_RANGES - 1]
    )
    boundaries = [
        min_id,
        *(boundary for gap in widest_gaps for boundary in gap),
        max_id,
    ]
    return reduce(
        lambda a, b: a | b, map(id_col.between, boundaries[::2], boundaries[1::2])
    )
