"""Order statistics without a global sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_BINS = 4096


def kth_largest(df: DataFrame, column: str, k: int) -> float | None:
    """Return the exact `k`-th largest value (1-based), or None if there are fewer than `k` values.

    Values must be finite. Each pass builds a histogram and narrows the search to the bin that
    contains the target.
    """
    if k < 1:
        raise ValueError(f"k counts from 1, and cannot be {k}")
    value = F.col(column)
    agg_exprs = F.min(value), F.max(value), F.count(value)
    low, high, n_values = df.agg(*agg_exprs).first()
    if k > n_values:
        return None
    while low < high:
        bin_id = F.floor((value - low) / (high - low) * N_BINS)
        bins = (
            df.filter(value.between(low, high))
            .groupBy(bin_id)
            .agg(*agg_exprs)
            .collect()
        )
        for _, low, high, n_values in sorted(bins, reverse=True):
            if k <= n_values:
                break
            k -= n_values
    return low
