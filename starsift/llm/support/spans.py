"""Text spans represented as half-open intervals, [start, end)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.support.documents import ROW_KEY


def merge_spans(intervals: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Merge overlapping or adjacent intervals into `spans` and compute `agg_exprs` per `ROW_KEY`.

    The `start` and `end` values are sorted independently. A gap occurs wherever a start exceeds
    the previous end.
    """
    starts, ends = F.col("starts"), F.col("ends")
    span_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
    )
    span_ends = F.filter(
        ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
    )
    spans = F.zip_with(
        span_starts, span_ends, lambda a, b: F.struct(a.alias("start"), b.alias("end"))
    )
    return (
        intervals.groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("ranges"), *agg_exprs)
        .withColumns(
            {"starts": F.sort_array("ranges.start"), "ends": F.sort_array("ranges.end")}
        )
        .withColumn("spans", spans)
        .drop("ranges", "starts", "ends")
    )
