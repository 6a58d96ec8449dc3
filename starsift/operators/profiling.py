"""Profile a raw review table: size, schema, sample rows and format violations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions import dates
from starsift.functions.rows import explode_rows
from starsift.functions.votes import parse_votes

_PRODUCT_ID_PATTERN = r"\A[A-Z0-9]{10}\z"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and null and empty counts, in a single scan."""
    dtypes = df.dtypes
    positional_df = df.toDF(*(f"c{index}" for index in range(len(dtypes))))
    missing_count_aggs = [
        F.struct(
            F.count_if(F.col(name).isNull()).alias("n_null"),
            F.count_if(F.col(name) == "" if dtype == "string" else F.lit(False)).alias(
                "n_empty"
            ),
        ).alias(name)
        for name, dtype in positional_df.dtypes
    ]
    return positional_df.agg(F.count("*").alias("n_rows"), *missing_count_aggs).select(
        explode_rows(
            {
                "column_name": name,
                "column_no": index + 1,
                "data_type": dtype,
                "n_rows": F.col("n_rows"),
                "n_columns": len(dtypes),
                "n_null": F.col(f"c{index}.n_null"),
                "n_empty": F.col(f"c{index}.n_empty"),
            }
            for index, (name, dtype) in enumerate(dtypes)
        )
    )


def preview(df: DataFrame, n: int = 10, key: str = "review_id") -> DataFrame:
    """Return the first `n` rows ordered by `key`, regardless of file layout.

    The upper bound is computed first from the key column alone. Parquet statistics then let the
    second scan skip nearly all the data in the wide columns.
    """
    (max_key,) = df.select(key).orderBy(key).limit(n).agg(F.max(key)).first()
    return (
        df.filter(F.col(key).isNull() | (F.col(key) <= max_key)).orderBy(key).limit(n)
    )


def run_format_checks(reviews: DataFrame) -> DataFrame:
    """Return one row per format rule with its checked and failed counts, in a single scan."""
    rules = _format_rules()
    results = reviews.select(
        "review_id", *(check.alias(rule) for rule, check in rules.items())
    )
    return results.agg(
        explode_rows(
            {
                "rule_name": rule,
                "n_checked": F.count(rule),
                "n_failed": F.count_if(~F.col(rule)),
                "first_review_id": F.min(F.when(~F.col(rule), F.col("review_id"))),
            }
            for rule in rules
        )
    )


def _format_rules() -> dict[str, Column]:
    """Map each rule name to its pass condition, which is null where the rule does not apply."""
    helpful, review_time, epoch_seconds = map(
        F.col, ("helpful", "review_time", "unix_review_time")
    )
    parsed_date = dates.parse_date(review_time)
    epoch_date = dates.date_from_epoch(epoch_seconds)
    return {
        "asin_format": F.col("asin").rlike(_PRODUCT_ID_PATTERN),
        "rating_range": F.col("overall").between(1, 5),
        "helpful_format": F.when(helpful.isNotNull(), parse_votes(helpful).isNotNull()),
        "date_format": F.when(review_time.isNotNull(), parsed_date.isNotNull()),
        "epoch_range": epoch_seconds.between(
            dates.MIN_EPOCH_SECONDS, dates.MAX_EPOCH_SECONDS
        ),
        "dates_agree": parsed_date == epoch_date,
    }
