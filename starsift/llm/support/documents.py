"""Helpers for building document row keys and joining results back to the input rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.operators.joins import Lookup
from starsift.workspace import materialize_to_parquet

# Identifies rows even when `doc_id` is null or duplicated. Only rows with the same id and text
# share a key.
ROW_KEY = ["row_id", "row_hash"]

ASCII_SPACE = " \t\n\v\f\r"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text(name: str = "text") -> Column:
    """Return the text column, replacing null with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_bytes(name: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return text(name).cast("binary").alias("text")


def lower_ascii(value: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(value) == F.length(value)
    return F.when(is_ascii, F.lower(value)).otherwise(
        F.translate(value, _UPPER_CASE, _UPPER_CASE.lower())
    )


def bind_once(value: Column, expression: Callable[[Column], Column]) -> Column:
    """Apply `expression` to `value`, evaluating `value` only once even if it is used in a loop.

    A separate column is not enough, because filter pushdown inlines its definition at every use.
    """
    return F.transform(F.array(value), expression)[0]


def row_key() -> list[Column]:
    """Return the non-null `ROW_KEY` columns. `row_id` is `doc_id`, or 0 if that is null."""
    return [
        F.coalesce(doc_id(), F.lit(0)).alias("row_id"),
        F.xxhash64(doc_id(), text()).alias("row_hash"),
    ]


def join_results(docs: DataFrame, results: DataFrame, purpose: str) -> DataFrame:
    """Wrap each input row in a `doc` struct and left join `results` on `ROW_KEY`.

    `results` must have at most one row per key. It is materialized eagerly to the shared directory.
    If it is small enough to broadcast, the document texts are not shuffled.
    """
    lookup = Lookup.measure(materialize_to_parquet(results, purpose))
    wrapped = docs.select(F.struct("*").alias("doc"), *row_key())
    return wrapped.join(lookup.hinted(), ROW_KEY, "left")


def unwrap(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the `doc` struct. `extra_cols` replace columns of the same name or are appended."""
    columns = [
        (
            extra_cols.pop(name.lower()).alias(name.lower())
            if name.lower() in extra_cols
            else F.col("doc")[name].alias(name)
        )
        for name in rows.schema["doc"].dataType.names
    ]
    return rows.select(
        *columns, *(column.alias(name) for name, column in extra_cols.items())
    )
