"""Validation and type casting for CSV records in review exports.

`split_records` splits each `csv_text` into fields once. The `bind_*` functions then map fields to
schema columns, and the remaining operators take these bound records as input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from starsift.functions import csv, text
from starsift.operators.joins import Lookup
from starsift.sources.schemas import REVIEWS

_BINDING_COLUMNS = ("positions", "n_expected", "is_header")


def split_records(records: DataFrame) -> DataFrame:
    """Add `fields` (quotes preserved) and `n_fields`. Both are null for unparseable records.

    `csv_text` is kept only for unparseable records, since it can otherwise be rebuilt from `fields`.
    """
    record = F.col("csv_text")
    is_parseable = text.is_non_empty(record) & csv.is_well_formed(record)
    # The generator blocks predicate pushdown, which would split the record again for each filter.
    fields = F.explode(F.array(F.when(is_parseable, csv.split_fields(record))))
    return records.withColumn("fields", fields).withColumns(
        {
            "n_fields": F.array_size("fields"),
            "csv_text": F.when(F.col("fields").isNull(), record),
        }
    )


def bind_by_position(records: DataFrame) -> DataFrame:
    """Map split fields to the ten review columns in order. A second field of `asin` marks a header."""
    is_header = F.get("fields", 1).isin("asin", '"asin"')
    binding = F.lit(list(range(len(REVIEWS)))), F.lit(len(REVIEWS)), is_header
    return records.withColumns(dict(zip(_BINDING_COLUMNS, binding)))


def bind_by_header(records: DataFrame) -> DataFrame:
    """Map split fields to review columns using each file's first line. Scans the input twice.

    Matching ignores case, whitespace and underscores, and a blank name maps to `review_id`. Unknown
    columns are ignored. If a header matches no review column, the entire file is rejected.
    """
    header_names = F.transform("fields", _normalise_column_name)
    expected_names = (name.replace("_", "") for name in REVIEWS.names)
    positions = F.array(*(F.array_position("names", name) for name in expected_names))
    has_review_column = F.array_max(F.slice("positions", 2, len(REVIEWS))) >= 0
    headers = (
        records.filter(F.col("line_no") == 1)
        .select(
            "file_name", F.col("fields").alias("header"), header_names.alias("names")
        )
        .withColumn(
            "positions", F.transform(positions, lambda pos: (pos - 1).cast("int"))
        )
        .withColumn("n_expected", F.when(has_review_column, F.size("header")))
        .drop("names")
    )
    bound_df = Lookup.of(headers).join_to(records, "file_name", "left")
    return bound_df.withColumn("is_header", F.col("fields") == F.col("header")).drop(
        "header"
    )


def rejected_records(bound_df: DataFrame) -> DataFrame:
    """Return invalid records with their raw text, `n_fields` if known, and a rejection `reason`."""
    n_fields = F.col("n_fields")
    n_expected = F.col("n_expected")
    reason = (
        F.when(~text.is_non_empty(F.col("csv_text")), "empty")
        .when(n_fields.isNull(), "bad_quotes")
        .when(n_expected.isNull(), "no_header")
        .when(n_fields < n_expected, "too_few_fields")
        .otherwise("too_many_fields")
    )
    return (
        bound_df.filter(~F.coalesce(n_fields == n_expected, F.lit(False)))
        .withColumn("csv_text", F.coalesce("csv_text", F.array_join("fields", ",")))
        .withColumn("reason", reason)
        .drop("fields", *_BINDING_COLUMNS)
    )


def parse_reviews(bound_df: DataFrame) -> DataFrame:
    """Parse valid records into the review schema, followed by the remaining input columns.

    Header rows are skipped. Empty or missing fields and non-integer numeric values become null.
    """
    review_cols = (
        _cast_field(F.get("fields", F.col("positions")[index]), schema_field)
        for index, schema_field in enumerate(REVIEWS)
    )
    passthrough_cols = bound_df.drop(
        "csv_text", "fields", "n_fields", *_BINDING_COLUMNS
    ).columns
    return _data_records(bound_df).select(*review_cols, *passthrough_cols)


def infer_types(bound_df: DataFrame) -> DataFrame:
    """Infer the narrowest data type for each file and field, and include the supporting counts."""
    value = F.col("value")
    field_values = (
        _data_records(bound_df)
        .select("file_name", F.posexplode_outer("fields").alias("position", "field"))
        .withColumn("value", csv.unquote(F.col("field")))
        .withColumn("is_whole", value.rlike(r"\A-?\d++\z"))
    )
    is_integer = F.col("is_whole")
    type_counts = field_values.groupBy(
        "file_name", (F.col("position") + 1).alias("field_no")
    ).agg(
        F.count(value).alias("n_filled"),
        F.count_if(value.isNull()).alias("n_null"),
        F.count_if(is_integer).alias("n_whole"),
        F.count_if(value.rlike(r"\A-?\d++\.\d++\z")).alias("n_decimal"),
        F.count(F.when(is_integer, value.try_cast("bigint"))).alias("n_bigint"),
        F.count(F.when(is_integer, value.try_cast("int"))).alias("n_int"),
    )
    n_non_null = F.col("n_filled")
    n_text = n_non_null - F.col("n_whole") - F.col("n_decimal")
    inferred_type = (
        F.when((n_text > 0) | (n_non_null == 0), "string")
        .when(F.col("n_bigint") < n_non_null, "double")
        .when(F.col("n_int") < n_non_null, "bigint")
        .otherwise("int")
    )
    return type_counts.select(
        "file_name",
        "field_no",
        inferred_type.alias("inferred_type"),
        "n_null",
        "n_whole",
        "n_decimal",
        n_text.alias("n_text"),
    )


def summarise_files(reviews: DataFrame) -> DataFrame:
    """Count the loaded reviews, reviews with a body, and total body characters per file."""
    return reviews.groupBy("file_name").agg(
        F.count("*").alias("n_loaded"),
        F.count("review_text").alias("n_with_body"),
        F.sum(F.length(text.null_to_empty(F.col("review_text")))).alias("body_chars"),
    )


def _data_records(bound_df: DataFrame) -> DataFrame:
    """Filter out rejected records and header rows."""
    return bound_df.filter(
        (F.col("n_fields") == F.col("n_expected")) & ~F.col("is_header")
    )


def _normalise_column_name(field: Column) -> Column:
    name = F.lower(F.regexp_replace(field, r'["_\s]', ""))
    return F.when(name == "", "reviewid").otherwise(name)


def _cast_field(field: Column, schema_field: StructField) -> Column:
    value = csv.unquote(field)
    if schema_field.dataType != StringType():
        value = csv.parse_integer(value, schema_field.dataType)
    return value.alias(schema_field.name)
