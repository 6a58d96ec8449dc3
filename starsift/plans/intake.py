"""Ingestion and profiling queries for CSV records, the raw review table and the change feed."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import ingest
from starsift.operators import csv_records, profiling
from starsift.operators.dense_core import k_core
from starsift.plans import sql
from starsift.sources.schemas import REVIEWS
from starsift.sources.stored import store
from starsift.sources.tables import read_repartitioned, read_table, table_path
from starsift.workspace import new_scratch_path


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV records with their source location and rejection reason."""
    records = csv_records.split_records(read_table(spark, data_dir, "review_csv"))
    rejected = csv_records.rejected_records(csv_records.bind_by_position(records))
    quarantined = store(rejected, new_scratch_path(spark, "rejects"), "quarantine")
    return quarantined.select(
        "record_id", "file_name", "record_no", "reason", "n_fields"
    )


CSV_REJECTS_SQL = f"""{sql.WITH_CSV_FIELDS}
SELECT record_id, file_name, record_no,
       CASE WHEN coalesce(csv_text, '') = '' THEN 'empty'
            WHEN fields IS NULL THEN 'bad_quotes'
            WHEN len(fields) < 10 THEN 'too_few_fields'
            ELSE 'too_many_fields' END AS reason,
       len(fields)::INT AS n_fields
FROM records WHERE len(fields) IS DISTINCT FROM 10
"""


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types, with value counts that explain any string fallback."""
    records = csv_records.split_records(
        read_repartitioned(spark, data_dir, "review_csv")
    )
    return csv_records.infer_types(csv_records.bind_by_position(records))


CSV_INFERRED_TYPES_SQL = rf"""{sql.WITH_CSV_FIELDS},
cells AS (
    SELECT *, CASE WHEN value IS NULL THEN 'null'
                   WHEN value SIMILAR TO '-?\d+' THEN 'whole'
                   WHEN value SIMILAR TO '-?\d+\.\d+' THEN 'decimal'
                   ELSE 'text' END AS kind
    FROM (SELECT file_name, unnest(range(1, 11))::INT AS field_no, unnest(fields) AS value
          FROM data_records))
SELECT file_name, field_no,
       CASE WHEN bool_or(kind = 'text') OR bool_and(kind = 'null') THEN 'string'
            WHEN bool_or(kind = 'decimal' OR kind = 'whole' AND try_cast(value AS BIGINT) IS NULL)
                THEN 'double'
            WHEN bool_or(kind = 'whole' AND try_cast(value AS INT) IS NULL) THEN 'bigint'
            ELSE 'int' END AS inferred_type,
       count(*) FILTER (kind = 'null') AS n_null, count(*) FILTER (kind = 'whole') AS n_whole,
       count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'text') AS n_text
FROM cells GROUP BY file_name, field_no
"""


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the review table: size, stored schema and missing values per column."""
    return profiling.profile_columns(
        spark.read.parquet(table_path(data_dir, "reviews"))
    )


DATASET_OVERVIEW_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{field.name}' AS column_name, {column_no} AS column_no,
               '{field.dataType.simpleString()}' AS data_type, count(*) AS n_rows,
               {len(REVIEWS)} AS n_columns, count(*) - count({field.name}) AS n_null,
               count(*) FILTER ({field.name}::VARCHAR = '') AS n_empty
        FROM reviews""" for column_no, field in enumerate(REVIEWS, start=1)
)


def review_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten raw reviews by id, with all columns."""
    return profiling.preview(read_table(spark, data_dir, "reviews"))


REVIEW_PREVIEW_SQL = "SELECT * FROM reviews ORDER BY review_id LIMIT 10"


def review_format_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw reviews that fail each format check and report the first failing id."""
    return profiling.run_format_checks(read_table(spark, data_dir, "reviews"))


REVIEW_FORMAT_CHECKS_SQL = rf"""
WITH outcomes AS (
    SELECT review_id, asin SIMILAR TO '[A-Z0-9]{{10}}' AS asin_format,
           overall BETWEEN 1 AND 5 AS rating_range,
           CASE WHEN helpful SIMILAR TO '\[\d{{1,9}}, \d{{1,9}}\]'
                THEN regexp_extract(helpful, '\d+')::INT <= regexp_extract(helpful, ' \d+')::INT
                WHEN helpful IS NOT NULL THEN false END AS helpful_format,
           CASE WHEN review_time IS NOT NULL THEN {sql.WRITTEN_DATE} IS NOT NULL END AS date_format,
           CASE WHEN unix_review_time IS NOT NULL THEN {sql.EPOCH_DATE} IS NOT NULL
                END AS epoch_range,
           {sql.WRITTEN_DATE} = {sql.EPOCH_DATE} AS dates_agree
    FROM reviews
    UNION ALL BY NAME SELECT NULL AS review_id)
SELECT rule_name, count(passes) AS n_checked, count(*) FILTER (NOT passes) AS n_failed,
       min(review_id) FILTER (NOT passes) AS first_review_id
FROM outcomes UNPIVOT INCLUDE NULLS (passes FOR rule_name IN (COLUMNS(* EXCLUDE review_id)))
GROUP BY rule_name
"""


def merge_review_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored reviews; `change_id` identifies the retained version."""
    output_dir = new_scratch_path(spark, "merge")
    ingest.seed_current_reviews(read_table(spark, data_dir, "reviews"), output_dir)
    return ingest.merge_feed(
        read_table(spark, data_dir, "review_feed"), output_dir
    ).drop("posted_at")


MERGE_REVIEW_FEED_SQL = f"""{sql.WITH_CURRENT_FEED}
SELECT *, NULL::BIGINT AS change_id FROM reviews ANTI JOIN current_feed USING (review_id)
UNION ALL BY NAME
SELECT * EXCLUDE (posted_at, received_at) FROM current_feed
"""


def five_core_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest subset in which every product and reviewer has at least five reviews."""
    reviews = read_table(spark, data_dir, "reviews")
    return k_core(reviews.select("review_id", "asin", "reviewer_id"), k=5)


FIVE_CORE_REVIEWS_SQL = """
WITH RECURSIVE peeling AS (
    SELECT review_id, asin, reviewer_id, count(*) OVER (PARTITION BY asin) AS product_reviews,
           count(*) OVER (PARTITION BY reviewer_id) AS reviewer_reviews, count(*) OVER () AS n,
           false AS is_stable
    FROM reviews WHERE asin IS NOT NULL AND reviewer_id IS NOT NULL
    UNION ALL
    SELECT review_id, asin, reviewer_id, count(*) OVER (PARTITION BY asin),
           count(*) OVER (PARTITION BY reviewer_id), count(*) OVER (), count(*) OVER () = n
    FROM peeling WHERE product_reviews >= 5 AND reviewer_reviews >= 5 AND NOT is_stable)
SELECT * EXCLUDE (n, is_stable) FROM peeling WHERE is_stable
"""
