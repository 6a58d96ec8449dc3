"""Helpers for building test data and comparing results."""

import random
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from starsift.operators.preparation import clean_corpus, label_reviews
from starsift.sources.schemas import TABLE_SCHEMAS

POSITIVE_WORDS = ["superb", "gripping", "lovely", "moving"]
NEGATIVE_WORDS = ["dull", "awful", "clumsy", "bloated"]
NEUTRAL_WORDS = ["plot", "book", "hero", "ending", "the", "a", "chapter", "style"]


def make_review(review_id, **overrides):
    """Build a complete five-star review with optional column overrides."""
    return {
        "review_id": review_id,
        "asin": "PRODUCT001",
        "helpful": "[1, 2]",
        "overall": 5,
        "review_text": "A fine read",
        "review_time": "03 7, 2021",
        "reviewer_id": "READER1",
        "reviewer_name": "Reader",
        "summary": "Good",
        "unix_review_time": 1_615_075_200,
    } | overrides


def make_timestamp(minutes):
    """Return 2024-07-01 00:00 UTC plus `minutes`, or None if `minutes` is None."""
    start = datetime(2024, 7, 1, tzinfo=timezone.utc)
    return None if minutes is None else start + timedelta(minutes=minutes)


def make_change(change_id, review_id, posted, received=0, **overrides):
    """Build a change feed row. `posted` and `received` are offsets in minutes."""
    timestamps = {
        "posted_at": make_timestamp(posted),
        "received_at": make_timestamp(received),
    }
    return {"change_id": change_id} | timestamps | make_review(review_id, **overrides)


def make_request(request_id, text, sent=0, received=0):
    """Build a scoring request. `sent` and `received` are offsets in minutes."""
    timestamps = {
        "sent_at": make_timestamp(sent),
        "received_at": make_timestamp(received),
    }
    return {"request_id": request_id, "request_text": text} | timestamps


def make_model_score(review_id, model_name, overall, score, asin="PRODUCT001"):
    """Build a `model_scores` row."""
    return dict(
        review_id=review_id,
        model_name=model_name,
        asin=asin,
        overall=overall,
        score=score,
    )


def make_separable_reviews(ids, praise=POSITIVE_WORDS, complaints=NEGATIVE_WORDS):
    """Build reviews whose classes are separable by vocabulary. IDs divisible by 3 are negative."""
    rows = []
    for review_id in ids:
        rng = random.Random(review_id)
        is_negative = review_id % 3 == 0
        words = rng.choices(complaints if is_negative else praise, k=2) + rng.choices(
            NEUTRAL_WORDS, k=4
        )
        text = " ".join(words)
        rows.append(
            make_review(review_id, overall=1 if is_negative else 5, review_text=text)
        )
    return rows


def as_arrow(table, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))


def make_df(spark, table, rows):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(as_arrow(table, rows))


def make_corpus(spark, reviews):
    return clean_corpus(label_reviews(make_df(spark, "reviews", reviews)))


def write_tables(data_dir, **rows_by_table):
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    for table in TABLE_SCHEMAS:
        arrow_table = as_arrow(table, rows_by_table.get(table, []))
        pq.write_table(arrow_table, Path(data_dir, f"{table}.parquet"))
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == [_approx_if_float(value) for value in expected_row]


def pairwise_auc(labelled_scores):
    """Compute AUC from (label, score) pairs by comparing every positive with every negative."""
    pairs = list(labelled_scores)
    positives = [score for label, score in pairs if label == 1]
    negatives = [score for label, score in pairs if label == 0]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return (
        u_statistic / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _sorted_rows(table):
    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted((list(row.values()) for row in table.to_pylist()), key=sort_key)
