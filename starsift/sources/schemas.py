"""Explicit schemas for the input tables, which avoid a schema inference pass over the files."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


REVIEWS = StructType(
    _fields(
        review_id=LongType(),
        asin=StringType(),
        helpful=StringType(),
        overall=IntegerType(),
        review_text=StringType(),
        review_time=StringType(),
        reviewer_id=StringType(),
        reviewer_name=StringType(),
        summary=StringType(),
        unix_review_time=LongType(),
    )
)

REVIEW_CSV = StructType(
    _fields(
        record_id=LongType(),
        file_name=StringType(),
        record_no=IntegerType(),
        csv_text=StringType(),
    )
)

REVIEW_FEED = StructType(
    _fields(
        change_id=LongType(), posted_at=TimestampType(), received_at=TimestampType()
    )
    + REVIEWS.fields
)

SCORE_REQUESTS = StructType(
    _fields(
        request_id=LongType(),
        sent_at=TimestampType(),
        received_at=TimestampType(),
        request_text=StringType(),
    )
)

MODEL_SCORES = StructType(
    _fields(
        review_id=LongType(),
        model_name=StringType(),
        asin=StringType(),
        overall=IntegerType(),
        score=DoubleType(),
    )
)

STOP_WORDS = StructType(_fields(word=StringType()))

TABLE_SCHEMAS = {
    "reviews": REVIEWS,
    "review_csv": REVIEW_CSV,
    "review_feed": REVIEW_FEED,
    "score_requests": SCORE_REQUESTS,
    "live_requests": SCORE_REQUESTS,
    "model_scores": MODEL_SCORES,
    "stop_words": STOP_WORDS,
}
