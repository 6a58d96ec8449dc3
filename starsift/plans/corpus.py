"""Queries that prepare the training corpus from raw reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import prepare
from starsift.operators import preparation, profiling
from starsift.operators.splitting import split_train_test
from starsift.plans import inputs, sql
from starsift.sources.tables import read_repartitioned, read_table
from starsift.workspace import new_scratch_path


def prepare_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete, non-neutral reviews with their label and date."""
    reviews = read_table(spark, data_dir, "reviews")
    return prepare.write_labelled(reviews, new_scratch_path(spark, "labelled"))


PREPARE_LABELLED_REVIEWS_SQL = f"""{sql.WITH_LABELLED}
SELECT review_id, asin, overall, full_review, sentiment_label, sentiment_text, review_date
FROM labelled
"""


def clean_review_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training corpus: labelled reviews without markup, digits or punctuation."""
    reviews = read_repartitioned(spark, data_dir, "reviews")
    return prepare.write_corpus(reviews, new_scratch_path(spark, "corpus"))


CLEAN_REVIEW_CORPUS_SQL = f"""{sql.WITH_DOCUMENTS}
SELECT review_id, cleaned_text, sentiment_label, sentiment_text FROM documents
"""


def corpus_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten documents by id, cleaned for model input."""
    preview = profiling.preview(
        inputs.labelled(spark, data_dir).filter(preparation.is_document())
    )
    corpus = preparation.clean_corpus(preview)
    return corpus.select(
        "review_id", "cleaned_text", "sentiment_label", "sentiment_text"
    )


CORPUS_PREVIEW_SQL = f"{CLEAN_REVIEW_CORPUS_SQL} ORDER BY review_id LIMIT 10"


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews remaining after each preparation filter."""
    return preparation.cleaning_funnel(read_table(spark, data_dir, "reviews"))


CLEANING_FUNNEL_SQL = f"""{sql.WITH_DOCUMENTS},
stages (stage, stage_no, n) AS (
    SELECT 'loaded', 1, count(*) FROM reviews
    UNION ALL SELECT 'complete', 2, count(overall) FROM reviews
              WHERE summary <> '' AND review_text <> ''
    UNION ALL SELECT 'labelled', 3, count(*) FROM labelled
    UNION ALL SELECT 'with_text', 4, count(*) FROM documents)
SELECT *, lag(n, 1, n) OVER (ORDER BY stage_no) - n AS n_dropped FROM stages
"""


def dropped_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every review excluded from the corpus, with the reason."""
    reviews = read_table(spark, data_dir, "reviews")
    return prepare.write_dropped(reviews, new_scratch_path(spark, "dropped"))


DROPPED_REVIEWS_SQL = f"""{sql.WITH_DOCUMENTS}
SELECT review_id, asin, overall,
       CASE WHEN overall IS NULL THEN 'no_rating'
            WHEN coalesce(review_text, '') = '' THEN 'no_body'
            WHEN coalesce(summary, '') = '' THEN 'no_summary'
            WHEN overall = 3 THEN 'neutral'
            ELSE 'no_letters' END AS reason
FROM reviews ANTI JOIN documents USING (review_id)
"""


def review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each review's date and month from its date string, falling back to the Unix time."""
    dated = preparation.with_review_dates(read_table(spark, data_dir, "reviews"))
    return dated.select("review_id", "review_date", "review_month", "date_source")


REVIEW_DATES_SQL = rf"""
WITH candidates AS (
    SELECT review_id, {sql.EPOCH_DATE} AS from_epoch,
           CASE WHEN review_time SIMILAR TO '\d{{4}}-\d\d-\d\d' AND review_time NOT LIKE '0000%'
                THEN try_cast(review_time AS DATE) ELSE {sql.WRITTEN_DATE} END AS from_text
    FROM reviews)
SELECT review_id, coalesce(from_text, from_epoch) AS review_date,
       date_trunc('month', review_date)::DATE AS review_month,
       CASE WHEN from_text IS NOT NULL THEN 'text'
            WHEN from_epoch IS NOT NULL THEN 'epoch'
            ELSE 'none' END AS date_source
FROM candidates
"""


def text_cleaning_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every review's body after each cleaning step, to show what cleaning removes."""
    stages = preparation.with_cleaning_stages(
        read_repartitioned(spark, data_dir, "reviews"), "review_text"
    )
    return stages.select("review_id", "without_tags", "letters_only", "cleaned_text")


TEXT_CLEANING_STAGES_SQL = f"""
SELECT review_id, {sql.without_tags("review_text")} AS without_tags,
       {sql.letters_only("review_text")} AS letters_only,
       {sql.cleaned("review_text")} AS cleaned_text
FROM reviews
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's assignment in the deterministic 80/20 split used for all training."""
    split = split_train_test(preparation.clean_corpus(inputs.labelled(spark, data_dir)))
    return split.select("review_id", "sentiment_label", "split_name")


TRAIN_TEST_SPLIT_SQL = f"""{sql.WITH_DOCUMENTS}
SELECT review_id, sentiment_label,
       if(('0x' || left(md5('42:' || review_id), 8))::BIGINT % 100 < 80, 'train', 'test')
           AS split_name
FROM documents
"""
