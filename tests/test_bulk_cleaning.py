import itertools
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starsift.functions import batch_text
from starsift.functions.text import clean_text
from starsift.jobs.refresh import ProductReport
from starsift.operators import preparation
from starsift.plans import inputs, scoring
from starsift.plans.catalog import QUERIES
from starsift.workspace import Scratch
from tests import awkward
from tests.support import assert_same_rows, make_df, physical_plan

# Fragment of the regex that JVM-side cleaning evaluates against every character.
CHARACTER_PATTERN = "IsWhite_Space"

TRAINING_QUERIES = [
    "refresh_product_sentiment",
    "trained_product_insights",
    "score_unlabelled_reviews",
    "evaluate_on_new_reviews",
    "forest_scores",
    "forest_term_importance",
    "train_and_compare",
    "cross_validated_logistic",
    "class_weighted_logistic",
    "feature_leakage_check",
    "rating_text_conflicts",
    "stream_hourly_sentiment",
    "stream_score_texts",
]


def assert_bulk_matches_single(spark, texts):
    df = spark.createDataFrame(pa.table({"raw": pa.array(texts, pa.binary())}))
    raw = F.col("raw").cast("string")
    comparison_df = df.select(
        clean_text(raw).alias("single"), clean_text(raw, bulk=True).alias("bulk")
    )
    cleaned = comparison_df.toArrow().to_pydict()
    assert cleaned["bulk"] == cleaned["single"]


def test_bulk_cleaning_matches_row_cleaning_for_unicode_characters(spark):
    characters = [chr(code) for code in range(0x11000) if not 0xD800 <= code <= 0xDFFF]
    assert_bulk_matches_single(
        spark, [None, b"", *(f"{c}A{c}b{c}".encode() for c in characters)]
    )


def test_bulk_cleaning_matches_row_cleaning_for_markup_and_malformed_text(spark):
    # Synthetic data: malformed tags, and Unicode whitespace bytes in valid and invalid UTF-8 order.
    parts = [
        b"<",
        b">",
        b"<i>",
        b"Z",
        b"1",
        b"\n",
        b"\x1c",
        b"\xc2",
        b"\xa0",
        b"\xe2",
        b"\x80",
    ]
    assert_bulk_matches_single(
        spark, [b"a" + b"".join(p) for p in itertools.product(parts, repeat=5)]
    )


@pytest.mark.parametrize("filler", ["<", " ", "<>", "1<i>", "é"])
def test_bulk_cleaning_takes_linear_time_on_pathological_input(filler):
    start_time = time.monotonic()
    cleaned = batch_text.clean(
        pa.array([filler * 500_000, "a" + filler * 500_000 + "b"])
    )
    assert [text.replace(" ", "") for text in cleaned.to_pylist()] == ["", "ab"]
    assert time.monotonic() - start_time < 10


def test_product_report_cleans_and_counts_in_single_arrow_pass(
    spark, registry, tmp_path
):
    report = ProductReport(spark, tmp_path, registry)
    written_dfs = []
    report.predictions.replace = written_dfs.append
    report.start_from(make_df(spark, "reviews", awkward.REVIEWS).repartition(2))
    plan = physical_plan(written_dfs[0])
    assert CHARACTER_PATTERN not in plan
    assert (plan.count("MapInArrow"), plan.count("ArrowEvalPython")) == (1, 0)


@pytest.mark.parametrize("name", TRAINING_QUERIES)
def test_training_text_is_cleaned_once_and_in_bulk(
    spark, awkward_dir, monkeypatch, name
):
    def raise_with_plan(_, corpus):
        raise InterruptedError(physical_plan(corpus))

    monkeypatch.setattr(Scratch, "store", raise_with_plan)
    with pytest.raises(InterruptedError) as exc_info:
        QUERIES[name](spark, awkward_dir)
    plan = str(exc_info.value)
    assert CHARACTER_PATTERN not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_unlabelled_reviews_are_cleaned_in_bulk(
    spark, registry, awkward_dir, monkeypatch
):
    monkeypatch.setattr(inputs, "trained_registry", lambda *_: registry)
    predictions = scoring.score_unlabelled_reviews(spark, awkward_dir)
    assert CHARACTER_PATTERN not in physical_plan(predictions)
    texts = preparation.get_unlabelled_texts(make_df(spark, "reviews", awkward.REVIEWS))
    assert_same_rows(
        predictions,
        registry.load().score(texts, "cleaned_text").select(predictions.columns),
    )


def test_new_reviews_are_cleaned_in_bulk(spark, registry, awkward_dir, monkeypatch):
    evaluated_dfs = []
    original_grade = scoring.grade_on_corpus
    monkeypatch.setattr(inputs, "trained_registry", lambda *_: registry)
    monkeypatch.setattr(
        scoring,
        "grade_on_corpus",
        lambda *args: evaluated_dfs.append(args[1]) or original_grade(*args),
    )
    scoring.evaluate_on_new_reviews(spark, awkward_dir)
    assert CHARACTER_PATTERN not in physical_plan(evaluated_dfs[0])
    assert_same_rows(
        evaluated_dfs[0],
        preparation.clean_corpus(inputs.read_new_labelled_reviews(spark, awkward_dir)),
    )
