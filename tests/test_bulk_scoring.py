import pytest
from pyspark.sql import functions as F

from starsift.jobs.train import grade_on_corpus
from starsift.models import classifiers
from starsift.models.features import TfidfFeatures
from starsift.models.selection import prepare_dataset
from starsift.models.sentiment import ModelRegistry, SentimentModel
from starsift.operators.terms import TermRules
from starsift.sources.tables import stream_table
from starsift.streaming import scoring
from tests.support import (
    assert_same_rows,
    make_corpus,
    make_df,
    make_separable_reviews,
    make_request,
    write_tables,
)

# Synthetic data: leading, trailing and inner separators, Unicode whitespace, and special case mappings.
TEXTS = [
    None,
    "",
    " ",
    "\t\n",
    " dull",
    "dull  ",
    "DULL\vAwful  a",
    "dull\xa0a",
    "İ BOOK",
]
REQUESTS = [
    make_request(n, text, sent=n or None, received=3 * n)
    for n, text in enumerate(TEXTS)
]


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    """Return a registry whose model vocabulary includes the empty token between consecutive spaces."""
    reviews = make_separable_reviews(range(90), complaints=["dull ", "awful"])
    data = prepare_dataset(make_corpus(spark, reviews), TermRules([]))
    assert "" in data.features.vocabulary["term"].to_pylist()
    settings = classifiers.TrainingSettings(penalty=0.1)
    models = ModelRegistry(spark, tmp_path_factory.mktemp("models"))
    models.publish(
        SentimentModel.of(data, classifiers.fit_logistic(data, settings), settings)
    )
    return models


def disable_row_transform(monkeypatch):
    monkeypatch.delattr(TfidfFeatures, "transform")


@pytest.mark.parametrize("clean", [False, True])
def test_bulk_scoring_matches_row_scoring_for_edge_cases(spark, models, clean):
    # Synthetic data that includes invalid UTF-8.
    raw = [
        b"dull \xff awful",
        b"dull\xe2 awful",
        *(text and text.encode() for text in TEXTS[2:]),
    ]
    df = spark.createDataFrame(enumerate([None, b"", *raw]), "id int, text binary")
    df = df.withColumn("text", F.col("text").cast("string"))
    model = models.load()
    expected = model.score(df, "text", clean).drop("text").collect()
    assert model.score(df, "text", clean, bulk=True).collect() == expected


def test_new_reviews_are_evaluated_in_bulk(spark, models, tmp_path, monkeypatch):
    corpus = make_corpus(spark, make_separable_reviews(range(100, 130)))
    expected = models.load().score(corpus, "cleaned_text")
    disable_row_transform(monkeypatch)
    predictions = grade_on_corpus(models.load(), corpus, tmp_path).drop("model_name")
    assert_same_rows(predictions, expected.select(predictions.columns))


@pytest.mark.parametrize("clean", [False, True])
def test_hourly_sentiment_scores_in_bulk(spark, models, tmp_path, monkeypatch, clean):
    predictions = models.load().score(
        make_df(spark, "score_requests", REQUESTS), "request_text", clean
    )
    n_positive, confidence = predictions.agg(
        F.sum("prediction"), F.avg("confidence")
    ).first()
    data_dir = write_tables(tmp_path, score_requests=REQUESTS * 2)
    disable_row_transform(monkeypatch)
    job = scoring.HourlySentiment(spark, str(tmp_path / "output"), models, clean)
    (hourly_row,) = job.catch_up(
        stream_table(spark, data_dir, "score_requests")
    ).collect()
    assert hourly_row[1:] == (
        9,
        3,
        n_positive,
        9 - n_positive,
        pytest.approx(confidence),
    )


@pytest.mark.parametrize("clean", [False, True])
def test_streaming_scorer_scores_in_bulk(spark, models, tmp_path, monkeypatch, clean):
    requests = make_df(spark, "score_requests", REQUESTS * 2)
    expected = models.load().score(requests, "request_text", clean)
    data_dir = write_tables(tmp_path, score_requests=REQUESTS * 2)
    disable_row_transform(monkeypatch)
    job = scoring.Scorer(spark, str(tmp_path / "output"), models, clean)
    predictions = job.catch_up(stream_table(spark, data_dir, "score_requests")).drop(
        "model_version"
    )
    assert_same_rows(predictions, expected.select(predictions.columns))
