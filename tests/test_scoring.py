import pytest
from pyspark.sql import functions as F

from starsift.jobs.train import grade_on_corpus
from starsift.models.sentiment import ModelRegistry
from starsift.operators import preparation
from starsift.plans import inputs
from starsift.sources.stored import read_stored_table
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_df,
    pairwise_auc,
    make_request,
    make_review,
)


@pytest.fixture(scope="module")
def model(registry):
    return registry.load()


def make_requests_df(spark, *texts):
    return make_df(
        spark,
        "score_requests",
        (make_request(*id_and_text) for id_and_text in enumerate(texts)),
    )


def test_reloaded_best_model_reproduces_scores(spark, sample_dir, comparison, model):
    expected_df = comparison.winner_predictions().select("review_id", "margin", "score")
    actual_df = model.score(inputs.corpus(spark, sample_dir), "cleaned_text")
    assert_same_rows(
        actual_df.join(expected_df, "review_id", "left_semi").select(
            expected_df.columns
        ),
        expected_df,
    )


def test_every_row_is_scored(spark, model):
    requests_df = make_df(spark, "score_requests", awkward.SCORE_REQUESTS)
    predictions = model.score(requests_df, "request_text").collect()
    assert len(predictions) == len(awkward.SCORE_REQUESTS)
    for prediction in predictions:
        assert prediction.sentiment == (
            "Positive" if prediction.score > 0.5 else "Negative"
        )
        assert 0.5 <= prediction.confidence <= 1


def test_classifies_sentiment_regardless_of_case_and_word_order(spark, model):
    texts = [
        "gripping lovely excellent",
        "EXCELLENT Lovely gripping",
        "awful bloated pointless",
    ]
    positive, mixed_case, negative = model.score(
        make_requests_df(spark, *texts), "request_text"
    ).collect()
    assert (positive.sentiment, negative.sentiment) == ("Positive", "Negative")
    assert positive.margin == mixed_case.margin


def test_cleaning_recovers_words_adjacent_to_punctuation(spark, model):
    requests_df = make_requests_df(
        spark, "Awful bloated pointless", "awful, bloated, pointless!", "qqq"
    )
    plain, punctuated, unknown = model.compare_cleaning(
        requests_df, "request_text"
    ).collect()
    assert (
        plain.raw_probability == plain.clean_probability == punctuated.clean_probability
    )
    assert punctuated.raw_probability == unknown.raw_probability
    assert (plain.flipped, punctuated.flipped) == (False, True)
    cleaned = model.score(requests_df, "request_text", clean=True).collect()
    assert cleaned[1].score == punctuated.clean_probability


def test_scoring_preserves_input_columns_that_collide_with_mllib_names(spark, model):
    input_df = spark.sql(
        "SELECT 1 AS features, 2 AS words, 3 AS `a.b`, 4 AS row, 'ok' AS probability"
    )
    scored_df = model.score(input_df, "probability")
    assert scored_df.columns[:5] == input_df.columns
    assert scored_df.first()[:5] == (1, 2, 3, 4, "ok")


def test_only_neutral_and_unrated_reviews_with_text_count_as_unlabelled(spark):
    reviews = [
        make_review(1, overall=3),
        make_review(2, overall=None, summary=None),
        make_review(3, overall=3, summary="<b>", review_text="42"),
        make_review(4),
    ]
    texts_df = preparation.get_unlabelled_texts(make_df(spark, "reviews", reviews))
    actual = dict(texts_df.select("review_id", "cleaned_text").collect())
    assert actual == {1: "good a fine read", 2: "a fine read"}


def test_model_generalizes_to_new_reviews(spark, sample_dir, model, tmp_path):
    corpus_df = preparation.clean_corpus(
        inputs.read_new_labelled_reviews(spark, sample_dir)
    )
    predictions = grade_on_corpus(model, corpus_df, tmp_path).collect()
    assert pairwise_auc((row.sentiment_label, row.score) for row in predictions) >= 0.75
    auc = (
        read_stored_table(spark, tmp_path, "new_metrics")
        .filter(F.col("metric") == "auc")
        .first()
    )
    assert auc.metric_value == pairwise_auc(
        (r.sentiment_label, r.margin) for r in predictions
    )


def test_partially_saved_model_is_never_served(spark, model, tmp_path):
    model_registry = ModelRegistry(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        model_registry.load()
    model_registry.publish(model)
    with pytest.raises(OSError), model_registry.new_part(
        0, model_registry.next_version()
    ) as part:
        model.features.save(part.path)
        raise OSError
    assert model_registry.in_service()[0] == 0
