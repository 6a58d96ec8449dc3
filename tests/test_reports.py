"""Test reports against hand-computed results on small inputs."""

from datetime import date

import pytest

from starsift.jobs import prepare
from starsift.operators import evaluation, exploration, insights, ranking
from starsift.operators.preparation import label_reviews
from starsift.sources.stored import read_stored_table
from tests.support import make_df, make_model_score, make_review

JANUARY = 0
FEBRUARY = 40 * 86_400
APRIL = 100 * 86_400


def make_labelled_reviews(spark, timestamps):
    rows = [
        make_review(review_id, unix_review_time=ts)
        for review_id, ts in enumerate(timestamps)
    ]
    return label_reviews(make_df(spark, "reviews", rows))


def make_predictions(spark, ratings_and_scores):
    rows = [
        make_model_score(review_id, "m", *pair)
        for review_id, pair in enumerate(ratings_and_scores)
    ]
    return evaluation.predictions_from_scores(make_df(spark, "model_scores", rows))


@pytest.mark.parametrize(
    "seconds, status",
    [
        ([JANUARY, APRIL] * 50, "limited"),
        ([None] * 101, "limited"),
        ([None] * 100 + [JANUARY], "few_dates"),
        ([JANUARY] * 101, "one_month"),
        ([JANUARY] * 100 + [APRIL], "ok"),
    ],
)
def test_trend_status(spark, seconds, status):
    assert (
        exploration.trend_coverage(make_labelled_reviews(spark, seconds)).first().status
        == status
    )


def test_monthly_change_treats_missing_previous_month_as_zero(spark):
    trend_df = exploration.monthly_trend(
        make_labelled_reviews(spark, [JANUARY] * 3 + [FEBRUARY, APRIL])
    )
    assert dict(trend_df.select("review_month", "n_change").collect()) == {
        date(1970, 1, 1): 3,
        date(1970, 2, 1): -2,
        date(1970, 4, 1): 1,
    }


def test_class_share_ranks_negative_first_on_tie(spark):
    labelled_df = label_reviews(
        make_df(spark, "reviews", [make_review(1), make_review(2, overall=1)])
    )
    shares_df = exploration.class_share(labelled_df).select(
        "place", "sentiment_text", "pct"
    )
    assert sorted(shares_df.collect()) == [(1, "Negative", 50.0), (2, "Positive", 50.0)]


def test_write_corpus_overwrites_corpus_and_funnel(spark, tmp_path):
    reviews = [
        make_review(1),
        make_review(2, summary=""),
        make_review(3, overall=3),
        make_review(4, summary="<a", review_text="tag>"),
    ]
    prepare.write_corpus(make_df(spark, "reviews", [make_review(9)]), tmp_path)
    prepare.write_corpus(make_df(spark, "reviews", reviews), tmp_path)
    corpus_df, funnel_df = (
        read_stored_table(spark, tmp_path, name) for name in ("corpus", "funnel")
    )
    assert corpus_df.collect() == [(1, "good a fine read", 1, "Positive")]
    assert [stage.n for stage in funnel_df.orderBy("stage_no").collect()] == [
        4,
        3,
        2,
        1,
    ]


def test_product_means_round_half_to_even(spark):
    (product,) = insights.product_sentiment(
        make_predictions(spark, [(4, 0.9)] + [(1, 0.1)] * 15)
    ).collect()
    assert (product.avg_predicted_sentiment, product.avg_rating) == (0.062, 1.188)


@pytest.mark.parametrize(
    "rated_scores",
    [[(1 + n % 5, 0.9) for n in range(49)], [(5, n / 49) for n in range(49)]],
    ids=["constant prediction", "constant rating"],
)
def test_correlation_is_null_for_constant_column_across_partitions(
    spark, tmp_path, rated_scores
):
    for _ in range(2):
        make_predictions(spark, rated_scores).coalesce(1).write.parquet(
            str(tmp_path), mode="append"
        )
    predictions_df = spark.read.parquet(str(tmp_path))
    assert predictions_df.rdd.getNumPartitions() == 2
    assert insights.rating_correlation(predictions_df).first()[1:] == (98, None)


def test_score_equal_to_threshold_counts_as_negative(spark):
    predictions_df = make_predictions(
        spark, [(1, percent / 100) for percent in range(101)]
    )
    sweep_df = evaluation.threshold_sweep(predictions_df).select("threshold_pct", "tn")
    assert dict(sweep_df.collect()) == {
        percent: percent + 1 for percent in range(1, 100)
    }


def test_auc_standard_error(spark):
    # The positives outrank 1, 1 and 1/2 of the negatives; the negatives rank below 1 and 2/3 of the positives.
    # These fractions have sample variances of 1/12 and 1/18, so the AUC variance is 1/36 + 1/36.
    predictions_df = make_predictions(
        spark, [(5, 0.9), (5, 0.8), (5, 0.3), (1, 0.1), (1, 0.4)]
    )
    (interval,) = ranking.auc_intervals(predictions_df).collect()
    assert (interval.auc, interval.std_error) == pytest.approx((5 / 6, (1 / 18) ** 0.5))
    assert interval.auc_low == pytest.approx(
        5 / 6 - 1.96 * interval.std_error, abs=1e-4
    )


def test_sentiment_shift_from_20_to_80_percent_negative(spark):
    def make_rated_reviews(*ratings):
        return label_reviews(
            make_df(spark, "reviews", [make_review(0, overall=n) for n in ratings * 10])
        )

    # The pooled proportion is 1/2, so the standard error is sqrt(1/4 * (1/50 + 1/50)) = 0.1.
    (product,) = exploration.sentiment_shifts(
        make_rated_reviews(1, 4, 4, 5, 5), make_rated_reviews(1, 1, 2, 2, 5)
    ).collect()
    assert product[1:] == pytest.approx((50, 50, 0.2, 0.8, 6.0))


def test_helpfulness_aggregates_parseable_votes(spark):
    rows = [
        make_review(0, helpful=votes)
        for votes in ("[1, 2]", "[5, 6]", "[0, 0]", "3/4", None)
    ]
    (rating_stats,) = exploration.helpfulness(
        label_reviews(make_df(spark, "reviews", rows))
    ).collect()
    assert rating_stats[2:] == (5, 2, 8, 6, 0.75)
