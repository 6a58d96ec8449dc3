"""Test each stream with out-of-order micro-batches and one simulated crash after a batch write."""

import copy
import csv
import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from starsift.jobs import experiments, ingest
from starsift.jobs.train import run_from_exports, train_and_publish
from starsift.models.sentiment import ModelRegistry
from starsift.operators.splitting import is_train, split_train_test
from starsift.operators.terms import TermRules
from starsift.plans import live
from starsift.sources import stored
from starsift.streaming import retraining, reviews, scoring
from starsift.streaming.retraining import Retrainer
from tests import awkward
from tests.support import (
    as_arrow,
    assert_same_rows,
    make_change,
    configured,
    make_corpus,
    make_df,
    make_separable_reviews,
    make_request,
    run_sql,
)


@pytest.fixture(autouse=True)
def compact_early(monkeypatch):
    monkeypatch.setattr(stored, "MAX_LIVE_PARTS", 2)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def write_file_atomically(input_dir, table, rows):
    """Write a Parquet file atomically so a running stream never reads a partial file."""
    file_name = f"{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(as_arrow(table, rows), input_dir.parent / file_name)
    (input_dir.parent / file_name).rename(input_dir / file_name)


def crash_after_writing(job, stream):
    original_write = job.write

    def write_and_crash(batch_df, version):
        original_write(batch_df, version)
        raise RuntimeError("power cut")

    job.write = write_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(stream)


def run_with_crash_recovery(job_factory, input_dir, table):
    rows = random.Random(4).sample(awkward.TABLES[table], len(awkward.TABLES[table]))
    stream = job_factory().watch(str(input_dir), files_per_batch=1)
    initial_df = job_factory().catch_up(stream)
    assert initial_df.isEmpty()
    write_file_atomically(input_dir, table, rows[0::4])
    write_file_atomically(input_dir, table, rows[1::4])
    job_factory().catch_up(stream)
    write_file_atomically(input_dir, table, rows[2::4])
    crash_after_writing(job_factory(), stream)
    write_file_atomically(input_dir, table, rows[3::4])
    result_df = job_factory().catch_up(stream)
    assert result_df.dtypes == initial_df.dtypes
    return result_df


@pytest.mark.parametrize(
    "job, table, statement",
    [
        (reviews.MonthlyVolume, "reviews", live.STREAM_MONTHLY_VOLUME_SQL),
        (reviews.LiveCorpus, "review_feed", live.STREAM_PREPARE_FEED_SQL),
        (reviews.ProductRatings, "review_feed", live.STREAM_PRODUCT_RATINGS_SQL),
        (
            reviews.RollingNegativeShare,
            "review_feed",
            live.STREAM_ROLLING_NEGATIVE_SHARE_SQL,
        ),
        (scoring.ModelQuality, "model_scores", live.STREAM_MODEL_QUALITY_SQL),
    ],
    ids=lambda value: getattr(value, "name", ""),
)
def test_streaming_matches_batch_query(
    spark, inbox, output, awkward_dir, job, table, statement
):
    result_df = run_with_crash_recovery(lambda: job(spark, output), inbox, table)
    assert_same_rows(result_df, run_sql(awkward_dir, statement))


def test_scorer_scores_each_input_record_exactly_once(spark, inbox, output, registry):
    predictions_df = run_with_crash_recovery(
        lambda: scoring.Scorer(spark, output, registry), inbox, "score_requests"
    ).drop("model_version")
    requests_df = make_df(spark, "score_requests", awkward.SCORE_REQUESTS)
    expected_df = registry.load().score(requests_df, "request_text")
    assert_same_rows(predictions_df, expected_df.select(predictions_df.columns))


def test_hourly_sentiment_counts_every_request_once(spark, inbox, output, registry):
    hourly_df = run_with_crash_recovery(
        lambda: scoring.HourlySentiment(spark, output, registry),
        inbox,
        "score_requests",
    )
    assert (
        "RocksDB"
        in Path(output, "checkpoints", "hourly_sentiment", "offsets", "0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )

    requests_df = make_df(spark, "score_requests", awkward.SCORE_REQUESTS).distinct()
    by_hour = defaultdict(list)
    for row in registry.load().score(requests_df, "request_text").toArrow().to_pylist():
        sent_at = row["sent_at"] or row["received_at"]
        row["is_late"] = row["received_at"] - sent_at > timedelta(minutes=10)
        by_hour[sent_at.replace(minute=0)].append(row)
    expected = [
        {
            "hour_start": hour,
            "n_requests": len(rows),
            "n_late": sum(row["is_late"] for row in rows),
            "n_positive": sum(row["sentiment"] == "Positive" for row in rows),
            "n_negative": sum(row["sentiment"] == "Negative" for row in rows),
            "avg_confidence": sum(row["confidence"] for row in rows) / len(rows),
        }
        for hour, rows in by_hour.items()
    ]
    assert_same_rows(hourly_df, pa.Table.from_pylist(expected))


def test_each_export_is_loaded_once(spark, inbox, output):
    def write_csv(name, *records):
        (inbox / name).write_text(
            "".join(f"{record}\n" for record in (awkward.HEADER, *records))
        )

    loader = reviews.CsvLoader(spark, output)
    stream = loader.watch(str(inbox))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 50}):
        write_csv(
            "first.csv", '1,A,,5,"two\nlines",,,,s,1', "2,A,,5,,,,,s,1", "too,few"
        )
        loader.catch_up(stream)
        write_csv("second.csv", "3,A,,1,bad,,,,s,1")
        crash_after_writing(reviews.CsvLoader(spark, output), stream)
        write_csv("third.csv", '"unclosed')
        load_log_df = loader.catch_up(stream)
    assert load_log_df.schema == StructType.fromDDL(loader.result_schema)
    assert sorted(load_log_df.collect()) == [
        ("first.csv", 2, 1, 9),
        ("second.csv", 1, 1, 3),
    ]
    assert sorted(row.review_id for row in loader.reviews.read().collect()) == [1, 2, 3]
    rejected_df = loader.quarantine.read().select("file_name", "line_no")
    assert sorted(rejected_df.collect()) == [("first.csv", 5), ("third.csv", 2)]


def test_running_scorer_switches_only_to_better_model(spark, tmp_path, inbox, output):
    old_reviews = make_separable_reviews(range(150))
    drifted_reviews = make_separable_reviews(
        range(200, 350), praise=["stellar"], complaints=["meh"]
    )
    train_and_publish(make_corpus(spark, old_reviews), TermRules([]), output)
    ingest.seed_current_reviews(make_df(spark, "reviews", old_reviews), output)
    retrainer = Retrainer(spark, output, ModelRegistry(spark, output))
    scorer = scoring.Scorer(spark, output, ModelRegistry(spark, output))
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()

    query = scorer.start(scorer.watch(str(inbox)), "200 milliseconds")
    try:
        for request_id, new_reviews in enumerate(
            [make_separable_reviews(range(150, 200)), drifted_reviews]
        ):
            write_file_atomically(
                feed_dir,
                "review_feed",
                (make_change(r["review_id"], posted=0, **r) for r in new_reviews),
            )
            if new_reviews is drifted_reviews:
                crash_after_writing(
                    copy.copy(retrainer), retrainer.watch(str(feed_dir))
                )
            retrainer.catch_up(retrainer.watch(str(feed_dir)))
            write_file_atomically(
                inbox,
                "score_requests",
                [make_request(request_id, "meh meh meh superb")],
            )
            query.processAllAvailable()
    finally:
        query.stop()

    assert retrainer.result().schema == StructType.fromDDL(retrainer.result_schema)
    decisions_df = (
        retrainer.result().orderBy("batch_no").select("promoted", "model_version")
    )
    assert decisions_df.collect() == [(False, 0), (True, 1)]
    predictions_df = (
        scorer.result().orderBy("request_id").select("model_version", "sentiment")
    )
    assert predictions_df.collect() == [(0, "Positive"), (1, "Negative")]


def train_by_tuning(spark, old_reviews, output):
    experiments.tune_penalty(
        make_corpus(spark, old_reviews), TermRules([]), output, [0.1], n_folds=2
    )
    return make_df(spark, "reviews", old_reviews)


def train_from_exports(spark, old_reviews, output):
    with open(f"{output}.csv", "w", newline="") as export_file:
        csv.writer(export_file).writerows(review.values() for review in old_reviews)
    run_from_exports(spark, export_file.name, output, TermRules([]))
    loaded_df = stored.read_stored_table(spark, output, "reviews")
    return split_train_test(loaded_df, key=ingest.EXPORT_KEY).filter(is_train())


@pytest.mark.parametrize(
    "train, penalty", [(train_by_tuning, 0.1), (train_from_exports, 0)]
)
def test_evaluation_excludes_champion_and_challenger_training_data(
    spark, output, monkeypatch, train, penalty
):
    old_reviews = make_separable_reviews(range(200))
    drifted_reviews = make_separable_reviews(
        range(200, 400), ["stellar", "neat"], ["meh", "ugh"]
    )
    reviews_df = make_df(spark, "reviews", old_reviews + drifted_reviews)
    train_rows = [
        *train(spark, old_reviews, output).collect(),
        *split_train_test(reviews_df).filter(is_train()).collect(),
    ]
    ingest.seed_current_reviews(make_df(spark, "reviews", old_reviews), output)
    retrainer = Retrainer(spark, output, ModelRegistry(spark, output))
    changes = (
        make_change(review["review_id"], posted=0, **review)
        for review in drifted_reviews
    )
    batch_df = make_df(spark, "review_feed", changes)
    retrainer.write(batch_df, 0)
    monkeypatch.delattr(retraining, "compare_classifiers")
    retrainer.write(batch_df, 1)

    first_run, replay_run = retrainer.result().orderBy("batch_no").collect()
    holdout_df = reviews_df.filter(
        ~reviews_df.review_text.isin([row.review_text for row in train_rows])
    )
    assert (first_run.n_changed, first_run.n_test) == (200, holdout_df.count())
    assert first_run.promoted
    assert retrainer.models.load().settings.penalty == penalty
    assert (replay_run.n_changed, replay_run.challenger, replay_run.model_version) == (
        0,
        None,
        1,
    )
