import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from starsift.functions.text import clean_text, full_review
from starsift.jobs.refresh import ProductReport
from starsift.models.sentiment import ModelRegistry
from starsift.plans import intake
from starsift.sources import stored
from tests import awkward
from tests.support import assert_same_rows, make_df, physical_plan, run_sql


def recompute_report(spark, model, data_dir):
    merged_df = spark.createDataFrame(run_sql(data_dir, intake.MERGE_REVIEW_FEED_SQL))
    texts_df = merged_df.withColumn("text", clean_text(full_review()))
    by_product = defaultdict(list)
    for row in model.score(
        texts_df.filter("text <> '' AND asin IS NOT NULL"), "text"
    ).collect():
        by_product[row.asin].append(row)

    def summarize_product(asin, rows):
        ratings = [row.overall for row in rows if row.overall is not None]
        return {
            "asin": asin,
            "review_count": len(rows),
            "n_from_feed": sum(row.change_id is not None for row in rows),
            "avg_probability": np.mean([row.score for row in rows]),
            "avg_predicted_sentiment": np.mean([row.prediction for row in rows]).round(
                3
            ),
            "avg_rating": np.mean(ratings).round(3) if ratings else None,
        }

    return pa.Table.from_pylist(
        [summarize_product(*product) for product in by_product.items()]
    )


def test_incremental_refresh_matches_full_recompute_after_crash_and_replay(
    spark, registry, awkward_dir, tmp_path, monkeypatch
):
    def make_feed_batch(batch_index):
        feed = random.Random(2).sample(awkward.REVIEW_FEED, len(awkward.REVIEW_FEED))
        return make_df(spark, "review_feed", feed[batch_index::3])

    monkeypatch.setattr(stored, "MAX_LIVE_PARTS", 2)
    report = ProductReport(spark, tmp_path, registry)
    report.start_from(make_df(spark, "reviews", awkward.REVIEWS))
    pre_crash_df = report.refresh(make_feed_batch(0))
    report.totals.append = lambda *_: pytest.fail("power cut")
    with pytest.raises(pytest.fail.Exception):
        report.refresh(make_feed_batch(1))
    assert_same_rows(
        stored.read_stored_table(spark, tmp_path, "product_sentiment"), pre_crash_df
    )

    # The report is pinned to its initial model, regardless of what the registry now serves.
    report = ProductReport(
        spark, tmp_path, ModelRegistry(spark, tmp_path / "no models")
    )
    report.refresh(make_feed_batch(2))
    assert_same_rows(
        report.refresh(make_feed_batch(1)),
        recompute_report(spark, registry.load(), awkward_dir),
    )
    assert report.predictions.last_changes().isEmpty()


@pytest.mark.parametrize("clean", [False, True])
def test_bulk_scoring_matches_default_scoring(spark, registry, clean):
    model = registry.load()
    feed_df = make_df(spark, "review_feed", awkward.REVIEW_FEED)
    expected_df = model.score(feed_df, "review_text", clean).drop("review_text")
    assert_same_rows(model.score(feed_df, "review_text", clean, bulk=True), expected_df)


def test_initial_load_uses_bulk_scoring(spark, registry, tmp_path):
    report = ProductReport(spark, tmp_path, registry)
    written_dfs = []
    report.predictions.replace = written_dfs.append
    report.start_from(make_df(spark, "reviews", awkward.REVIEWS))
    assert "MapInArrow" in physical_plan(written_dfs[0])
