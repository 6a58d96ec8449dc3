import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starsift import workspace
from starsift.functions.rows import create_literal_df
from starsift.jobs import ingest
from starsift.operators.pruning import build_id_range_filter
from starsift.operators.revisions import apply_changes
from starsift.plans import intake
from starsift.sources import files, stored
from starsift.sources.stored import (
    ReviewTable,
    StoredTable,
    TotalsTable,
    read_stored_table,
)
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_change,
    configured,
    make_df,
    physical_plan,
    make_review,
    run_sql,
)


def ids(df):
    return sorted(row[0] for row in df.collect())


def test_replace_does_not_affect_existing_readers(spark, tmp_path):
    table = StoredTable(spark, tmp_path, "odd [name]")
    snapshot_df = table.replace(spark.range(2))
    table.replace(spark.range(5, 7))
    assert ids(snapshot_df) == [0, 1]
    assert ids(read_stored_table(spark, table.path)) == [5, 6]
    assert [part.last for part in table.obsolete_parts()] == [0]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stored_table(spark, tmp_path, "nothing")


def test_append_is_idempotent_and_rejects_older_versions(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    for version in (0, 1, 1):
        table.append(spark.range(version, version + 1), version)
    assert ids(table.read()) == [0, 1]
    with pytest.raises(ValueError, match="already past"):
        table.append(spark.range(1), 0)


def test_compaction_preserves_rows_and_skips_large_part(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "MAX_LIVE_PARTS", 3)
    table = StoredTable(spark, tmp_path)
    table.replace(spark.range(-50_000, 0))
    large_part = table.newest_part()
    for row_id in range(6):
        table.append(spark.range(row_id, row_id + 1))
    assert ids(table.read()) == list(range(-50_000, 6))
    assert len(table.live_parts()) == 3
    assert table.live_parts()[0] == large_part


def test_totals_table_sums_deltas_and_drops_zero_totals(spark, tmp_path):
    table = TotalsTable(spark, tmp_path, keys=["key"])
    for deltas in ({"a": 1, "b": 2}, {"a": 4, "b": -2}):
        table.append(
            create_literal_df(spark, [{"key": k, "n": n} for k, n in deltas.items()])
        )
    assert read_stored_table(spark, tmp_path).collect() == [("a", 5)]


def test_merging_out_of_order_and_replayed_batches_matches_single_merge(
    spark, tmp_path, awkward_dir, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_LIVE_PARTS", 3)
    feed = random.Random(1).sample(awkward.REVIEW_FEED, len(awkward.REVIEW_FEED))
    for batch_index in (0, 1, 2, 3, 1):
        ingest.seed_current_reviews(
            make_df(spark, "reviews", awkward.REVIEWS), tmp_path
        )
        ingest.merge_feed(make_df(spark, "review_feed", feed[batch_index::4]), tmp_path)
    merged_df = read_stored_table(spark, tmp_path, "current_reviews").drop("posted_at")
    assert_same_rows(merged_df, run_sql(awkward_dir, intake.MERGE_REVIEW_FEED_SQL))


def test_failed_merge_leaves_table_readable_and_can_be_retried(spark, tmp_path):
    ingest.seed_current_reviews(make_df(spark, "reviews", [make_review(1)]), tmp_path)
    feed_df = make_df(spark, "review_feed", [make_change(1, 2, posted=0)]).repartition(
        2
    )
    failing_df = feed_df.withColumn(
        "asin", F.raise_error("lost executor").cast("string")
    )
    with pytest.raises(Exception, match="lost executor"):
        ingest.merge_feed(failing_df, tmp_path)
    assert ids(read_stored_table(spark, tmp_path, "current_reviews")) == [1]
    assert ids(ingest.merge_feed(feed_df, tmp_path)) == [1, 2]


def test_small_feed_does_not_shuffle_stored_reviews(spark, small_dir):
    plan = physical_plan(intake.merge_review_feed(spark, small_dir))
    assert "LeftAnti, BuildRight" in plan
    assert "SortMergeJoin" not in plan


def test_large_feed_scans_and_shuffles_stored_text_once(spark, small_dir):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1_000,
    }
    with configured(spark, settings):
        lines = physical_plan(intake.merge_review_feed(spark, small_dir)).splitlines()
    (scan_index,) = (
        i
        for i, line in enumerate(lines)
        if re.search("Scan.*review_text.*v0+-0+-", line)
    )
    assert sum("Exchange" in line for line in lines[:scan_index]) == 1


def test_upsert_into_merged_table_with_broadcast_disabled(spark, tmp_path):
    def write_changes(change_id, start, end):
        metadata_exprs = (
            f"{change_id}L AS change_id",
            f"timestamp_seconds({change_id}) AS posted_at",
        )
        df = spark.range(start, end).selectExpr(
            "id AS review_id", *metadata_exprs, "string(id) AS text"
        )
        return stored.store(df, tmp_path, f"portion_{change_id}")

    large_table_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, large_table_settings):
        table = ReviewTable(spark, tmp_path, "reviews")
        table.replace(write_changes(1, 0, 400))
        table.append(write_changes(2, 390, 500))
        merged_rows = apply_changes(table.read(), write_changes(3, 450, 600)).collect()
    expected = [(n, 1 + (n >= 390) + (n >= 450)) for n in range(600)]
    assert sorted((row.review_id, row.change_id) for row in merged_rows) == expected


def test_append_does_not_list_obsolete_parts(spark, tmp_path, monkeypatch):
    for version in range(2_000):
        (tmp_path / f"v00000000-{version:08d}-at0").mkdir()
    StoredTable(spark, tmp_path).append(spark.range(1), 2_000)
    monkeypatch.delattr(files, "names_in")
    StoredTable(spark, tmp_path).append(spark.range(1, 2))
    assert ids(read_stored_table(spark, tmp_path)) == [0, 1]


def test_truncated_recent_parts_manifest_causes_no_data_loss(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.append(spark.range(1))
    (tmp_path / stored._RECENT).write_text('["v000')
    table.append(spark.range(1, 2))
    assert ids(table.read()) == [0, 1]


def test_review_lookup_pushes_down_filter_to_files_sorted_by_id(
    spark, tmp_path, monkeypatch
):
    def make_changes(review_ids):
        return make_df(
            spark, "review_feed", [make_change(n, n, posted=0) for n in review_ids]
        )

    monkeypatch.setattr(stored, "MAX_LIVE_PARTS", 2)
    table = ReviewTable(spark, tmp_path)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        for review_ids in (range(0, 400, 2), range(1, 400, 2), [7, 8, 390]):
            appended_df = table.append(make_changes(review_ids))
    by_file = spark.read.parquet(table.live_parts()[0].path).groupBy(
        F.input_file_name()
    )
    file_stats_df = by_file.agg(F.min("review_id"), F.max("review_id"), F.count("*"))
    for _, min_id, max_id, n_rows in file_stats_df.collect():
        assert n_rows == max_id - min_id + 1 < 400
    assert ids(table.find(appended_df, before=2).select("review_id")) == [7, 8, 390]
    assert "GreaterThanOrEqual(review_id,7)" in physical_plan(
        table.find(appended_df, before=2)
    )


def test_id_range_filter_matches_all_sparse_ids(spark):
    values = [
        -(2**63),
        2**63 - 1,
        *(random.Random(seed).getrandbits(62) for seed in range(500)),
    ]
    df = spark.createDataFrame([(value,) for value in values], "id long")
    assert df.filter(build_id_range_filter(df, "id")).count() == len(values)


def test_scratch_dir_is_deleted_on_context_exit(spark):
    with workspace.Scratch(spark, "test") as scratch:
        (path,) = scratch.store(spark.range(3, numPartitions=1)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_SETTING)
    assert workspace.new_scratch_path(spark, "test").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
