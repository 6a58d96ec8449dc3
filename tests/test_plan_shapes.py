"""Check the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from starsift.plans.catalog import QUERIES
from starsift.sources.tables import read_table
from tests.support import configured, physical_plan

# Single-scan queries and the columns each scan should read after column pruning.
SINGLE_SCAN_COLUMNS = {
    "cleaning_funnel": "overall review_text summary",
    "class_share": "overall review_text summary",
    "review_dates": "review_id review_time unix_review_time",
    "review_format_checks": "review_id asin helpful overall review_time unix_review_time",
    "monthly_sentiment_trend": "overall review_text summary unix_review_time",
    "idf_weights": "overall review_text summary",
    "class_marker_terms": "overall review_text summary",
    "approx_frequent_terms": "overall review_text summary",
    "confusion_matrix": "model_name overall score",
    "model_comparison": "model_name overall score",
    "binned_roc_auc": "model_name overall score",
    "threshold_sweep": "model_name overall score",
    "model_disagreement": "review_id model_name overall score",
}


@pytest.fixture
def plan_of(spark, small_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        yield lambda name: physical_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize("name", SINGLE_SCAN_COLUMNS)
def test_single_pruned_scan_without_joins_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == SINGLE_SCAN_COLUMNS[name].split()
    assert not re.search("Join|Cartesian|Python", plan)


def test_filters_are_pushed_down(plan_of):
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan_of("class_share"))[1]
    assert "LessThanOrEqual(overall,2)" in pushed_filters
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(review_id", plan_of("review_preview")
    )


@pytest.mark.parametrize(
    "name",
    [
        "review_tokens",
        "idf_weights",
        "bag_of_words",
        "product_keywords",
        "error_prone_terms",
    ],
)
def test_text_is_cleaned_once(plan_of, name):
    assert plan_of(name).count("IsWhite_Space") == 1


def test_train_test_split_skips_text_cleaning(plan_of):
    assert "IsWhite_Space" not in plan_of("train_test_split")


def test_top_products_are_limited_before_shuffle_by_model(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 20, Partial", plan_of("most_negative_products")
    )


def test_score_sort_keys_include_score_range(plan_of):
    for name in ("roc_curve", "roc_auc_ranking"):
        sorts = re.findall(r"Sort \[(.*score#.*)\]", plan_of(name))
        assert sorts
        assert all("score_range" in keys for keys in sorts)


def test_scoring_has_no_shuffle_or_python_udfs(spark, small_dir, registry):
    scored_df = registry.load().score(
        read_table(spark, small_dir, "score_requests"), "request_text"
    )
    assert not re.search("Exchange|Python", physical_plan(scored_df))


def test_training_uses_reliable_checkpoints_to_survive_executor_loss(spark, comparison):
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    for df in (comparison.data.rows, comparison.predictions, comparison.grades):
        assert b"ReliableCheckpointRDD" in df.rdd.toDebugString()
