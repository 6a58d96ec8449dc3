import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsift.operators import dense_core, joins
from starsift.operators.dense_core import k_core
from starsift.operators.joins import Lookup
from tests.support import (
    assert_same_rows,
    configured,
    make_df,
    physical_plan,
    make_review,
)

NO_BROADCAST_OR_AQE = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with configured(spark, NO_BROADCAST_OR_AQE):
        yield


@pytest.fixture
def facts(spark):
    """Fact table with a skewed join key (two thirds 0, a few null) of a different type than the lookup's."""
    join_key = F.when(F.col("id") % 3 > 0, 0).when(F.col("id") > 30, F.col("id"))
    return spark.range(30_000).select(join_key.cast("int").alias("key"), "id")


@pytest.fixture
def table(spark):
    return spark.range(20_000).select(
        F.col("id").alias("key"), F.lit("x").alias("value")
    )


def test_small_lookup_table_is_broadcast(spark, facts, table):
    with configured(spark, NO_BROADCAST_OR_AQE):
        assert "BroadcastHashJoin" in physical_plan(
            Lookup.of(table).join_to(facts, "key")
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(nothing_is_small, facts, table, how):
    joined_df = Lookup.of(table).join_to(facts, "key", how)
    assert "Broadcast" not in physical_plan(joined_df)
    assert_same_rows(joined_df, facts.join(table, "key", how))


def test_hot_key_is_spread_across_partitions(nothing_is_small, facts, table):
    joined_df = Lookup.of(table).join_to(facts, "key")
    partition_counts = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_counts.values()) < 0.4 * partition_counts.total()


def reference_k_core(rows, k):
    rows = [row for row in rows if None not in row]
    while True:
        product_degrees, reviewer_degrees = Counter(row[1] for row in rows), Counter(
            row[2] for row in rows
        )
        remaining_rows = [
            row
            for row in rows
            if min(product_degrees[row[1]], reviewer_degrees[row[2]]) >= k
        ]
        if remaining_rows == rows:
            return [
                (*row, product_degrees[row[1]], reviewer_degrees[row[2]])
                for row in rows
            ]
        rows = remaining_rows


def assert_k_core_matches_reference(spark, edges, k):
    rows = [(review_id, *edge) for review_id, edge in enumerate(edges)]
    reviews_df = make_df(
        spark, "reviews", [make_review(n, asin=a, reviewer_id=r) for n, a, r in rows]
    )
    actual = sorted(
        k_core(reviews_df.select("review_id", "asin", "reviewer_id"), k).collect()
    )
    assert actual == reference_k_core(rows, k)
    return actual


def random_edges():
    rng = random.Random(3)
    products = ["hot"] * 15 + ["", None, *map(str, range(30))]
    reviewers = ["", None, *map(str, range(40))]
    return [(rng.choice(products), rng.choice(reviewers)) for _ in range(260)]


def test_k_core_of_random_graph(spark):
    assert assert_k_core_matches_reference(spark, random_edges(), k=5)


def test_k_core_without_broadcast_joins(spark, nothing_is_small):
    assert assert_k_core_matches_reference(spark, random_edges(), k=5)


def test_k_core_compacts_edges_after_heavy_pruning(
    spark, nothing_is_small, monkeypatch, caplog
):
    monkeypatch.setattr(dense_core, "_MAX_FILTER_BYTES", 0)
    isolated_edges = [(f"product {n}", f"author {n}") for n in range(300)]
    with caplog.at_level("INFO", dense_core.__name__):
        assert assert_k_core_matches_reference(
            spark, random_edges() + isolated_edges, k=5
        )
    assert "Shrinking the edges" in caplog.text


def test_k_core_fully_prunes_long_chain(spark):
    chain = [(f"p{step // 2}", f"a{(step + 1) // 2}") for step in range(25)]
    core_rows = assert_k_core_matches_reference(
        spark, [("knot", "a0"), ("knot", "a0"), *chain], k=2
    )
    assert [row.asin for row in core_rows] == ["knot", "knot"]
