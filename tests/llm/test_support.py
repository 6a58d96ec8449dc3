import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from starsift.llm.support import components
from starsift.llm.support.selection import kth_largest
from starsift.llm.support.tiles import assign_blocks, map_tiles
from tests.llm.support import assert_rows, reference_connected_components


def test_connected_components_on_graph_exceeding_per_task_limit(
    spark, scratch, monkeypatch
):
    rng = random.Random(1)
    chain = rng.sample(range(-200, 200), 400)
    edges = [*zip(chain, chain[1:]), *((5_000, leaf) for leaf in range(1_000, 1_200))]
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(150)
    ]
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    edges_df = spark.createDataFrame(
        [*edges, (None, 1), (7_000, 7_000)], "a long, b long"
    )

    find_root = reference_connected_components(edges)
    nodes = {node for edge in edges for node in edge}
    assert_rows(
        components.connected_components(edges_df.repartition(8), scratch),
        [(node, find_root(node)) for node in nodes if node != find_root(node)],
    )


def test_tiles_cover_each_pair_once_except_within_same_subgroup(spark, scratch):
    def list_pairs(left, right):
        left_ids = left["fingerprint"].to_pylist()
        right_ids = right["fingerprint"].to_pylist()
        pairs = (
            combinations(left_ids, 2)
            if left is right
            else [(a, b) for a in left_ids for b in right_ids]
        )
        return [[sorted(pair) for pair in pairs]], [max(len(left_ids), len(right_ids))]

    members_df = spark.range(120).selectExpr(
        "id AS fingerprint", "id < 9 AS g", "int(id % 3) AS camp"
    )
    blocks_df = assign_blocks(members_df, ["g"], F.lit(1 / 10), scratch)
    tiles = map_tiles(
        blocks_df, ["g"], list_pairs, "pairs array<array<long>>, size int"
    ).collect()
    assert Counter(tuple(pair) for tile in tiles for pair in tile.pairs) == {
        (a, b): 1
        for a, b in combinations(range(120), 2)
        if (a < 9) == (b < 9) and not a % 3 == b % 3 > 0
    }
    assert max(tile.size for tile in tiles) <= 25


@pytest.mark.parametrize("k", [1, 2, 50, 103, 104])
def test_kth_largest_handles_outliers_and_ties(spark, k):
    values = [1e12, -1e12, *(n * 1e-9 for n in range(50)), *[2.5e-8] * 51]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "value double")
    assert kth_largest(df, "value", k) == [*sorted(values, reverse=True), None][k - 1]
