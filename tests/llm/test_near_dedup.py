import random
from itertools import combinations

import pytest

from starsift.llm import near_dedup
from starsift.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    INVALID_KEY_ROWS,
    assert_rows,
    reference_connected_components,
    count_tile_rows,
    make_documents_df,
    replace_random_words,
    random_text,
)


def make_edge_case_rows():
    original = random_text(0, 200)
    chain_words = random_text(1, 500).split()
    boilerplate = random_text(2, 100)
    texts = [replace_random_words(original, n, n % 7) for n in range(120)] + [
        original.upper()
    ] * 30
    # Sliding windows form a chain in which only adjacent documents are near duplicates.
    texts += [" ".join(chain_words[n : n + 150]) for n in range(0, 350, 10)]
    texts += [f"{boilerplate} {random_text(-n, n)}" for n in range(5, 45)]
    # Pairs with Jaccard similarity of exactly 0.85 and 0.8, and texts shorter than one shingle.
    texts += [
        random_text(3, 24),
        random_text(3, 21),
        random_text(4, 24),
        random_text(4, 20),
        "a b",
        "A\tb ",
        "a b c",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, *INVALID_KEY_ROWS, (8_000, "")]


def reference_near_dedup(rows, threshold_pct):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }

    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    find_root = reference_connected_components(
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(candidates, 2)
        if 100 * (n_shared := len(left & right))
        >= threshold_pct * (len(left) + len(right) - n_shared)
    )
    return [
        (doc_id, len(shingles), find_root(doc_id), doc_id == find_root(doc_id))
        for doc_id, shingles in doc_shingles
    ]


def test_groups_match_all_pairs_reference(spark):
    groups_df = group_near_duplicates(
        make_documents_df(spark, make_edge_case_rows()), SimilarityConfig(0.85)
    )
    assert_rows(groups_df, reference_near_dedup(make_edge_case_rows(), 85))


def test_groups_match_reference_with_small_tiles_and_no_broadcast(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_dedup, "DOCUMENTS_PER_BLOCK", 15)
    assert_rows(
        group_near_duplicates(make_documents_df(spark, make_edge_case_rows())),
        reference_near_dedup(make_edge_case_rows(), 80),
    )


@pytest.mark.parametrize("n_own_words, n_groups", [(1, 1), (18, 500), (40, 500)])
def test_scales_linearly_with_shared_boilerplate(
    spark, monkeypatch, n_own_words, n_groups
):
    monkeypatch.setattr(near_dedup, "DOCUMENTS_PER_BLOCK", 10)
    tile_row_counts = count_tile_rows(monkeypatch, near_dedup)
    suffixes = (" ".join(f"w{n}x{m}" for m in range(n_own_words)) for n in range(500))
    rows = [(n, f"{random_text(0, 104)} {suffix}") for n, suffix in enumerate(suffixes)]
    assert (
        group_near_duplicates(make_documents_df(spark, rows)).filter("kept").count()
        == n_groups
    )
    # Tiling one full candidate list would take 50 blocks, replicating each document 50 times.
    assert sum(tile_row_counts) <= 20 * len(rows)


def test_drop_near_duplicates_preserves_one_row_per_group(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    retained_ids = {
        doc_id
        for doc_id, *_, is_kept in reference_near_dedup(make_edge_case_rows(), 80)
        if is_kept
    }
    expected = {tuple(row) for row in docs_df.collect() if row.doc_id in retained_ids}
    assert_rows(drop_near_duplicates(docs_df), expected)


@pytest.mark.parametrize("threshold", [0, 0.05, 1.1])
def test_rejects_threshold_unsupported_by_minhash(threshold):
    with pytest.raises(ValueError):
        SimilarityConfig(threshold)
