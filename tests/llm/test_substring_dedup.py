import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starsift.llm.substring_dedup import remove_repeated_passages, winnow
from tests.llm.support import (
    EDGE_CASE_ROWS,
    INVALID_KEY_ROWS,
    assert_rows,
    make_documents_df,
    replace_random_words,
    random_text,
)


def reference_substring_dedup(rows, window_size):
    def iter_windows(words):
        return enumerate(
            b" ".join(words[n : n + window_size])
            for n in range(len(words) - window_size + 1)
        )

    rows, first_doc_ids = [
        (doc_id, (text or "").encode().split()) for doc_id, text in rows
    ], {}
    for doc_id, words in sorted(row for row in rows if row[0] is not None):
        for _, window in iter_windows(words):
            first_doc_ids.setdefault(window, doc_id)
    for doc_id, words in rows:
        windows = [] if doc_id is None else iter_windows(words)
        duplicate_starts = [
            start for start, window in windows if first_doc_ids[window] < doc_id
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_size)
        }
        retained_words = [
            word for n, word in enumerate(words) if n not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), b" ".join(
            retained_words
        ).decode()


def assert_matches_reference(spark, rows, window_size):
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows), window_size)
    normalized_text_expr = (
        r"array_join(regexp_extract_all(coalesce(text, ''), '\\S+', 0), ' ')"
    )
    assert_rows(
        deduped_df.selectExpr("doc_id", "n_words", "n_removed", normalized_text_expr),
        reference_substring_dedup(rows, window_size),
    )


def test_handles_shared_passages_near_duplicates_and_edge_cases(spark, either_size):
    passage = random_text("passage", 70)
    original = random_text("original", 300)
    rows = [
        (n, f"{random_text(n, n)} {passage} {random_text(-n, 9)}") for n in range(40)
    ]
    rows += [(n, replace_random_words(original, n, n % 6)) for n in range(100, 160)]
    rows += [(200 + n, " ".join(passage.split()[3 : 3 + n])) for n in (49, 50, 51)]
    rows += [
        (300 + n, "tick tock " * n + "same " * n) for n in (24, 25, 26, 49, 50, 200)
    ]
    assert_matches_reference(spark, rows + EDGE_CASE_ROWS + INVALID_KEY_ROWS, 50)


@pytest.mark.parametrize("size", [1, 12])
def test_handles_two_word_vocabulary_with_all_anchors_shared(spark, size):
    rng = random.Random(size)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(80)))) for n in range(100)]
    assert_matches_reference(spark, rows, size)


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d"), (2, "c d e f"), (3, " x\ta  b\nc d e f y\n\nb c d")]
    (result,) = (
        remove_repeated_passages(make_documents_df(spark, rows), 3)
        .filter("doc_id = 3")
        .collect()
    )
    assert (result.text, result.repeats, result["odd.name"]) == (
        " x\ty\n\n",
        [(1, 7), (8, 11)],
        "extra",
    )


@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=60), st.integers(1, 12))
def test_winnow_selects_same_anchor_offset_for_identical_windows(words, window_size):
    anchor_offsets, covered_starts = {}, []
    for _, position, start, end in zip(*winnow(words, window_size)):
        for window_start in range(start, end - window_size + 1):
            covered_starts.append(window_start)
            window = tuple(words[window_start : window_start + window_size])
            assert (
                anchor_offsets.setdefault(window, position - window_start)
                == position - window_start
            )
    assert covered_starts == list(range(len(words) - window_size + 1))
