import re

import pytest

from starsift.llm import decontamination
from starsift.llm.support import phrases
from tests.llm.support import (
    EDGE_CASE_ROWS,
    INVALID_KEY_ROWS,
    assert_rows,
    make_documents_df,
    make_df,
    random_text,
)
from tests.support import physical_plan

ITEM = random_text("item", 30)
WORDS = ITEM.split()
ITEMS = [
    (2, ITEM),
    (10, " ".join(WORDS[5:17])),
    (3, "Éa Short, item"),
    (3, "same same"),
    (None, random_text("edge", 12)),
    (4, None),
    (5, "?!"),
]
ROWS = [
    (1, f"{random_text(1, 20)} {ITEM.upper()} {random_text(2, 20)}"),
    (2, "_-\n".join(WORDS[:10])),
    (3, " ".join(WORDS[:9])),
    (4, " ".join([*WORDS[:10], "gap", *WORDS[10:20]])),
    (5, "(ÉA short item) éa short item; Éa short"),
    (6, " ".join(WORDS)),
    *[(7, ITEM)] * 2,
    (7, "clean under the same id"),
    *((n, ITEM) for n in range(100, 160)),
    *EDGE_CASE_ROWS,
    *INVALID_KEY_ROWS,
]


def split_words(text):
    lowercased = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_contamination(text):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in ITEMS:
        item_words = split_words(item_text)
        for ngram in (
            item_words[n : n + 10]
            for n in range(max(len(item_words) - 9, bool(item_words)))
        ):
            for start in (n for n, word in enumerate(words) if word == ngram[0]):
                if words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


@pytest.fixture
def tables(spark):
    return make_documents_df(spark, ROWS), make_df(spark, "benchmark", ITEMS)


def assert_matches_reference(tables):
    marked_df = decontamination.mark_contamination(*tables)
    assert not re.search("Python|Pandas|InArrow", physical_plan(marked_df))
    actual_df = marked_df.select("doc_id", "n_words", "n_hit", "item_ids")
    assert_rows(
        actual_df, [(doc_id, *reference_contamination(text)) for doc_id, text in ROWS]
    )


def test_mark_contamination_matches_reference(tables):
    assert_matches_reference(tables)


def test_handles_benchmark_exceeding_broadcast_limit(tables, as_if_large, monkeypatch):
    monkeypatch.setattr(phrases, "MAX_BROADCAST_HASHES", 10)
    assert_matches_reference(tables)


def test_hash_collisions_do_not_cause_false_positives(tables, monkeypatch):
    def scan_with_false_positives(texts_df, ngrams_df):
        collisions_df = texts_df.selectExpr("slice(words, 1, 10) AS phrase").where(
            "size(phrase) > 0"
        )
        return phrases.scan_for_phrases(
            texts_df, ngrams_df.select("phrase").union(collisions_df)
        )

    monkeypatch.setattr(decontamination, "scan_for_phrases", scan_with_false_positives)
    assert_matches_reference(tables)


def test_drop_contaminated_preserves_clean_rows(tables):
    clean_rows = [
        row for row in tables[0].collect() if not reference_contamination(row.text)[1]
    ]
    assert_rows(decontamination.drop_contaminated(*tables), map(tuple, clean_rows))


def test_removes_only_contaminated_spans(tables):
    cleaned = dict(
        decontamination.remove_contaminated_spans(*tables)
        .select("doc_id", "text")
        .collect()
    )
    assert cleaned[1] == f"{random_text(1, 20)} {random_text(2, 20)}"
    assert [cleaned[n] for n in (2, 4, 5)] == ["", "gap ", "(éa short item; Éa short"]
    assert all(
        cleaned[n] == text
        for n, text in EDGE_CASE_ROWS
        if not reference_contamination(text)[1]
    )


def test_empty_benchmark_drops_no_rows(spark, tables):
    clean_df = decontamination.drop_contaminated(
        tables[0], make_df(spark, "benchmark", [])
    )
    assert clean_df.count() == len(ROWS)
