import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starsift.models import dataset
from starsift.models.features import TfidfFeatures
from starsift.models.selection import prepare_dataset
from starsift.operators import bags, terms
from starsift.operators.terms import TermRules
from tests.support import (
    assert_same_rows,
    configured,
    make_corpus,
    physical_plan,
    make_separable_reviews,
)

RULES = TermRules(["THE"], vocabulary_size=6)
# Synthetic data covering every separator, non-separator whitespace, and texts with no terms.
TEXTS = [
    "",
    " ",
    "a\tb\nc\vd\fe\rf  a",
    "a b c\x1cd é\u0085",
    "the",
    "b a b " * 300,
    "é",
]

parametrize_input_form = pytest.mark.parametrize(
    "as_text", [True, False], ids=["text", "words"]
)


@pytest.fixture
def documents(spark, monkeypatch):
    monkeypatch.setattr(bags, "_BYTES_PER_PIECE", 500)
    rows = [(n, n % 3 or None, text) for n, text in enumerate(TEXTS * 4)]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        yield spark.createDataFrame(rows, "id int, fold int, cleaned_text string")


@parametrize_input_form
@pytest.mark.parametrize("by", [[], ["fold"]])
def test_merged_batch_statistics_match_corpus_statistics(documents, by, as_text):
    with_nulls = documents.withColumn(
        "cleaned_text", F.expr("if(id > 5, cleaned_text, NULL)")
    )
    words = F.col("cleaned_text") if as_text else None
    merged = terms.merge_term_statistics(
        terms.batch_term_statistics(with_nulls, RULES, by, words), by
    )
    assert_same_rows(merged, terms.term_statistics(with_nulls, RULES, by))


@parametrize_input_form
def test_batch_transform_matches_row_transform(documents, as_text):
    features = TfidfFeatures.fit(documents, RULES)
    words = F.col("cleaned_text") if as_text else None
    expected = features.transform(documents).select("id", "features").collect()
    assert features.transform_batches(documents, ["id"], words).collect() == expected


def test_large_word_ids_do_not_overflow():
    max_id = 2**30
    words = pa.array([["a"], [], ["z", "?", "z"]])
    word_ids = np.array([0, max_id, -1, max_id], np.int32)
    result = bags._count_words_per_document(words, word_ids, max_id + 1)
    assert [array.tolist() for array in result] == [[0, 1, 1, 2], [0, max_id], [1, 2]]


def test_training_plans_contain_no_explode_or_udf(spark, monkeypatch):
    plans = []
    original_of = TfidfFeatures.of
    original_cut_lineage = dataset.cut_lineage

    def capture_plan(df):
        plans.append(physical_plan(df))
        return df

    monkeypatch.setattr(
        TfidfFeatures, "of", lambda df, rules: original_of(capture_plan(df), rules)
    )
    monkeypatch.setattr(
        dataset, "cut_lineage", lambda df: original_cut_lineage(capture_plan(df))
    )
    prepare_dataset(make_corpus(spark, make_separable_reviews(range(30))), RULES)
    assert len(plans) == 2
    assert not any("Generate" in plan or "UDF" in plan for plan in plans)


def test_term_counts_are_combined_across_batches_within_task():
    batch = pa.record_batch([["a b a", "b", None]], names=["words"])
    totals = pa.Table.from_batches(bags.tally([batch] * 40)).sort_by("term")
    assert list(zip(*totals.to_pydict().values())) == [
        ("a", 80, 40),
        ("b", 80, 80),
        (None, 0, 80),
    ]


def test_high_cardinality_terms_flush_in_bounded_batches_without_loss(monkeypatch):
    monkeypatch.setattr(bags, "_BYTES_PER_MERGE", 1_000)
    batches = (pa.record_batch([[f"a w{n} a"]], names=["words"]) for n in range(300))
    partial_counts = list(bags.tally(batches))
    assert max(batch.nbytes for batch in partial_counts) < 1_100
    totals = (
        pa.Table.from_batches(partial_counts)
        .group_by("term")
        .aggregate([("term_count", "sum")])
    )
    expected = {None: 0, "a": 600} | {f"w{n}": 1 for n in range(300)}
    assert dict(zip(*totals.to_pydict().values())) == expected


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
@pytest.mark.parametrize("texts", [[], [None], [None, *TEXTS, None, "\x08\x0e\x00 a "]])
def test_sliced_array_is_split_on_every_separator(texts, kind):
    words = bags._split_words(pa.array(["x y", *texts, "z"], kind)[1:-1]).to_pylist()
    expected = [
        [] if text is None else re.split(r"\s", text, flags=re.ASCII) for text in texts
    ]
    assert [[word[:-1] for word in document] for document in words] == expected
