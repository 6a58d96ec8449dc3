import pytest

import corpus_pipeline
from starsift.workspace import materialize_to_parquet
from tests.llm.support import (
    EDGE_CASE_ROWS,
    INVALID_KEY_ROWS,
    make_documents_df,
    replace_random_words,
    random_text,
    write_tables,
)
from tests.llm.test_quality import GOOD, JUNK, LABELS

FOOTER = random_text("footer", 12)
ORIGINAL = random_text("original", 300)
ITEM = random_text("item", 20)
PLANTED = [
    *((n, f"{random_text(n, 30)}\n{FOOTER}") for n in range(400, 405)),
    (399, FOOTER),
    (500, ORIGINAL),
    (501, ORIGINAL),
    (502, replace_random_words(ORIGINAL, 1, 2)),
    (600, f"{random_text(600, 40)} {ITEM}"),
]


@pytest.fixture
def data_dir(tmp_path):
    labels = [(doc_id, int(is_target), 0) for doc_id, is_target in LABELS]
    rows = GOOD + JUNK + PLANTED
    return write_tables(tmp_path, documents=rows, labels=labels, benchmark=[(1, ITEM)])


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, data_dir):
    rows = (
        GOOD
        + JUNK
        + PLANTED
        + EDGE_CASE_ROWS[:6]
        + EDGE_CASE_ROWS[7:8]
        + INVALID_KEY_ROWS
    )
    docs_df, dropped_ids_by_stage = make_documents_df(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize_to_parquet(stage(spark, docs_df, data_dir), "test")
        assert result_df.dtypes == docs_df.dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs_df, result_df)
        )
        docs_df, dropped_ids_by_stage[name] = result_df, input_ids - output_ids
    assert dropped_ids_by_stage == {
        "quality": set(dict(JUNK)),
        "line_dedup": {399},
        "near_dedup": {501, 502, 9_101},
        "decontamination": {600},
    }
    retained = {row.doc_id: row for row in docs_df.collect()}
    assert (retained[400].text, retained[400].n_chars) == (
        random_text(400, 30),
        len(random_text(400, 30)),
    )
    assert retained[404].text.endswith(FOOTER)
    assert {value for row in retained.values() for value in row[5:]} == {"extra"}
    assert (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).count()
        == docs_df.count()
    )


def test_end_to_end_run_tokenizes_retained_documents(spark, data_dir):
    encoded = {
        row.doc_id: row for row in corpus_pipeline.run(spark, data_dir).collect()
    }
    assert set(encoded) == {*dict(GOOD), *range(400, 405), 500}
    assert (
        encoded[400].decoded.replace(" ", "").split("</w>")[:-1]
        == random_text(400, 30).split()
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded.values())


def test_line_dedup_does_not_resplit_long_document_per_line(spark, data_dir):
    rows = [(0, f"{FOOTER}\nshort\n" * 50_000), *((n, FOOTER) for n in range(1, 6))]
    deduped_df = corpus_pipeline.dedup_lines(
        spark, make_documents_df(spark, rows), data_dir
    )
    assert dict(deduped_df.select("doc_id", "text").collect()) == {
        0: "short\n" * 50_000,
        5: FOOTER,
    }


def test_empty_input_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).isEmpty()
