"""End-to-end query tests against sample, edge-case and empty datasets."""

import struct
from hashlib import sha256

import pytest

from starsift.llm import inputs, queries
from starsift.llm.__main__ import main
from tests.llm import test_decontamination, test_line_dedup, test_pii
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_rows,
    read_rows,
    run_sql,
    write_tables,
)
from tests.llm.test_embedding_dedup import EDGE_CASE_EMBEDDINGS, clustered_rows
from tests.llm.test_tokens import reference_encode, reference_decode
from tests.support import assert_same_rows

STATEMENTS = {
    queries.benchmark_decontamination: queries.BENCHMARK_DECONTAMINATION_SQL,
    queries.line_dedup: queries.LINE_DEDUP_SQL,
    queries.substring_dedup: queries.SUBSTRING_DEDUP_SQL,
    queries.embedding_dedup: queries.EMBEDDING_DEDUP_SQL,
    queries.minhash_dedup: queries.MINHASH_DEDUP_SQL,
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    tables = {
        "documents": [(*row, "en") for row in EDGE_CASE_ROWS]
        + test_line_dedup.random_rows(),
        "benchmark": test_decontamination.ITEMS,
        "embeddings": EDGE_CASE_EMBEDDINGS + clustered_rows(8, 0.2),
        "labels": [
            (1, 1, None),
            (2, None, 1),
            (3, 0, 0),
            (9_000, 1, 0),
            (None, None, None),
        ],
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return (
        write_tables(corpus_dir, **tables)
        if request.param == "odd"
        else write_tables(corpus_dir)
    )


@pytest.fixture
def texts(data_dir):
    return [
        (doc_id, text or "") for doc_id, text, *_ in read_rows(data_dir, "documents")
    ]


def sha256_hex(content):
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, query):
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(data_dir, STATEMENTS[query])
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_token_counts(spark, data_dir, texts):
    tokenizer_name = inputs.BYTE_LEVEL_TOKENIZER
    counts = [
        (n, len(text.encode()), len(reference_encode(tokenizer_name, text)))
        for n, text in texts
    ]
    assert_rows(
        queries.token_counts(spark, data_dir), [(*row, row[2] > 512) for row in counts]
    )


def test_bpe_round_trip_digests_match_reference(spark, data_dir, texts):
    def compute_digests(text):
        token_ids = reference_encode(inputs.WORD_TOKENIZER, text)
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        return (
            len(token_ids),
            sha256_hex(packed),
            sha256_hex(reference_decode(inputs.WORD_TOKENIZER, token_ids)),
        )

    assert_rows(
        queries.bpe_round_trip(spark, data_dir),
        [(n, *compute_digests(text)) for n, text in texts],
    )


def test_pii_summary_by_kind_matches_reference(spark, data_dir, texts):
    def summarize_pii(text):
        spans = test_pii.reference_pii_spans(text)
        kinds = [span[0] for span in spans]
        serialized = ",".join("%s:%d:%d" % span for span in spans)
        return (
            *map(kinds.count, ["email", "ip", "card", "phone"]),
            sha256_hex(serialized),
            serialized,
            0,
        )

    assert_rows(
        queries.personal_data(spark, data_dir),
        [(n, *summarize_pii(text)) for n, text in texts],
    )


@pytest.mark.parametrize("query", [queries.language_id, queries.quality_resampling])
def test_model_query_returns_prediction_for_every_document(
    spark, data_dir, texts, query
):
    predictions_df = query(spark, data_dir).drop("cross_entropy").dropna()
    assert_rows(predictions_df.select("doc_id"), [(doc_id,) for doc_id, _ in texts])


def test_cli_writes_parquet_output(spark, small_dir, tmp_path):
    main(["bpe_round_trip", small_dir, str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.count() == len(read_rows(small_dir, "documents"))
