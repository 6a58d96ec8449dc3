import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starsift.llm.line_dedup import (
    LineDedupConfig,
    drop_repeated_lines_incremental,
    drop_repeated_lines,
)
from starsift.llm.line_index import LineIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    INVALID_KEY_ROWS,
    assert_rows,
    make_documents_df,
    random_text,
)
from tests.support import physical_plan

FOOTER = random_text("edge", 60)


def random_rows():
    rng = random.Random(5)
    line_pool = [random_text(n, rng.randrange(6, 12)) for n in range(60)] + [
        "",
        "é" * 39,
        "é" * 40,
        "É" * 40,
    ]
    formatters = [str, str.upper, " \t{}\r".format, " {}".format]
    docs = (
        rng.choices(line_pool, k=rng.randrange(1, 12)) + [FOOTER] * (n % 3)
        for n in range(90)
    )
    return [
        (n, "\n".join(rng.choice(formatters)(line) for line in lines))
        for n, lines in enumerate(docs)
    ]


def reference_line_dedup(rows):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    owner_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def assert_matches_reference(spark, n_batches):
    rows = (
        random_rows()
        + EDGE_CASE_ROWS
        + INVALID_KEY_ROWS
        + [(77, random_text("one id", 20))] * 6
    )
    deduped_df = drop_repeated_lines(
        make_documents_df(spark, rows), n_batches=n_batches
    )
    assert_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"),
        reference_line_dedup(rows),
    )


@pytest.mark.parametrize("n_batches", [1, 7])
def test_result_is_independent_of_batch_count(spark, n_batches):
    assert_matches_reference(spark, n_batches)


def test_handles_skewed_lines_without_broadcast_joins(spark, as_if_large):
    assert_matches_reference(spark, n_batches=3)


def test_incremental_dedup_uses_prior_batches_and_is_idempotent(spark, tmp_path):
    def process_batch(batch_id, *rows):
        index = LineIndex(spark, str(tmp_path))
        config = LineDedupConfig(min_documents=2)
        deduped_df = drop_repeated_lines_incremental(
            make_documents_df(spark, rows), batch_id, index, config
        )
        return dict(deduped_df.select("doc_id", "text").collect())

    assert process_batch(0, (1, f"first\n{FOOTER}")) == {1: f"first\n{FOOTER}"}
    for _ in range(2):
        assert process_batch(1, (2, f"{FOOTER}\nsecond")) == {2: "second"}
    assert LineIndex(spark, str(tmp_path)).entries().first()[2:] == (2, 1)


def test_index_runs_are_sorted_compacted_and_intact_after_failed_batch(spark, tmp_path):
    def make_batch(batch_id):
        hashes_df = spark.range(batch_id * 10, 50)
        return hashes_df.selectExpr(
            "id AS hash_high", "id AS hash_low", f"{batch_id}L AS doc_id"
        )

    index = LineIndex(spark, str(tmp_path / "it's an index"), n_buckets=2)
    for batch_id in range(5):
        index.add(make_batch(batch_id), batch_id)
    with pytest.raises(Exception, match="lost executor"):
        index.add(
            make_batch(0).withColumn(
                "doc_id", F.raise_error("lost executor").cast("long")
            ),
            5,
        )

    assert [(run.first, run.last) for run in index.runs.live_parts()] == [
        (0, 3),
        (4, 4),
    ]
    assert_rows(index.entries(), [(n, n, n // 10 + 1, 0) for n in range(50)])
    assert "Exchange" not in physical_plan(index.entries())
    for path in tmp_path.rglob("*.parquet"):
        hashes = pq.read_table(path)["hash_high"].to_pylist()
        assert hashes == sorted(hashes)
