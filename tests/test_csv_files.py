"""Tests for CSV ingestion. All malformed records are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from starsift.jobs import ingest
from starsift.sources import csv_files
from starsift.sources.schemas import REVIEWS
from starsift.sources.stored import read_stored_table
from starsift.workspace import Scratch, cut_lineage
from tests import awkward
from tests.support import configured, make_review

SPLIT_SIZES = [37, 500, 2**27]


def write(directory, file_name, records, line_ending="\n"):
    directory.mkdir(exist_ok=True)
    (directory / file_name).write_bytes(
        "".join(record + line_ending for record in records).encode()
    )
    return str(directory)


def collect_raw_records(records_df):
    text = F.coalesce("csv_text", F.array_join("fields", ","))
    return sorted(records_df.select("file_name", "line_no", text).collect())


def read(spark, path, split_bytes=2**27):
    """Return (line number, text) records grouped by file name."""
    with configured(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        lines = cut_lineage(csv_files.read_lines(spark.read, str(path)))
    with Scratch(spark, "test") as scratch:
        rows = collect_raw_records(csv_files.assemble_records(lines, scratch))
    records_by_file = {}
    for file_name, *record in rows:
        records_by_file.setdefault(file_name, []).append(tuple(record))
    return records_by_file


def parser_state_after(text):
    """Return the state of a character-by-character CSV parser after consuming `text`."""
    state = "start"
    for character in text:
        if state == "quoted":
            state = "after_quote" if character == '"' else state
        elif character == ",":
            state = "start"
        elif character == '"' and state != "plain":
            state = "quoted"
        elif character in '"\r\n' or state == "after_quote":
            return "broken"
        else:
            state = "plain"
    return state


def reference_read_records(lines):
    records, pending = [], []
    for numbered_line in enumerate(lines, start=1):
        if (
            pending
            and parser_state_after('"' + numbered_line[1].removesuffix("\r"))
            == "broken"
        ):
            records, pending = records + pending, []
        pending.append(numbered_line)
        text = "\n".join(line for _, line in pending)
        if parser_state_after(text) != "quoted":
            records, pending = [*records, (pending[0][0], text)], []
    return [(line_no, text.removesuffix("\r")) for line_no, text in records + pending]


@pytest.mark.parametrize("split_bytes", SPLIT_SIZES)
def test_records_are_reassembled_across_file_splits(spark, tmp_path, split_bytes):
    records = [record or "" for record in awkward.WELL_FORMED_RECORDS]
    records.append('1,"' + "a line without quotes\n" * 20 + '",end')
    actual = read(spark, write(tmp_path, "a b+c%.csv", records), split_bytes)
    assert [text for _, text in actual["a b+c%.csv"]] == records


@pytest.mark.parametrize("split_bytes", SPLIT_SIZES)
def test_random_quoting_matches_sequential_parser(spark, tmp_path, split_bytes):
    rng = random.Random(7)
    expected = {}
    for number, alphabet in enumerate(
        ['""a,', '"aa,,', '"' + "a," * 20, '",', '"",\r'] * 2
    ):
        lines = ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(200)]
        write(tmp_path, f"{number}.csv", lines)
        expected[f"{number}.csv"] = reference_read_records(lines)
    assert read(spark, tmp_path, split_bytes) == expected


def test_records_stay_intact_when_split_size_changes_before_collect(spark, tmp_path):
    records = [
        f'{number},"a","two\nlines"' if number % 2 else '"one"' for number in range(40)
    ]
    with Scratch(spark, "test") as scratch:
        records_df = csv_files.read_records(
            spark, write(tmp_path, "a.csv", records), scratch
        )
        with configured(spark, {"spark.sql.files.maxPartitionBytes": 37}):
            assert [text for *_, text in collect_raw_records(records_df)] == records


def test_unclosed_quote_does_not_consume_following_records(spark, tmp_path):
    records = [
        '1,"never closed',
        *(f"{number},plain" for number in range(40)),
        '2,"two\nlines"',
    ]
    actual = read(spark, write(tmp_path, "a.csv", records), split_bytes=50)
    assert [text for _, text in actual["a.csv"]] == records


def test_file_names_are_relative_to_input_directory(spark, tmp_path):
    for day in ("day=1", "other day"):
        write(tmp_path / day, "a.csv", [day])
    assert set(read(spark, tmp_path)) == {"day=1/a.csv", "other day/a.csv"}
    assert read(spark, tmp_path / "day=1" / "a.csv") == {"a.csv": [(1, "day=1")]}


def test_reads_gzip_file_with_bom_and_crlf(spark, tmp_path):
    content = '\ufeffa,b\r\n"x\r\ny","z\nz"\r\nlast,line'
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(content.encode()))
    actual = read(spark, tmp_path)["a.csv.gz"]
    assert [text for _, text in actual] == ["a,b", '"x\r\ny","z\nz"', "last,line"]


def test_csv_round_trip_preserves_reviews(spark, tmp_path):
    content = io.StringIO()
    csv.writer(content, lineterminator="\n", quoting=csv.QUOTE_NONNUMERIC).writerows(
        row.values() for row in awkward.REVIEWS
    )
    input_dir = write(
        tmp_path / "in", "a.csv", [awkward.HEADER, content.getvalue()[:-1]]
    )
    loaded = ingest.load_exports(spark, input_dir, str(tmp_path / "out"))
    actual = loaded.orderBy("line_no").select(*REVIEWS.names).collect()
    assert actual == [
        tuple(None if v == "" else v for v in row.values()) for row in awkward.REVIEWS
    ]


def test_rejects_are_quarantined_and_rerun_overwrites_both_tables(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    valid_record = "1,A,,5.0,text,,,,head,five"
    first_dir = write(
        tmp_path / "first", "a.csv", [awkward.HEADER, 'a"b', valid_record, "", "1,2"]
    )
    (loaded,) = ingest.load_exports(spark, first_dir, output_dir).collect()
    assert (loaded.overall, loaded.unix_review_time, loaded.line_no) == (5, None, 3)
    rejects = read_stored_table(spark, output_dir, "quarantine").select(
        "line_no", "csv_text", "reason"
    )
    assert sorted(rejects.collect()) == [
        (2, 'a"b', "bad_quotes"),
        (4, "", "empty"),
        (5, "1,2", "too_few_fields"),
    ]

    ingest.load_exports(
        spark, write(tmp_path / "second", "a.csv", [valid_record] * 3), output_dir
    )
    assert read_stored_table(spark, output_dir, "reviews").count() == 3
    assert read_stored_table(spark, output_dir, "quarantine").isEmpty()


def test_load_handles_mixed_line_endings(spark, tmp_path):
    records = [awkward.HEADER, '1,A,,5,"a\r\nb\r",,,,s,7', '2,A,,5,"c\n",,,,s,"8"']
    write(tmp_path / "in", "windows.csv", records, "\r\n")
    input_dir = write(tmp_path / "in", "unix.csv", records)
    loaded = ingest.load_exports(spark, input_dir, tmp_path / "out")
    actual = sorted(loaded.select("review_text", "unix_review_time").collect())
    assert actual == [("a\r\nb\r", 7)] * 2 + [("c\n", 8)] * 2


def test_by_header_maps_columns_per_file(spark, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    header = '"Review Text",extra,overall'
    write(input_dir, "few.csv", [header, "fine,x,4", header, "too,few"])
    write(input_dir, "ids.csv", ["review_id,asin", "7,asin"])
    write(input_dir, "bare.csv", [",A,,5,text,,,,s,1"])
    loaded = ingest.load_exports(
        spark, input_dir, output_dir, options=ingest.LoadOptions(by_header=True)
    )
    actual = loaded.orderBy("file_name").select(
        "review_id", "asin", "overall", "review_text"
    )
    assert actual.collect() == [(None, None, 4, "fine"), (7, "asin", None, None)]
    rejects = read_stored_table(spark, output_dir, "quarantine").select(
        "file_name", "csv_text", "reason"
    )
    assert sorted(rejects.collect()) == [
        ("bare.csv", ",A,,5,text,,,,s,1", "no_header"),
        ("few.csv", "too,few", "too_few_fields"),
    ]


def test_fully_rejected_load_fails_and_preserves_existing_table(spark, tmp_path):
    output_dir = tmp_path / "out"
    ingest.load_exports(
        spark, write(tmp_path / "good", "a.csv", ["1,A,,5,t,,,,s,1"]), output_dir
    )
    malformed_dir = write(tmp_path / "bad", "a.csv", [awkward.HEADER, "1;A"])
    with pytest.raises(ValueError, match="All 1 records"):
        ingest.load_exports(spark, malformed_dir, output_dir)
    assert read_stored_table(spark, output_dir, "reviews").count() == 1
    assert read_stored_table(spark, output_dir, "quarantine").first().csv_text == "1;A"


def test_missing_directory_fails_unless_fallback_rows_are_given(spark, tmp_path):
    missing_dir = str(tmp_path / "missing")
    output_dir = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError):
        ingest.load_exports(spark, missing_dir, output_dir)

    fallback_rows = [make_review(1), make_review(2)]
    fallback = ingest.load_exports(spark, missing_dir, output_dir, fallback_rows)
    assert sorted(fallback.select("review_id", "line_no").collect()) == [(1, 1), (2, 2)]
    existing_dir = write(tmp_path / "in", "a.csv", [awkward.HEADER])
    loaded = ingest.load_exports(spark, existing_dir, output_dir, fallback_rows)
    assert loaded.isEmpty()
    assert loaded.dtypes == fallback.dtypes
