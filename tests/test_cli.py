import csv
from pathlib import Path

import pytest

from starsift.cli import main
from starsift.plans.catalog import QUERIES
from starsift.sources.stored import read_stored_table
from tests import awkward
from tests.support import make_separable_reviews


@pytest.fixture(scope="module")
def finished_run(spark, tmp_path_factory):
    """Return a full run's output directory. A third of the input rows are duplicates of one null-ID record."""
    export_dir = tmp_path_factory.mktemp("exports")
    output_dir = str(tmp_path_factory.mktemp("run"))
    reviews = make_separable_reviews(range(200))
    reviews += [reviews[1] | {"review_id": None}] * 100 + [reviews[2] | {"overall": 3}]
    with open(export_dir / "reviews.csv", "w", newline="") as csv_file:
        csv.writer(csv_file).writerows(
            [awkward.HEADER.split(","), *(r.values() for r in reviews)]
        )
    main(["run", str(export_dir), output_dir])
    return output_dir


def test_run_writes_summary_and_reports(spark, finished_run):
    (summary,) = read_stored_table(spark, finished_run, "summary").collect()
    assert (summary.n_loaded, summary.n_documents) == (301, 300)
    assert summary.n_train + summary.n_test == 300
    assert 40 <= summary.n_test <= 80
    assert (summary.best_model, summary.auc, summary.accuracy) == (
        "logistic_regression",
        1,
        1,
    )
    assert summary.pct_positive + summary.pct_negative == pytest.approx(100)
    row_counts = {
        "funnel": 4,
        "exploration": 6,
        "model_metrics": 2,
        "classification_report": 5,
    }
    assert {
        name: read_stored_table(spark, finished_run, name).count()
        for name in row_counts
    } == row_counts


def test_run_writes_only_quarantine_when_all_records_are_rejected(tmp_path, spark):
    (tmp_path / "a.csv").write_text("1;A;;5;semicolons;;;;s;1\n")
    with pytest.raises(ValueError, match="rejected"):
        main(["run", str(tmp_path / "a.csv"), str(tmp_path / "out")])
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["quarantine"]


def test_obsolete_lists_oldest_version_after_second_refresh(
    finished_run, small_dir, tmp_path, capsys
):
    feed_path = f"{small_dir}/review_feed.parquet"
    for _ in range(2):
        main(["refresh", feed_path, str(tmp_path), "--models", finished_run])
    assert "avg_probability" in capsys.readouterr().out
    main(["obsolete", str(tmp_path / "product_sentiment")])
    assert capsys.readouterr().out.split() == [
        str(min(tmp_path.glob("product_sentiment/v*")))
    ]


def test_ask_prints_predictions_in_input_order(finished_run, capsys):
    main(["ask", finished_run, "Superb, and moving!", "Dull; awful.", "--clean"])
    stdout = capsys.readouterr().out
    assert (
        stdout.index("Positive")
        < stdout.index("Dull; awful....")
        < stdout.index("Negative")
    )


def test_score_writes_predictions_for_stored_table(spark, finished_run):
    main(
        [
            "score",
            f"{finished_run}/reviews",
            finished_run,
            "--text-column",
            "review_text",
        ]
    )
    scored = read_stored_table(spark, finished_run, "scored")
    assert scored.count() == 301
    assert scored.filter("(overall = 1) <> (sentiment = 'Negative')").isEmpty()


def test_prepare_accounts_for_every_merged_review(spark, small_dir, tmp_path):
    feed_path, reviews_path = (
        f"{small_dir}/{name}.parquet" for name in ("review_feed", "reviews")
    )
    main(["merge", feed_path, str(tmp_path), "--start-from", reviews_path])
    main(["prepare", str(tmp_path / "current_reviews"), str(tmp_path)])
    merged_ids, labelled_ids, dropped_ids = (
        {row.review_id for row in read_stored_table(spark, tmp_path, name).collect()}
        for name in ("current_reviews", "labelled", "dropped")
    )
    assert labelled_ids | dropped_ids == merged_ids
    assert read_stored_table(spark, tmp_path, "funnel").orderBy(
        "stage_no"
    ).first().n == len(merged_ids)


def test_show_and_result_print_same_stream_output(
    finished_run, small_dir, tmp_path, capsys
):
    requests_path = f"{small_dir}/score_requests.parquet"
    main(["stream", "answers", requests_path, str(tmp_path), "--models", finished_run])
    main(["show", str(tmp_path / "answers"), "--rows", "3"])
    show_output = capsys.readouterr().out
    assert "only showing top 3 rows" in show_output
    main(["result", "answers", str(tmp_path), "--rows", "3"])
    assert capsys.readouterr().out == show_output


def test_query_prints_and_writes_result(spark, small_dir, tmp_path, capsys):
    main(["query", "class_share", small_dir, "--output", str(tmp_path)])
    assert "Positive" in capsys.readouterr().out
    assert read_stored_table(spark, tmp_path, "class_share").count() == 2


def test_every_named_query_is_documented():
    query_docs = Path(__file__).parents[1].joinpath("docs", "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []
