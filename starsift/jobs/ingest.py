"""Review ingestion from CSV exports and from the change feed of new and updated reviews."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import csv_records, revisions
from starsift.sources import csv_files, files
from starsift.sources.schemas import REVIEWS
from starsift.sources.stored import ReviewTable, store
from starsift.sources.tables import reviews_from_rows
from starsift.workspace import Scratch

log = logging.getLogger(__name__)

# Exports may have duplicate or missing ids, so reviews are keyed by source file and line number.
EXPORT_KEY = ("file_name", "line_no")
VERSION_COLUMNS = (*REVIEWS.names, "change_id", "posted_at")


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading CSV exports.

    `by_header` maps columns by each file's header row instead of by position. `set_aside` holds
    records (`file_name`, `csv_text`) that the producer could not write to a file because their
    record boundary is ambiguous; they are added to the quarantine. A load that rejects every record
    of a non-empty input fails unless `may_reject_all` is set.
    """

    by_header: bool = False
    set_aside: DataFrame | None = None
    may_reject_all: bool = False

    def sort(self, records: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Parse split CSV records and return the typed reviews and the rejected records."""
        bind = (
            csv_records.bind_by_header
            if self.by_header
            else csv_records.bind_by_position
        )
        bound_records = bind(records)
        rejected = csv_records.rejected_records(bound_records)
        if self.set_aside is not None:
            reason = F.lit("bad_quotes").alias("reason")
            upstream_rejects = self.set_aside.select("file_name", "csv_text", reason)
            rejected = rejected.unionByName(upstream_rejects, allowMissingColumns=True)
        return csv_records.parse_reviews(bound_records), rejected


DEFAULT_LOAD = LoadOptions()


def load_exports(
    spark: SparkSession,
    input_dir: str,
    output: str,
    fallback_rows: Iterable[Sequence | dict] | None = None,
    options: LoadOptions = DEFAULT_LOAD,
) -> DataFrame:
    """Load a directory of CSV exports into `reviews`, writing rejected records to `quarantine`.

    Each review includes its `file_name` and `line_no`. Loaded and rejected counts are logged. If
    the load fails because all records were rejected, the existing `reviews` table is unchanged. A
    missing directory raises an error unless `fallback_rows` are provided to write instead.
    """
    if fallback_rows is not None and not files.exists(spark, input_dir):
        log.warning("No CSV exports at %s; storing the fallback rows", input_dir)
        source_columns = {
            "file_name": F.lit(""),
            "line_no": F.monotonically_increasing_id() + 1,
        }
        fallback_reviews = reviews_from_rows(spark, fallback_rows).coalesce(1)
        return store(fallback_reviews.withColumns(source_columns), output, "reviews")

    with Scratch(spark, "exports") as scratch:
        reviews, rejected = options.sort(
            csv_files.read_records(spark, input_dir, scratch)
        )
        n_rejected = store(rejected, output, "quarantine").count()
        if n_rejected and not options.may_reject_all and reviews.isEmpty():
            raise ValueError(
                f"All {n_rejected} records of {input_dir} were rejected; see quarantine"
            )
        loaded = store(reviews, output, "reviews")
    log.info("Loaded %d reviews and rejected %d records", loaded.count(), n_rejected)
    return loaded


def current_reviews(spark: SparkSession, output: str) -> ReviewTable:
    """Return the target table for change feed upserts."""
    return ReviewTable(spark, output, "current_reviews")


def seed_current_reviews(reviews: DataFrame, output: str) -> None:
    """Initialize `current_reviews` if it does not exist. Review ids must be unique."""
    table = current_reviews(reviews.sparkSession, output)
    if not table.live_parts():
        table.replace(revisions.as_initial_versions(reviews).select(*VERSION_COLUMNS))


def merge_feed(feed: DataFrame, output: str) -> DataFrame:
    """Upsert change feed rows into `current_reviews` and return the updated table.

    Only the feed rows are written. The table tracks each review's version, so the merge is
    idempotent and independent of batch boundaries and arrival order.
    """
    table = current_reviews(feed.sparkSession, output)
    table.append(feed.select(*VERSION_COLUMNS))
    return table.read()
