"""Persistent index of line hashes, stored as levelled sorted runs in the style of an LSM tree."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.sources import files
from starsift.sources.stored import Part, VersionedFolder

# Use 128 bits because 64-bit line hashes would collide in a large corpus.
LINE_HASH_COLUMNS = ["hash_high", "hash_low"]

_RUN_SCHEMA = "hash_high long, hash_low long, n_documents long, owner long"
_LAYOUT_FILE = "_layout.json"


class LineIndex:
    """Tracks each line's document frequency and `owner`, the document that retains the line.

    The owner is the largest `doc_id` containing the line in the first batch where it appears. Each
    batch adds one run, and two runs at the same level are compacted into one at the next level, so
    the run count never exceeds the bit length of the batch count. A run is a bucketed, sorted
    Parquet table, so sort-merge joins shuffle only the batch and compaction needs no shuffle.

    The index is persisted in its folder and supports one writer at a time. A run becomes visible
    only once complete, so a failed batch can be retried. The bucket count is fixed at creation and
    defaults to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int | None = None):
        self.spark = spark
        self.runs = VersionedFolder(spark, folder)
        layout_path = files.join(folder, _LAYOUT_FILE)
        if not files.exists(spark, layout_path):
            n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            files.write_text(spark, layout_path, json.dumps({"n_buckets": n_buckets}))
        self.n_buckets = json.loads(files.read_text(spark, layout_path))["n_buckets"]

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add lines (`LINE_HASH_COLUMNS` and `doc_id`) from documents that are not yet indexed.

        Batch ids must increase. A batch that is already in the index is skipped.
        """
        if batch_id < (next_version := self.runs.next_version()):
            return
        by_line = lines.groupBy(*LINE_HASH_COLUMNS)
        new_lines = self._in_buckets(by_line.agg(F.max("doc_id").alias("owner")))
        for run in self.runs.live_parts():
            new_lines = new_lines.join(
                self._read(run).hint("merge"), LINE_HASH_COLUMNS, "left_anti"
            )
        counts = self._in_buckets(
            by_line.agg(F.count_distinct("doc_id").alias("n_documents"))
        )
        self._write(
            counts.join(new_lines.hint("merge"), LINE_HASH_COLUMNS, "left"),
            next_version,
            batch_id,
        )
        self._compact()

    def entries(self) -> DataFrame:
        """Return one row per distinct line with `LINE_HASH_COLUMNS`, `n_documents` and `owner`."""
        runs = [self._read(run) for run in self.runs.live_parts()]
        if not runs:
            return self.spark.createDataFrame([], _RUN_SCHEMA)
        return reduce(
            lambda acc, run: _merge_runs(run, self._in_buckets(acc)), reversed(runs)
        )

    def _compact(self) -> None:
        while len(runs := self.runs.live_parts()) > 1 and _compaction_level(
            runs[-2]
        ) <= _compaction_level(runs[-1]):
            older, newer = runs[-2:]
            self._write(
                _merge_runs(self._read(older), self._read(newer)),
                older.first,
                newer.last,
            )

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.n_buckets, *LINE_HASH_COLUMNS)

    def _write(self, df: DataFrame, first_version: int, last_version: int) -> None:
        with self.runs.new_part(
            first_version, last_version
        ) as run, self._table_name() as name:
            writer = df.write.bucketBy(self.n_buckets, *LINE_HASH_COLUMNS).sortBy(
                *LINE_HASH_COLUMNS
            )
            writer.saveAsTable(name, format="parquet", path=self._location(run))

    def _read(self, run: Part) -> DataFrame:
        key = ", ".join(LINE_HASH_COLUMNS)
        location = self._location(run).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY ({key}) "
                f"SORTED BY ({key}) INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    def _location(self, run: Part) -> str:
        """Return the run's qualified path; the catalog resolves relative paths in the warehouse."""
        file_system, location = files.get_fs_and_path(self.spark, run.path)
        return file_system.makeQualified(location).toString()

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files in place.

        A table is needed because Spark keeps bucketing metadata only in the catalog.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _compaction_level(run: Part) -> int:
    return (run.last - run.first + 1).bit_length()


def _merge_runs(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Merge two runs, summing their counts. For a line in both, only the older run has an owner."""
    newer = newer.toDF(*LINE_HASH_COLUMNS, "n_newer", "newer_owner")
    n_documents = F.zeroifnull("n_documents") + F.zeroifnull("n_newer")
    return older.join(newer.hint("merge"), LINE_HASH_COLUMNS, "full").select(
        *LINE_HASH_COLUMNS,
        n_documents.alias("n_documents"),
        F.coalesce("owner", "newer_owner").alias("owner"),
    )
