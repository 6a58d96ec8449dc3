"""Versioned Parquet output tables that stay consistent across job failures and retries.

Each write goes to a new subdirectory (a part), named after its version range, and is committed by
a completion marker. Data is never overwritten or deleted, so readers see a consistent snapshot.
A small manifest of potentially live parts lets readers avoid listing all the superseded ones.
"""

import json
import math
import re
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.operators.pruning import build_id_range_filter
from starsift.operators.revisions import apply_changes, get_latest_versions
from starsift.sources import files

MAX_LIVE_PARTS = 16

_COMPLETE = "_COMPLETE"
_RECENT = "_recent_parts.json"
# Tells readers how to merge a table's parts when a plain union is not enough.
_MERGE_RULE = "_merge_rule.json"
_PART_NAME = re.compile(r"v(\d+)-(\d+)-at\d+")


class Part(NamedTuple):
    """A subdirectory containing versions `first` to `last`, inclusive."""

    first: int
    last: int
    path: str


class VersionedFolder:
    """A directory of versioned parts, where later and wider version ranges take precedence."""

    def __init__(self, spark: SparkSession, folder: str, *names: str):
        self.spark = spark
        self.path = files.join(folder, *names)

    def live_parts(self, before: float = math.inf) -> list[Part]:
        """Return the committed parts in the current snapshot, oldest first.

        Pass the latest version as `before` to get the snapshot that preceded it.
        """
        live = []
        for part in sorted(
            self._recent_parts(), key=lambda p: (-p.last, p.first, p.path)
        ):
            if part.last < before and files.exists(
                self.spark, files.join(part.path, _COMPLETE)
            ):
                live.insert(0, part)
                before = part.first
        return live

    def newest_part(self) -> Part:
        """Return the committed part with the highest version."""
        live = self.live_parts()
        if not live:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return live[-1]

    def obsolete_parts(self) -> list[Part]:
        """Return superseded and orphaned parts, which a retention job may delete once unused."""
        live = self.live_parts()
        latest_version = live[-1].last if live else -1
        return sorted(
            p for p in self._all_parts() if p not in live and p.last < latest_version
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        live = self.live_parts()
        return live[-1].last + 1 if live else 0

    @contextmanager
    def new_part(self, first: int, last: int) -> Iterator[Part]:
        """Yield a new part to write to, and commit it if the block exits without an error."""
        name = f"v{first:08d}-{last:08d}-at{time.time_ns()}"
        part = Part(first, last, files.join(self.path, name))
        yield part
        # Update the manifest before committing, so that it never omits a live part.
        manifest = json.dumps(
            [p.path.rpartition("/")[2] for p in (*self.live_parts(), part)]
        )
        files.write_text(
            self.spark, files.join(self.path, _RECENT), manifest, replace=True
        )
        files.write_text(self.spark, files.join(part.path, _COMPLETE))

    def _recent_parts(self) -> list[Part]:
        try:
            names = json.loads(
                files.read_text(self.spark, files.join(self.path, _RECENT))
            )
        except (Py4JJavaError, json.JSONDecodeError):
            # The manifest is missing or being rewritten. Fall back to a slower directory listing.
            return self._all_parts()
        return self._parts_named(names)

    def _all_parts(self) -> list[Part]:
        return self._parts_named(files.names_in(self.spark, self.path))

    def _parts_named(self, names: list[str]) -> list[Part]:
        matches = filter(None, map(_PART_NAME.fullmatch, names))
        return [
            Part(int(m[1]), int(m[2]), files.join(self.path, m[0])) for m in matches
        ]


class StoredTable(VersionedFolder):
    """A table with atomic replace and append operations. Supports only a single writer."""

    _merge_rule: dict | None = None
    _schema: StructType | None = None

    def read(self) -> DataFrame:
        """Return the current snapshot of the table, which is unaffected by later writes."""
        parts = self.live_parts()
        if not parts:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return self._combine(parts) if len(parts) > 1 else self._scan(parts)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with `rows` and return the stored rows."""
        return self._scan([self._write(rows, 0, self.next_version())])

    def append(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Append `rows` as the next version and return the stored rows.

        Streams pass their batch ID as `version` to make the append idempotent: if the last batch
        is replayed after a restart, the first committed write takes precedence.
        """
        expected_version = self.next_version()
        version = expected_version if version is None else version
        if version < expected_version - 1:
            raise ValueError(
                f"{self.path} is already past version {version}; was a checkpoint lost?"
            )
        self._compact(before=version)
        return self._scan([self._write(self._reduce(rows), version, version)])

    def _reduce(self, rows: DataFrame) -> DataFrame:
        """Prepare rows for storage in one part. Subclasses deduplicate or aggregate here."""
        return rows

    def _combine(self, parts: list[Part]) -> DataFrame:
        return self._reduce(self._scan(parts))

    def _folded(self, parts: list[Part]) -> DataFrame:
        """Merge parts into the DataFrame that compaction writes."""
        return self._combine(parts)

    def _compact(self, before: int) -> None:
        """Compact small recent parts. A large part is rewritten once newer ones total its size."""
        parts = self.live_parts(before)
        if len(parts) < MAX_LIVE_PARTS:
            return
        sizes = [files.get_size_bytes(self.spark, part.path) for part in parts]
        while len(parts) > 2 and sizes[0] > sum(sizes[1:]):
            del parts[0], sizes[0]
        self._write(self._folded(parts), parts[0].first, parts[-1].last)

    def _write(self, rows: DataFrame, first: int, last: int) -> Part:
        with self.new_part(first, last) as part:
            rows.write.parquet(part.path)
            if self._merge_rule:
                rule = json.dumps(self._merge_rule)
                files.write_text(self.spark, files.join(part.path, _MERGE_RULE), rule)
        self._schema = rows.schema
        return part

    def _scan(self, parts: list[Part]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(files.escape_glob(part.path) for part in parts))


class ReviewTable(StoredTable):
    """A table keyed by `review_id`, where appends are upserts that keep the latest version.

    An upsert writes only the changes, which are merged on read or during compaction.
    Compaction sorts the rows by ID, so that a lookup of a few reviews can skip most files.
    """

    _merge_rule = {"keep": "newest"}

    def find(self, rows: DataFrame, before: float = math.inf) -> DataFrame:
        """Look up the reviews in `rows` as they were stored prior to version `before`.

        `rows` must have the same columns as the table.
        """
        parts = self.live_parts(before)
        if not parts:
            return rows.limit(0)
        candidates = self._scan(parts).filter(build_id_range_filter(rows, "review_id"))
        return get_latest_versions(candidates.join(rows, "review_id", "left_semi"))

    def last_changes(self) -> DataFrame:
        """Return the rows written in the latest table version."""
        return self._scan([self.newest_part()])

    def _reduce(self, rows: DataFrame) -> DataFrame:
        return get_latest_versions(rows)

    def _combine(self, parts: list[Part]) -> DataFrame:
        return apply_changes(self._scan(parts[:1]), self._scan(parts[1:]))

    def _folded(self, parts: list[Part]) -> DataFrame:
        # The deduplication window reuses this range partitioning and sorts within each partition.
        return get_latest_versions(self._scan(parts).repartitionByRange("review_id"))


class TotalsTable(StoredTable):
    """A table of running totals per key. Appends add to the totals; negative values retract."""

    def __init__(
        self, spark: SparkSession, folder: str, *names: str, keys: Sequence[str]
    ):
        super().__init__(spark, folder, *names)
        self.keys = keys
        self._merge_rule = {"keep": "sums", "keys": list(keys)}

    def _reduce(self, rows: DataFrame) -> DataFrame:
        value_columns = [name for name in rows.columns if name not in self.keys]
        sums = rows.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )
        return sums.filter(F.exists(F.array(*value_columns), lambda total: total != 0))


def store(rows: DataFrame, output: str, name: str) -> DataFrame:
    """Replace the table `name` in the output directory with `rows` and return the stored rows."""
    return StoredTable(rows.sparkSession, output, name).replace(rows)


def read_stored_table(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """Read the current snapshot of a stored table by path, applying its merge rule if any."""
    table = StoredTable(spark, folder, *names)
    rule_file = files.join(table.newest_part().path, _MERGE_RULE)
    if not files.exists(spark, rule_file):
        return table.read()
    rule = json.loads(files.read_text(spark, rule_file))
    if rule["keep"] == "sums":
        return TotalsTable(spark, table.path, keys=rule["keys"]).read()
    return ReviewTable(spark, table.path).read()
