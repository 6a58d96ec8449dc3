"""Read CSV files with multiline quoted fields, in parallel within each file.

Spark's `multiLine` reader processes each file in a single task, and one unbalanced quote corrupts
the records after it. This module instead reads files as lines, using regular input splits, and
reassembles the lines into records:

1. Check whether each line ends inside quotes for both starting states, outside and inside quotes.
   For most lines the results match, so the end state does not depend on earlier lines.
2. Aggregate one summary row per split to determine whether the split starts mid-record. The
   continuation lines of such a record are reassigned to the split where the record began.
3. Pass single-line records (the common case) straight through. Only the remaining lines are
   shuffled by split, where a window function finds the first line of each record.

Records end in LF or CRLF, and a file may mix both. If a quote is never properly closed, each
affected line becomes its own record, and those lines are never collected into one group.

An export too large for a single writer may be a directory of chunks, each holding complete records,
in Spark's `partitionBy` layout: `file_name=NAME/first_line=N/any-file`.
"""

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    SparkSession,
    Window,
    WindowSpec,
)
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starsift.functions import csv
from starsift.operators.csv_records import split_records
from starsift.operators.joins import Lookup
from starsift.sources import files
from starsift.workspace import Scratch

_RECORD_COLUMNS = ("file_name", "line_no", "csv_text", "fields", "n_fields")
_CHUNK_PATH_PATTERN = r"(?s)\A(.*/)?file_name=(?:__HIVE_DEFAULT_PARTITION__|([^/]+))/first_line=(\d+)/[^/]+\z"


def read_records(spark: SparkSession, input_dir: str, scratch: Scratch) -> DataFrame:
    """Read all CSV records under a directory. See `assemble_records` for the output.

    File names include any subdirectories, e.g. `2024-07-01/export.csv`.
    """
    if not files.exists(spark, input_dir):
        raise FileNotFoundError(f"No CSV exports at {input_dir}")
    return assemble_records(read_lines(spark.read, input_dir), scratch)


def read_lines(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Read all lines under a directory, each with its relative file path and split offset."""
    lines = reader.text(
        files.escape_glob(input_dir), lineSep="\n", recursiveFileLookup=True
    )
    depth = files.get_path_depth(lines.sparkSession, input_dir)
    prefix_pattern = rf"\A[^/]*+(?://[^/]*+)?(?:/[^/]++){{0,{depth}}}/"
    return lines.select(
        F.regexp_replace("_metadata.file_path", prefix_pattern, "").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def assemble_records(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Assemble lines into parsed records with `file_name` and a 1-based `line_no`.

    `lines` must be the unshuffled output of `read_lines`. This call eagerly scans the files once
    and parses each record once, so the result is cheap to reuse for the lifetime of `scratch`.
    """
    # Materialize the lines: splits depend on the live executor count, so a rescan could differ.
    lines = scratch.store(_parse_single_line_records(_with_quote_transitions(lines)))
    splits = Lookup.of(_describe_splits(lines))
    position = F.col("position")
    numbered = lines.join(splits.hinted(), ["file", "split"]).withColumn(
        "line_no", position + F.col("line_shift")
    )
    start_split = F.when(position < F.col("own_from"), F.col("began_in")).otherwise(
        F.col("split")
    )
    reassembled = _join_lines(
        numbered.filter(~_is_standalone_record()).withColumn("split", start_split)
    )
    single_line_records = numbered.filter(_is_standalone_record()).select(
        *_RECORD_COLUMNS
    )
    return single_line_records.unionByName(scratch.store(split_records(reassembled)))


def _parse_single_line_records(lines: DataFrame) -> DataFrame:
    """Parse single-line records into fields and set their `line` column to null."""
    line = F.col("line")
    is_standalone = _is_standalone_record()
    record = F.when(is_standalone, csv.strip_carriage_return(line))
    partial_record = F.when(~is_standalone, line)
    return split_records(
        lines.withColumns({"csv_text": record, "line": partial_record})
    )


def _join_lines(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each record. All of a record's lines must have the same `split`."""
    line_no = F.col("line_no")
    split_window = Window.partitionBy("file", "split")
    line_window = split_window.orderBy(line_no)
    # A gap in line numbers marks a standalone record, after which no quote is open.
    can_continue = F.col("can_continue") & (
        F.lag(line_no, 1, -1).over(line_window) == line_no - 1
    )
    with_state = _propagate_quote_state(
        lines.withColumn("can_continue", can_continue).withColumn(
            "settles", _resets_quote_state()
        ),
        line_window,
    )
    starts_run = ~(F.col("starts_inside") & F.col("can_continue"))
    closed_run = F.when(~F.col("ends_inside"), F.col("run"))
    is_closed = F.min(closed_run).over(split_window.orderBy(line_no.desc())) == F.col(
        "run"
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct(line_no, "line")))["line"], "\n"
    )
    return (
        with_state.withColumn(
            "run", F.max(F.when(starts_run, line_no)).over(line_window)
        )
        .withColumn("record", F.when(is_closed, F.col("run")).otherwise(line_no))
        .groupBy("file", "split", "record", "file_name")
        .agg(text.alias("text"))
        .select("file_name", "record", csv.strip_carriage_return(F.col("text")))
        .toDF("file_name", "line_no", "csv_text")
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Add each line's `position` within its task and its quote state transition flags."""
    line = F.col("line")
    has_odd_quotes = F.col("is_odd")
    quote_prefixed = F.concat(F.lit('"'), line)
    flagged = lines.withColumn("is_odd", csv.has_odd_quotes(line)).withColumns(
        {
            "position": F.monotonically_increasing_id(),
            "opens": has_odd_quotes & csv.ends_inside_quotes(line),
            "stays_open": ~has_odd_quotes & csv.ends_inside_quotes(quote_prefixed),
            "closes": has_odd_quotes
            & csv.is_well_formed(csv.strip_carriage_return(quote_prefixed)),
        }
    )
    # A line that cannot continue a quoted field is treated as the start of a new record.
    return flagged.withColumn(
        "can_continue", F.col("stays_open") | F.col("closes")
    ).drop("is_odd")


def _is_standalone_record() -> Column:
    """Check whether a line is a complete record regardless of the preceding quote state."""
    return ~F.col("can_continue") & ~F.col("opens")


def _resets_quote_state() -> Column:
    """Check whether a line's ending quote state is independent of its starting state."""
    return ~F.col("can_continue") | (F.col("opens") == F.col("stays_open"))


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add `starts_inside` and `ends_inside` to consecutive lines or splits.

    A row with `settles` set resets the quote state to its `opens` value. Any other row toggles the
    state if `opens` is set and otherwise leaves it unchanged. The state is therefore the parity of
    the `opens` count from the last reset onwards.
    """
    opens = F.col("opens").cast("int")
    running_opens = F.col("_opened")
    opens_before_reset = F.max(
        F.when(F.col("settles"), running_opens - opens).otherwise(0)
    ).over(window)
    return (
        transitions.withColumn("_opened", F.sum(opens).over(window))
        .withColumn("ends_inside", (running_opens - opens_before_reset) % 2 == 1)
        .withColumn("starts_inside", F.lag("ends_inside", 1, False).over(window))
    )


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Return one row per split with its line number offset and record boundary metadata.

    Lines at positions below `own_from` continue a record that started in the split `began_in`.
    """
    position = F.col("position")
    resets_state = _resets_quote_state()
    ends_field = ~F.col("stays_open")
    summaries = lines.groupBy("file", "split").agg(
        F.min(position).alias("first"),
        F.count("*").alias("n_lines"),
        F.max(F.when(resets_state, F.struct(position, "opens"))).alias("last_settling"),
        F.collect_list(F.when(~resets_state & F.col("opens"), position)).alias("flips"),
        # The first line that would close or invalidate a quoted field open at the split's start.
        F.min(F.when(ends_field, F.struct(position, "closes"))).alias("field_end"),
    )
    last_reset_pos = F.coalesce("last_settling.position", F.lit(-1))
    n_opening = F.size(
        F.filter("flips", lambda pos: pos > last_reset_pos)
    ) + F.coalesce(F.col("last_settling.opens").cast("int"), F.lit(0))
    file_window = Window.partitionBy("file").orderBy("split")
    with_state = _propagate_quote_state(
        summaries.withColumns(
            {"settles": last_reset_pos >= 0, "opens": n_opening % 2 == 1}
        ),
        file_window,
    )

    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = Window.partitionBy("file").orderBy(F.desc("split"))
    first_pos = F.col("first")
    n_lines = F.col("n_lines")
    starts_inside = F.col("starts_inside")
    will_close = F.last("field_end.closes", ignorenulls=True).over(reverse_window)
    is_within_record = starts_inside & F.col("field_end").isNull()
    file_name, first_line = _parse_export_location(_decode_uri(F.col("file")))
    return with_state.select(
        "file",
        "split",
        file_name.alias("file_name"),
        (F.sum(n_lines).over(file_window) - n_lines + first_line - first_pos).alias(
            "line_shift"
        ),
        F.when(
            starts_inside & will_close,
            F.coalesce(F.col("field_end.position") + 1, first_pos + n_lines),
        ).alias("own_from"),
        F.max(F.when(~is_within_record, F.col("split")))
        .over(preceding_window)
        .alias("began_in"),
    )


def _parse_export_location(path: Column) -> tuple[Column, Column]:
    """Return the export name and the file's starting line number within that export."""
    parent_dir, name, first_line = (
        F.regexp_extract(path, _CHUNK_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    is_chunk = path.rlike(_CHUNK_PATH_PATTERN)
    return (
        F.when(is_chunk, F.concat(parent_dir, _decode_uri(name))).otherwise(path),
        F.when(is_chunk, first_line.cast("bigint")).otherwise(1),
    )


def _decode_uri(uri: Column) -> Column:
    # A plus sign is literal in a file URI, but url_decode would read it as a space.
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
