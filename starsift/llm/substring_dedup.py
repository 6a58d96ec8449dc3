"""Remove long passages that occur in an earlier document, using seed-and-extend matching.

1. Winnowing. Each window of `min_words` words selects its lowest-hash n-gram as its anchor.
   Identical windows select the same anchor, so no duplicate is missed. Consecutive windows with the
   same anchor form a segment (the `stretch` column).
2. Seeding. Documents are joined on anchor hash. Only text around anchors shared by multiple
   documents is shuffled. An exact duplicate of an earlier document is treated as a single span
   covering the whole text and needs no seeds.
3. Extension. Each segment is compared only with the earliest segment that has the same anchor. The
   match is extended word by word in both directions and accepted if it reaches `min_words`.
4. Reseeding. A window that differs from the earliest segment may still duplicate an intermediate
   one, which must differ from the earliest in the same way. These windows are reseeded with a
   128-bit hash of the full window, so all matches are found in time linear in the number of copies.
5. Merging. Overlapping matches within a document are merged into maximal duplicate spans.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starsift.llm.support.documents import ROW_KEY, join_results, row_key, text_bytes
from starsift.llm.support.hashing import hash_ngrams, hash_words, sorted_distinct
from starsift.llm.support.spans import merge_spans
from starsift.llm.support.workers import (
    Columns,
    map_batches,
    map_wrapped,
    slice_batches,
)
from starsift.operators.joins import Lookup
from starsift.workspace import Scratch

MIN_WORDS = 50
# Trade-off: longer anchors give fewer chance matches; shorter ones give fewer anchors per document.
ANCHOR_WINDOW_RATIO = 0.4

_WINDOWS_PER_BATCH = 2**15
_WORD = re.compile(rb"\S+")
_ANCHOR_SCHEMA = (
    "row_id long, row_hash long, n_words int, fingerprint binary, anchors array<long>"
)
_SEGMENT_SCHEMA = (
    "row_id long, row_hash long, anchor long, is_earliest boolean, lead int, stretch binary, "
    "starts array<int>"
)
_MATCH_SCHEMA = (
    "row_id long, row_hash long, starts array<int>, offset int, length int, seed binary"
)


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs under a smaller `doc_id`.

    All rows are returned. Words are split on ASCII whitespace and compared exactly. Matches are
    computed on the original input, before any removal. Each word is removed with its trailing
    whitespace; the rest of `text` is unchanged. Adds `n_words`, `n_removed` and `repeats`, the
    maximal removed spans as zero-based word offsets with an exclusive `end`.

    Rows with the same id are not deduplicated against each other, and passages repeated only within
    one document are kept. Rows with a null id are left unchanged and excluded from matching.
    """
    if min_words < 1:
        raise ValueError(f"A passage needs at least one word, not {min_words}")
    texts = docs.filter(F.col("doc_id").isNotNull()).select(*row_key(), text_bytes())
    with Scratch(docs.sparkSession, "substring-dedup") as scratch:
        winnowed = scratch.store(
            map_batches(texts, partial(_extract_anchors, min_words), _ANCHOR_SCHEMA)
        )
        duplicates = _filter_later_occurrences(
            winnowed.drop("anchors"), "fingerprint", scratch
        )
        duplicates = Lookup.measure(
            scratch.store(duplicates.select(*ROW_KEY, "n_words"))
        )
        seeds = _find_seeds(
            winnowed.join(duplicates.hinted(), ROW_KEY, "left_anti"), scratch
        )
        candidates = texts.join(seeds.hinted(), ROW_KEY)
        segments = map_batches(
            candidates, partial(_extract_segments, min_words), _SEGMENT_SCHEMA
        )
        matches = _find_extended_matches(scratch.store(segments), min_words, scratch)
        duplicate_spans = matches.union(
            duplicates.rows.select(*ROW_KEY, F.lit(0), "n_words")
        )
        docs_with_spans = join_results(
            docs, merge_spans(duplicate_spans), "repeated-passages"
        )
    return map_wrapped(
        docs_with_spans,
        F.col("doc").withField("text", F.lit("")),
        [F.col("doc.text").cast("string").cast("binary"), F.col("spans")],
        lambda texts, spans: list(zip(*map(_remove_spans, texts, spans))),
        "text binary, n_words long, n_removed long, repeats array<struct<start: int, end: int>>",
    ).withColumn("text", F.col("text").cast("string"))


def winnow(words: Sequence[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Return arrays of anchor hashes, anchor positions, segment starts and segment ends."""
    if len(words) < window:
        return (np.empty(0, np.int64),) * 4
    anchor_length = max(round(window * ANCHOR_WINDOW_RATIO), 1)
    hashes = hash_ngrams(hash_words(words), anchor_length).view(np.int64)
    windows = sliding_window_view(hashes, window - anchor_length + 1)
    chunks = np.split(
        windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
    )
    positions = np.concatenate([chunk.argmin(axis=1) for chunk in chunks]) + np.arange(
        len(windows)
    )
    starts = np.flatnonzero(np.diff(positions, prepend=-1))
    ends = np.append(starts[1:], len(positions)) + window - 1
    return hashes[positions[starts]], positions[starts], starts, ends


def _extract_anchors(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield word count, fingerprint and distinct anchors for texts of at least `window` words."""
    for batch in slice_batches(batches):
        results = []
        for row in batch.to_pylist():
            if len(words := row["text"].split()) >= window:
                doc_summary = len(words), xxh3_128_digest(b" ".join(words))
                anchors = sorted_distinct(winnow(words, window)[0])
                results.append((row["row_id"], row["row_hash"], *doc_summary, anchors))
        yield list(zip(*results))


def _find_seeds(winnowed: DataFrame, scratch: Scratch) -> Lookup:
    """Collect each row's shared `anchors`, and in `earliest` those that first occur in that row."""
    anchors = winnowed.select(*ROW_KEY, F.explode("anchors").alias("anchor"))
    is_earliest = F.col("row_id") == F.col("first_id")
    by_row = _filter_shared_keys(anchors, "anchor", scratch).groupBy(*ROW_KEY)
    seeds = by_row.agg(
        F.collect_set("anchor").alias("anchors"),
        F.collect_set(F.when(is_earliest, F.col("anchor"))).alias("earliest"),
    )
    return Lookup.measure(scratch.store(seeds))


def _filter_shared_keys(df: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Keep rows whose `key` occurs under multiple ids, adding the smallest id as `first_id`."""
    id_bounds = F.min("row_id").alias("first_id"), F.max("row_id").alias("last_id")
    shared_keys = (
        df.groupBy(key).agg(*id_bounds).filter("first_id < last_id").drop("last_id")
    )
    return Lookup.measure(scratch.store(shared_keys)).join_to(df, key)


def _filter_later_occurrences(df: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """Keep rows whose `key` also occurs under a smaller id."""
    return (
        _filter_shared_keys(df, key, scratch)
        .filter("row_id > first_id")
        .drop("first_id")
    )


def _extract_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each text's distinct segments around its seeds, with all their start offsets."""
    for batch in slice_batches(batches):
        results = []
        for row in batch.to_pylist():
            words, seeds, earliest = (
                row["text"].split(),
                set(row["anchors"]),
                set(row["earliest"]),
            )
            starts = defaultdict(list)
            for anchor, position, start, end in zip(
                *(a.tolist() for a in winnow(words, window))
            ):
                if anchor in seeds:
                    segment = b" ".join(words[start:end])
                    starts[
                        anchor, anchor in earliest, position - start, segment
                    ].append(start)
            results += (
                (row["row_id"], row["row_hash"], *key, offsets)
                for key, offsets in starts.items()
            )
        yield list(zip(*results))


def _find_extended_matches(
    segments: DataFrame, window: int, scratch: Scratch
) -> DataFrame:
    """Return `ROW_KEY`, `start` and `end` for segment spans that occur in an earlier document."""
    earliest = F.min(F.struct("row_id", "lead", "stretch")).alias("source")
    sources = segments.filter("is_earliest").groupBy("anchor").agg(earliest)
    joined = Lookup.large(scratch.store(sources)).join_to(segments, "anchor")
    pairs = joined.select(*ROW_KEY, "starts", "lead", "stretch", "source.*").toDF(
        *ROW_KEY, "starts", "lead", "stretch", "source_id", "source_lead", "source"
    )
    results = scratch.store(
        map_batches(pairs, partial(_extend_matches, window), _MATCH_SCHEMA)
    )
    is_reseeded = F.col("seed").isNotNull()
    reseeded_matches = _filter_later_occurrences(
        results.filter(is_reseeded), "seed", scratch
    )
    start = F.col("stretch_start") + F.col("offset")
    return (
        results.filter(~is_reseeded)
        .unionByName(reseeded_matches)
        .withColumn("stretch_start", F.explode("starts"))
        .select(*ROW_KEY, start.alias("start"), (start + F.col("length")).alias("end"))
    )


def _extend_matches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each segment's match with its source, and a new `seed` for every unmatched window."""
    for batch in slice_batches(batches, "stretch"):
        results = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            (
                row_id,
                row_hash,
                starts,
                anchor_pos,
                segment,
                source_id,
                source_pos,
                source,
            ) = row
            words = segment.split()
            offsets = range(len(words) - window + 1)
            start, end = _extend_match(words, anchor_pos, source.split(), source_pos)
            if end - start >= window:
                offsets = [*offsets[:start], *offsets[end - window + 1 :]]
                if source_id < row_id:
                    results.append((row_id, row_hash, starts, start, end - start, None))
            for offset in offsets:
                seed = xxh3_128_digest(b" ".join(words[offset : offset + window]))
                results.append((row_id, row_hash, starts, offset, window, seed))
        yield list(zip(*results))


def _extend_match(
    words: list[bytes], pos: int, source: list[bytes], source_pos: int
) -> tuple[int, int]:
    """Extend a match both ways from two aligned positions; return its start and end in `words`."""
    n_before = _common_prefix_length(words[:pos][::-1], source[:source_pos][::-1])
    return pos - n_before, pos + _common_prefix_length(words[pos:], source[source_pos:])


def _common_prefix_length(first: list[bytes], second: list[bytes]) -> int:
    """Return the length of the longest common prefix."""
    n = min(len(first), len(second))
    if first[:n] == second[:n]:
        return n
    return next(
        position for position in range(n) if first[position] != second[position]
    )


def _remove_spans(text: bytes | None, spans: list[dict] | None) -> tuple:
    if not spans:
        return text, len((text or b"").split()), 0, []
    repeats = [(span["start"], span["end"]) for span in spans]
    offsets = [*(word.start() for word in _WORD.finditer(text)), len(text)]
    bounds = [
        0,
        *(offsets[position] for repeat in repeats for position in repeat),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        remaining_text,
        len(offsets) - 1,
        sum(end - start for start, end in repeats),
        repeats,
    )
