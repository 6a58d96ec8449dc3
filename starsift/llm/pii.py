"""PII detection using format rules and bootstrapped context patterns.

The rules in `pii_rules` provide the seed entities. A pattern is one or two words directly before or
after an entity, such as `call me` before a phone number. Patterns and co-occurring entities form a
bipartite graph that is scored iteratively: a pattern is accepted if enough of its entities are
trusted, and its confidence propagates to its other entities, which then support further patterns.
Every mention of a trusted entity is reported, with or without an adjacent pattern.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starsift.llm.pii_rules import find_base_spans, find_identifier_spans
from starsift.llm.support import documents
from starsift.llm.support.documents import ROW_KEY, join_results, unwrap
from starsift.llm.support.phrases import scan_for_phrases
from starsift.llm.support.workers import (
    Columns,
    decoded,
    map_batches,
    map_wrapped,
    slice_batches,
)
from starsift.operators.joins import Lookup
from starsift.workspace import Scratch

# The kind assigned to spans discovered through context patterns.
DISCOVERED_KIND = "identifier"

_PATTERN_KEY = ["side", "phrase"]
_PATTERN_WORDS = 2
_CONTEXT_CHARACTERS = 64
_LETTERS = re.compile(r"[^\W\d_]+")
_SPAN_TYPE = "struct<kind: string, start: int, end: int, confidence: double>"
_MENTION_SCHEMA = (
    "row_id long, row_hash long, place int, kind string, start int, end int, entity binary, "
    "patterns array<struct<side: string, phrase: array<string>>>"
)


@dataclass(frozen=True)
class BootstrappingConfig:
    """Thresholds for accepting a context pattern.

    A pattern needs `min_support` distinct trusted entities, regardless of how often each occurs.
    Its confidence, the mean trust of its entities smoothed with one zero-trust pseudo-count, must
    reach `min_confidence`. At least a `min_specificity` fraction of the phrase's occurrences in the
    corpus must be adjacent to an entity, which excludes stop words like `the`. `max_iterations`
    limits semantic drift from the seeds; with 0, only the seeds are reported.
    """

    min_support: int = 3
    min_confidence: float = 0.5
    min_specificity: float = 0.1
    max_iterations: int = 3


DEFAULT_BOOTSTRAPPING_CONFIG = BootstrappingConfig()


def detect_pii(
    docs: DataFrame, config: BootstrappingConfig = DEFAULT_BOOTSTRAPPING_CONFIG
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start`, `end` and `confidence` of each PII match.

    Offsets are in code points, with an exclusive end. Seeds come first, ordered by kind and start,
    with confidence 1; discovered identifiers follow and never overlap them. Null or empty texts
    have no spans, and ids do not affect the result. Intermediate tables store entities only as
    hashes.
    """
    texts = docs.select(*documents.row_key(), documents.text_bytes())
    with Scratch(docs.sparkSession, "personal-data") as scratch:
        mentions = scratch.store(map_batches(texts, _extract_mentions, _MENTION_SCHEMA))
        edges = _build_pattern_graph(docs, mentions, config, scratch)
        trusted = _propagate_trust(mentions, edges, config, scratch)
        span = F.struct("kind", "start", "end", "trust").cast(_SPAN_TYPE)
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("place", span.alias("span")))
        )
        by_row = trusted.join_to(mentions.drop("patterns"), "entity").groupBy(*ROW_KEY)
        annotated = join_results(
            docs, by_row.agg(sorted_spans["span"].alias("spans")), "personal-data"
        )
    return unwrap(annotated, spans=F.coalesce("spans", F.array()))


def redact(annotated: DataFrame) -> DataFrame:
    """Replace each of a row's `spans` in `text` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans are merged and use the kind of the first. Null texts remain null.
    """
    return map_wrapped(
        annotated,
        F.struct("*").withField("text", F.lit("")).dropFields("spans"),
        [F.col("text").cast("string").cast("binary"), F.col("spans")],
        lambda texts, spans: [list(map(_redact_text, texts, spans))],
        "text string",
    )


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Extract all seed and candidate identifier mentions, along with their context patterns."""
    for batch in slice_batches(batches):
        results = []
        for row in batch.to_pylist():
            text = decoded(row["text"])
            seeds = find_base_spans(text)
            candidates = (
                (DISCOVERED_KIND, *span) for span in find_identifier_spans(text, seeds)
            )
            for position, (kind, start, end) in enumerate([*seeds, *candidates]):
                entity_hash = xxh3_128_digest(text[start:end].lower().encode())
                span_fields = row["row_id"], row["row_hash"], position, kind, start, end
                results.append(
                    (
                        *span_fields,
                        entity_hash,
                        _extract_context_patterns(text, start, end),
                    )
                )
        yield list(zip(*results))


def _extract_context_patterns(
    text: str, start: int, end: int
) -> list[tuple[str, list[str]]]:
    before = _LETTERS.findall(text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower())
    after = _LETTERS.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    lengths = range(1, _PATTERN_WORDS + 1)
    return [
        *(("before", before[-n:]) for n in lengths if n <= len(before)),
        *(("after", after[:n]) for n in lengths if n <= len(after)),
    ]


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, config: BootstrappingConfig, scratch: Scratch
) -> DataFrame:
    """Return distinct entity-pattern edges for patterns with enough support and specificity."""
    cooccurrences = mentions.select("entity", F.inline("patterns"))
    edges = scratch.store(cooccurrences.groupBy(*_PATTERN_KEY, "entity").count())
    frequent_patterns = scratch.store(
        edges.groupBy(*_PATTERN_KEY)
        .agg(F.count("*").alias("n_entities"), F.sum("count").alias("n_beside"))
        .filter(F.col("n_entities") >= config.min_support)
    )
    words = F.regexp_extract_all(F.lower(documents.text()), F.lit(r"\p{L}++"), 0)
    occurrences = scan_for_phrases(docs.select(words.alias("words")), frequent_patterns)
    specific_patterns = frequent_patterns.join(
        occurrences.groupBy("phrase").count(), "phrase"
    ).filter(F.col("n_beside") >= config.min_specificity * F.col("count"))
    pattern_lookup = Lookup.measure(
        scratch.store(specific_patterns.select(_PATTERN_KEY))
    )
    return scratch.store(pattern_lookup.join_to(edges.drop("count"), _PATTERN_KEY))


def _propagate_trust(
    mentions: DataFrame, edges: DataFrame, config: BootstrappingConfig, scratch: Scratch
) -> Lookup:
    """Return each trusted `entity` with its `trust` score.

    Seeds score 1. Other entities take the highest confidence among the patterns that first discover
    them. Scores are never raised afterwards, so a pattern cannot reinforce itself through its own
    discoveries.
    """
    seeds = (
        mentions.filter(F.col("kind") != DISCOVERED_KIND).select("entity").distinct()
    )
    trusted = Lookup.measure(scratch.store(seeds.withColumn("trust", F.lit(1.0))))
    for _ in range(config.max_iterations):
        scored_edges = scratch.store(trusted.join_to(edges, "entity", "left"))
        accepted_patterns = (
            scored_edges.groupBy(*_PATTERN_KEY)
            .agg(
                (F.sum("trust") / (F.count("*") + 1)).alias("confidence"),
                F.count("trust").alias("support"),
            )
            .filter(F.col("support") >= config.min_support)
            .filter(F.col("confidence") >= config.min_confidence)
        )
        new_scores = (
            Lookup.measure(scratch.store(accepted_patterns))
            .join_to(scored_edges.filter(F.col("trust").isNull()), _PATTERN_KEY)
            .groupBy("entity")
            .agg(F.max("confidence").alias("trust"))
        )
        discovered = Lookup.measure(scratch.store(new_scores))
        if discovered.is_empty:
            break
        trusted = Lookup(
            trusted.rows.unionByName(discovered.rows),
            trusted.n_bytes + discovered.n_bytes,
        )
    return trusted


def _redact_text(data: bytes | None, spans: Sequence[dict] | None) -> str | None:
    if data is None:
        return None
    text, parts, offset = decoded(data), [], 0
    for span in sorted(spans or (), key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= offset:
            parts += text[offset : span["start"]], f"<{span['kind'].upper()}>"
        offset = max(offset, span["end"])
    return "".join([*parts, text[offset:]])
