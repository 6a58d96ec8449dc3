"""Benchmark decontamination of training documents, using only built-in DataFrame functions.

Words are runs of ASCII letters, digits and any non-ASCII characters; only A to Z are lowercased.
Each benchmark item is split into n-grams of `window` words; a shorter item forms a single n-gram.
The n-gram hashes are broadcast, every document n-gram is looked up in them, and each candidate
match is verified against the actual benchmark words.

The benchmark has `item_id` and `text` columns. Rows with the same id form one item. An item with a
null id still matches, but is omitted from `item_ids`. Null text has no words.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.support.documents import (
    join_results,
    lower_ascii,
    row_key,
    text,
    unwrap,
    bind_once,
)
from starsift.llm.support.phrases import scan_for_phrases
from starsift.llm.support.spans import merge_spans
from starsift.operators.joins import Lookup
from starsift.workspace import Scratch

WINDOW_WORDS = 10

# All non-alphanumeric ASCII characters, listed individually. Java's regex engine matches such a
# character class with one table lookup, whereas a class of ranges is several times slower.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]++"
_GAP = f"[{_SEPARATORS}]*+"


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Add `n_words`, `n_hit` (words covered by a benchmark n-gram), `hit_spans` and `item_ids`.

    A span is a maximal run of matched words, zero-indexed with an exclusive `end`. `item_ids` lists
    the matched items as sorted strings. Each row is evaluated on its own text, regardless of id.
    """
    spans = F.coalesce("spans", F.array())
    return unwrap(
        _attach_benchmark_matches(docs, benchmark, window),
        n_words=F.regexp_count(text("doc.text"), F.lit(_WORD)).cast("bigint"),
        n_hit=F.aggregate(spans, F.lit(0), lambda n, s: n + s["end"] - s["start"]).cast(
            "bigint"
        ),
        hit_spans=spans,
        item_ids=F.coalesce("item_ids", F.array()),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows whose text contains a benchmark n-gram, leaving the rest unchanged."""
    return unwrap(
        _attach_benchmark_matches(docs, benchmark, window).filter(
            F.col("spans").isNull()
        )
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from `text`, keeping all rows."""
    original = F.col("doc.text").cast("string")

    def remove_spans(tokens: Column) -> Column:
        clean_segments = F.zip_with(
            F.array_prepend("spans.end", 0),
            F.array_append("spans.start", F.size(tokens)),
            lambda start, end: F.slice(tokens, start + 1, end - start),
        )
        leading_separators = F.regexp_extract(original, rf"\A{_GAP}", 0)
        return F.concat(leading_separators, F.array_join(F.flatten(clean_segments), ""))

    remaining_text = bind_once(
        F.regexp_extract_all(original, F.lit(_WORD + _GAP), 0), remove_spans
    )
    cleaned_text = F.when(F.col("spans").isNotNull(), remaining_text).otherwise(
        original
    )
    return unwrap(_attach_benchmark_matches(docs, benchmark, window), text=cleaned_text)


def _attach_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Wrap each row in a `doc` struct and add `spans` and `item_ids`, null if nothing matches."""
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        ngrams = Lookup.measure(
            scratch.store(_build_benchmark_ngrams(benchmark, window))
        )
        candidates = scan_for_phrases(
            docs.select(*row_key(), _extract_words()), ngrams.rows
        )
        matches = ngrams.join_to(scratch.store(candidates), "phrase")
        item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
        spans = matches.withColumn("end", F.col("start") + F.size("phrase"))
        merged_spans = merge_spans(spans, item_ids.alias("item_ids"))
        return join_results(docs, merged_spans, "contamination")


def _extract_words() -> Column:
    return F.regexp_extract_all(lower_ascii(text()), F.lit(_WORD), 0).alias("words")


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct n-gram as `phrase`, with the `item_ids` that contain it."""
    n_words = F.size("words")
    starts = F.when(
        n_words > 0, F.sequence(F.lit(1), F.greatest(n_words - window + 1, F.lit(1)))
    )
    return (
        benchmark.select(F.col("item_id").cast("string"), _extract_words())
        .withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", "start", window).alias("phrase"))
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
