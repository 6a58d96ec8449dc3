"""Term counts, vocabulary selection and IDF weighting for a corpus's `cleaned_text`.

All counts come from one scan and one aggregation by term. Spark aggregates map-side first, so
even a term that appears in every review shuffles only one row per task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsift.functions.labels import NEGATIVE
from starsift.functions.text import split_words
from starsift.operators import bags
from starsift.operators.sketches import coalesce_for_sketching

# The frequent-items sketch has a maximum error of this factor times total / counters.
_SKETCH_ERROR_FACTOR = 3.5


@dataclass(frozen=True)
class TermRules:
    """Settings for token filtering and vocabulary selection."""

    stop_words: Sequence[str]
    vocabulary_size: int = 10_000
    min_doc_freq: int = 2
    keep_empty_tokens: bool = True

    def is_term(self, word: Column) -> Column:
        """Check whether a lowercase word is a valid term; stop words may be in any case."""
        excluded = {stop_word.lower() for stop_word in self.stop_words}
        return ~word.isin(
            sorted(excluded if self.keep_empty_tokens else excluded | {""})
        )

    def terms(self, words: Column | str) -> Column:
        """Filter `words` to valid terms, preserving order and duplicates."""
        return F.filter(words, self.is_term)


def term_statistics(
    corpus: DataFrame, rules: TermRules, by: Sequence[str] = (), **conditions: Column
) -> DataFrame:
    """Count each term's occurrences (`term_count`) and documents (`doc_freq`), grouped by `by`.

    As in a rollup, an extra row has a null `term`; its `doc_freq` counts all documents. Each
    keyword argument adds a column of that name counting only the documents matching its condition.
    """
    # Each document emits a null entry, one entry per distinct word, then one per occurrence.
    # This avoids a second shuffle to count distinct documents.
    doc_terms = F.concat(F.array(F.lit(None).cast("string")), F.array_distinct("words"))
    entry = F.posexplode(F.concat("once_each", "words")).alias("position", "term")
    entries = (
        corpus.withColumns({**conditions, "words": split_words()})
        .withColumn("once_each", doc_terms)
        .withColumn("n_once", F.size("once_each"))
        .select("n_once", *by, *conditions, entry)
        .filter(F.col("term").isNull() | rules.is_term(F.col("term")))
    )
    is_doc_entry = F.col("position") < F.col("n_once")
    return entries.groupBy("term", *by).agg(
        F.count_if(~is_doc_entry).alias("term_count"),
        F.count_if(is_doc_entry).alias("doc_freq"),
        *(F.count_if(is_doc_entry & F.col(name)).alias(name) for name in conditions),
    )


def batch_term_statistics(
    corpus: DataFrame,
    rules: TermRules,
    by: Sequence[str] = (),
    words: Column | None = None,
) -> DataFrame:
    """Compute partial `term_statistics` over groups of Arrow batches, to be summed by term.

    This avoids creating a row per occurrence, which is faster on a large corpus. `words` defaults
    to the tokens of `cleaned_text`; it may be a token array or cleaned text for the tasks to split.
    """
    documents = corpus.select(
        (split_words() if words is None else words).alias("words"), *by
    )
    schema = StructType([*StructType.fromDDL(bags.TALLY_SCHEMA), *documents.schema[1:]])
    term = F.col("term")
    return documents.mapInArrow(bags.tally, schema).filter(
        term.isNull() | rules.is_term(term)
    )


def merge_term_statistics(statistics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum the partial `term_statistics` of several groups of documents."""
    sum_aggs = (F.sum(name).alias(name) for name in ("term_count", "doc_freq"))
    return statistics.groupBy("term", *by).agg(*sum_aggs)


def select_vocabulary(statistics: DataFrame, rules: TermRules) -> DataFrame:
    """Select the most frequent terms that meet `min_doc_freq`, breaking ties by code point order.

    Adds `term_index`, `n_documents`, the smoothed `idf`, and `totals`, a struct of the counts
    over all documents.
    """
    is_total = F.col("term").isNull()
    sort_order = [F.col("term").isNotNull(), F.desc("term_count"), F.col("term")]
    top_terms = (
        statistics.filter(is_total | (F.col("doc_freq") >= rules.min_doc_freq))
        .orderBy(*sort_order)
        .limit(rules.vocabulary_size + 1)
    )
    # An unpartitioned window is safe because of the limit above. The totals row sorts first.
    window = Window.orderBy(*sort_order)
    totals = F.first(F.struct(*statistics.columns[1:])).over(window)
    n_documents = F.col("totals.doc_freq")
    return (
        top_terms.withColumns(
            {"term_index": F.row_number().over(window) - 2, "totals": totals}
        )
        .filter(~is_total)
        .withColumns(
            {
                "n_documents": n_documents,
                "idf": F.ln((n_documents + 1) / (F.col("doc_freq") + 1)),
            }
        )
    )


def vocabulary(corpus: DataFrame, rules: TermRules) -> DataFrame:
    """Build the indexed vocabulary of a corpus, with counts and inverse document frequencies."""
    return select_vocabulary(term_statistics(corpus, rules), rules).drop("totals")


def build_merged_vocabulary(statistics: DataFrame, rules: TermRules) -> DataFrame:
    """Build one `vocabulary` from the `term_statistics` of several groups of documents."""
    return select_vocabulary(merge_term_statistics(statistics), rules).drop("totals")


def term_class_association(corpus: DataFrame, rules: TermRules) -> DataFrame:
    """Compute each vocabulary term's share of negative documents and lift over the base rate."""
    statistics = term_statistics(
        corpus, rules, n_negative=F.col("sentiment_label") == NEGATIVE
    )
    negative_share = F.col("n_negative") / F.col("doc_freq")
    base_rate = F.col("totals.n_negative") / F.col("n_documents")
    return select_vocabulary(statistics, rules).select(
        "term",
        "n_negative",
        (F.col("doc_freq") - F.col("n_negative")).alias("n_positive"),
        negative_share.alias("negative_share"),
        F.try_divide(negative_share, base_rate).alias("lift"),
    )


def frequent_terms(
    corpus: DataFrame, rules: TermRules, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequent terms using a fixed-size sketch, without shuffling by term.

    Every term above `min_share` of all occurrences is returned, and none below `min_share / 2`.
    The error in `approx_count` is at most `min_share / 4` of all occurrences.
    """
    max_error = min_share / 4
    threshold = min_share - max_error
    n_counters = int(_SKETCH_ERROR_FACTOR / max_error)
    # Upper bound on the number of terms whose estimate can reach the threshold.
    n_candidates = int(1 / (threshold - max_error)) + 1
    sketch = F.call_function(
        "approx_top_k", F.col("term"), F.lit(n_candidates), F.lit(n_counters)
    )
    return (
        coalesce_for_sketching(corpus)
        .select(F.explode(split_words()).alias("term"))
        .filter(rules.is_term(F.col("term")))
        .agg(sketch.alias("candidates"), F.count("*").alias("n_tokens"))
        .select(F.inline_outer("candidates").alias("term", "approx_count"), "n_tokens")
        .filter(F.col("approx_count") >= F.col("n_tokens") * threshold)
    )
