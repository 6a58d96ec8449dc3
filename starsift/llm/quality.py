"""Select documents similar to a high-quality target by importance resampling (Xie et al., 2023).

Each text is represented as a bag of hashed unigrams and bigrams. One generative model is fitted on
the target documents and another on the raw corpus; a document's importance weight is its likelihood
ratio under the two. Adding Gumbel noise to the log weights and taking the top `k` samples without
replacement, in proportion to the weights.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.support import documents
from starsift.llm.support.documents import ROW_KEY, join_results, unwrap
from starsift.llm.support.hashing import hash_ngrams, hash_words
from starsift.llm.support.selection import kth_largest
from starsift.llm.support.workers import Columns, map_batches, map_texts, slice_batches
from starsift.operators.joins import Lookup
from starsift.workspace import Scratch

# Matches words (treating all non-ASCII bytes as letters) and runs of punctuation.
_TOKEN = re.compile(rb"[\w\x80-\xFF]+|[^\w\s\x80-\xFF]+")
# Histogram bin width for the threshold search, in log ratio per n-gram.
_STEP = 0.002
_COUNTS_PER_SLICE = 2048


@dataclass(frozen=True)
class ResamplingConfig:
    """Parameters for model estimation and sampling.

    `prior_count` smooths each bucket's target count towards the raw model. The target model
    deviates from the raw model only where the smoothed counts differ by a factor of at least
    `min_contrast`, so random variation in language or topic mix does not accumulate in long texts.

    `loss_cost` is the cost of rejecting a wanted document relative to keeping an unwanted one.
    """

    n_buckets: int = 2**20
    prior_count: float = 5.0
    min_contrast: float = 4.0
    loss_cost: float = 50.0
    seed: int = 42


DEFAULT_RESAMPLING_CONFIG = ResamplingConfig()


def compute_importance_weights(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    rules: ResamplingConfig = DEFAULT_RESAMPLING_CONFIG,
) -> DataFrame:
    """Add `log_weight` and a `selected` flag marking the `k` sampled rows.

    `labels` has columns `doc_id` and `wanted`. Wanted documents form the target set, and all rows
    form the raw corpus. The labelled rows also determine a threshold on the log ratio per n-gram.
    Weights are relative to this threshold, which avoids length bias. `k` defaults to the number of
    rows with a weight of at least `1 / loss_cost`, i.e. all but the clearly unwanted ones.

    Null labels and ids are ignored, and a document with conflicting labels is treated as unwanted.
    Texts without tokens have weight 1, as do all texts if the target set is empty. The noise is a
    hash of id and text, so sampling is deterministic and duplicate rows get the same result, even
    if that selects more than `k` rows.
    """
    results = _attach_selection_results(docs, labels, k, rules, selected_too=True)
    return unwrap(results, log_weight=F.col("log_weight"), selected=F.col("selected"))


def resample_documents(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    rules: ResamplingConfig = DEFAULT_RESAMPLING_CONFIG,
) -> DataFrame:
    """Return the rows selected by `compute_importance_weights`, unchanged."""
    results = _attach_selection_results(docs, labels, k, rules, selected_too=False)
    return unwrap(results.filter(F.col("selected").isNull()))


def hash_ngrams_to_buckets(text: bytes, n_buckets: int) -> np.ndarray:
    """Return the hash bucket of every unigram and bigram.

    From its fourth consecutive occurrence, a token is replaced by a sentinel, so the models learn
    repetition as a feature regardless of which word is repeated.
    """
    tokens = hash_words(_TOKEN.findall(text))
    is_repeat = tokens[1:] == tokens[:-1]
    tokens[3:][is_repeat[:-2] & is_repeat[1:-1] & is_repeat[2:]] = 0
    return (
        np.concatenate([tokens, hash_ngrams(tokens, 2)]) % np.uint64(n_buckets)
    ).view(np.int64)


def _attach_selection_results(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None,
    rules: ResamplingConfig,
    selected_too: bool,
) -> DataFrame:
    """Wrap each row in a `doc` struct and join its `log_weight` and `selected` columns.

    Both are null for selected rows unless `selected_too` is set.
    """
    with Scratch(docs.sparkSession, "quality") as scratch:
        valid_labels = labels.select(
            documents.doc_id(), F.col("wanted").cast("boolean")
        ).dropna()
        doc_labels = scratch.store(
            valid_labels.groupBy("doc_id").agg(F.bool_and("wanted").alias("wanted"))
        )
        label_lookup = Lookup.measure(doc_labels).hinted()
        texts = docs.select(documents.doc_id(), *documents.row_key(), "text")
        bucket_log_ratios = _log_ratio_by_bucket(
            texts.join(label_lookup, "doc_id", "left"), rules
        )
        ratios = scratch.store(_compute_log_ratios(texts, bucket_log_ratios))

        threshold = _find_optimal_threshold(ratios.join(label_lookup, "doc_id"), rules)
        log_weight = F.col("log_ratio") - threshold * F.col("n_ngrams")
        weights = ratios.select(*ROW_KEY, log_weight.alias("log_weight"))
        if k is None:
            k = weights.filter(
                F.col("log_weight") >= -math.log(rules.loss_cost)
            ).count()
        perturbed = weights.withColumn(
            "draw", F.col("log_weight") + _gumbel_noise(rules.seed)
        )
        cutoff = kth_largest(perturbed, "draw", k) if k else math.inf
        selected = F.lit(True) if cutoff is None else F.col("draw") >= cutoff
        results = perturbed.select(*ROW_KEY, "log_weight", selected.alias("selected"))
        results_to_join = (
            results if selected_too else results.filter(~F.col("selected"))
        )
        return join_results(docs, results_to_join.dropDuplicates(ROW_KEY), "quality")


def _count_buckets(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams per bucket in the target set (first row) and the raw corpus (second row).

    Each task hits most buckets, so counts are shuffled as dense array slices instead of one row
    per bucket.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(2 * n_buckets, np.int64)
        for batch in slice_batches(batches):
            for row in batch.to_pylist():
                buckets = hash_ngrams_to_buckets(row["text"], n_buckets)
                np.add.at(counts, buckets + n_buckets, 1)
                if row["wanted"]:
                    np.add.at(counts, buckets, 1)
        for start in range(0, len(counts), _COUNTS_PER_SLICE):
            if (chunk := counts[start : start + _COUNTS_PER_SLICE]).any():
                yield [start], [chunk.tobytes()]

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = defaultdict(int)
        for batch in slice_batches(batches, "counts"):
            for row in batch.to_pylist():
                sums[row["start"]] += np.frombuffer(row["counts"], np.int64)
        yield list(sums), [chunk.tobytes() for chunk in sums.values()]

    schema = "start int, counts binary"
    totals = np.zeros(2 * n_buckets, np.int64)
    partial_counts = map_batches(
        texts.select("wanted", documents.text_bytes()), count_partition, schema
    )
    for start, chunk in map_batches(
        partial_counts.repartition("start"), merge_counts, schema
    ).collect():
        totals[start : start + _COUNTS_PER_SLICE] = np.frombuffer(chunk, np.int64)
    return totals.reshape(2, n_buckets)


def _log_ratio_by_bucket(texts: DataFrame, rules: ResamplingConfig) -> np.ndarray:
    """Return each bucket's log probability ratio of the target model to the raw model."""
    target_counts, raw_counts = _count_buckets(texts, rules.n_buckets)
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.log(
        (target_counts + rules.prior_count) / (expected + rules.prior_count)
    )
    return np.where(np.abs(log_ratios) >= math.log(rules.min_contrast), log_ratios, 0)


def _compute_log_ratios(texts: DataFrame, bucket_log_ratios: np.ndarray) -> DataFrame:
    """Return each row's id, row key, `n_ngrams` and `log_ratio` summed over its n-grams."""
    broadcast_ratios = texts.sparkSession.sparkContext.broadcast(bucket_log_ratios)

    def score_batch(batch: list[bytes]) -> Columns:
        bags = [
            hash_ngrams_to_buckets(text, len(broadcast_ratios.value)) for text in batch
        ]
        return list(map(len, bags)), [broadcast_ratios.value[bag].sum() for bag in bags]

    return map_texts(
        texts, score_batch, "n_ngrams long, log_ratio double", ["doc_id", *ROW_KEY]
    )


def _find_optimal_threshold(labelled: DataFrame, rules: ResamplingConfig) -> float:
    """Find the per-n-gram log ratio that minimises misclassification cost on the labelled rows.

    The threshold is the midpoint between the last rejected row and the first accepted one. It is
    capped at 0 so that texts with no distinguishing n-grams are kept.
    """
    mean_log_ratio = (F.col("log_ratio") + math.log(rules.loss_cost)) / F.col(
        "n_ngrams"
    )
    rejection_cost = F.sum(F.when(F.col("wanted"), rules.loss_cost).otherwise(-1.0))
    bin_index = F.floor(mean_log_ratio / _STEP).alias("step")
    histogram = (
        labelled.filter(F.col("n_ngrams") > 0).groupBy(bin_index).agg(rejection_cost)
    )
    costs = dict(sorted(histogram.filter(F.col("step") < 0).collect()))
    bins = [*costs, 0]
    cumulative_costs = list(accumulate(costs.values(), initial=0))
    n_rejected = cumulative_costs.index(min(cumulative_costs))
    upper = bins[n_rejected]
    lower = bins[n_rejected - 1] + 1 if n_rejected else upper
    return (lower + upper) / 2 * _STEP


def _gumbel_noise(seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *ROW_KEY), 12)
    return -F.log(-F.log((bits + 0.5) / 2.0**52))
