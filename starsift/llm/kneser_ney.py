"""Interpolated Kneser-Ney character models, estimated with Spark and stored in sorted hash arrays.

Text is normalized to lowercase letters and marks, with each run of other characters collapsed to
one space. Each symbol takes 16 bits, so an n-gram packs into a 64-bit integer with its last symbol
in the high bits: a right shift gives the lower-order n-gram, and masking them off gives the context.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm.support.hashing import mix64
from starsift.llm.support.workers import Columns, decoded, map_batches, slice_batches
from starsift.workspace import Scratch

ORDER = 4

_SYMBOL_BITS = 16
_SPACE = ord(" ")
_FIRST_SURROGATE, _N_SURROGATES = 0xD800, 0x800
# All letters are in the first four Unicode planes.
_N_CODE_POINTS = 4 * 2**16
# A task flushes its partial counts once it has buffered this many.
_MAX_PARTIAL_COUNTS = 1_000_000


@dataclass(frozen=True)
class HashArray:
    """Lookup table keyed by sorted 64-bit hashes and queried with binary search."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of_sums(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        """Build a lookup table by summing the values for each key."""
        hashes, indices = np.unique(mix64(keys), return_inverse=True)
        return cls(hashes, np.bincount(indices, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or 0 if missing. Lookups are fastest on sorted input."""
        if not len(self.hashes):
            return np.zeros(len(hashes))
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], 0)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities (`shares`) and their total mass per context (`given_out`).

    P(symbol | context) = share + (1 - given_out) * P(symbol | lower-order context)
    """

    shares: HashArray
    given_out: HashArray

    @classmethod
    def of(cls, entries: pa.Table) -> "CharacterModel":
        """Build a model from its rows in the output of `estimate_models`."""
        grams, contexts = (
            entries[name].to_numpy().view(np.uint64) for name in ("gram", "context")
        )
        probs = entries["share"].to_numpy()
        return cls(HashArray.of_sums(grams, probs), HashArray.of_sums(contexts, probs))


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Count the `frequency` of each `gram` in the binary `text` column, per integer `corpus`."""

    def merge_counts(partials: list[pa.Table]) -> Columns:
        grouped = pa.concat_tables(partials).group_by(
            ["corpus", "gram"], use_threads=False
        )
        return [
            column.combine_chunks()
            for column in grouped.aggregate([("n", "sum")]).columns
        ]

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partials = []
        for batch in slice_batches(batches):
            for corpus in batch["corpus"].unique():
                docs = (
                    batch["text"].filter(pc.equal(batch["corpus"], corpus)).to_pylist()
                )
                grams, counts = np.unique(
                    _extract_ngrams(docs)[0].view(np.int64), return_counts=True
                )
                columns = {
                    "corpus": pa.repeat(corpus, len(grams)),
                    "gram": grams,
                    "n": counts,
                }
                partials.append(pa.table(columns))
            if sum(map(len, partials)) >= _MAX_PARTIAL_COUNTS:
                yield merge_counts(partials)
                partials = []
        if partials:
            yield merge_counts(partials)

    partials = map_batches(
        texts.select("corpus", "text"), count_batches, "corpus int, gram long, n long"
    )
    return partials.groupBy("corpus", "gram").agg(F.sum("n").alias("frequency"))


def estimate_models(
    frequencies: DataFrame, max_entries: int, scratch: Scratch
) -> DataFrame:
    """Compute `model`, `gram`, `context` and `share` for all orders from per-model n-gram counts.

    The highest order discounts raw counts. Lower orders discount continuation counts: the number
    of distinct symbols that precede an n-gram. Each order's discount is n1 / (n1 + 2 n2), where n1
    and n2 are the numbers of n-grams with counts of one and two. Both are incremented by one to
    keep the discount strictly between 0 and 1.

    All statistics are computed before pruning. N-grams with a relative frequency below
    `ORDER / max_entries` are then pruned, leaving at most `max_entries` per model. Their
    probability mass backs off to the next lower order, so the probabilities still sum to one.
    """
    count = F.col("count")
    levels = [
        frequencies.withColumns({"count": F.col("frequency"), "order": F.lit(ORDER)})
    ]
    for order in range(ORDER - 1, 0, -1):
        suffix = F.shiftrightunsigned("gram", _SYMBOL_BITS).alias("gram")
        aggs = F.sum("frequency").alias("frequency"), F.count("*").alias("count")
        levels.append(
            levels[-1].groupBy("model", suffix).agg(*aggs, F.lit(order).alias("order"))
        )
    counts = scratch.store(reduce(DataFrame.unionByName, levels))

    n1 = F.count_if(count == 1) + 1
    n2 = F.count_if(count == 2) + 1
    stats_by_order = counts.groupBy("model", "order").agg(
        (n1 / (n1 + 2 * n2)).alias("discount"),
        (F.sum("frequency") * ORDER / max_entries).alias("min_frequency"),
    )
    masks = F.lit([_context_mask(order) for order in range(1, ORDER + 1)])
    # Window partitions are bounded: a context has at most one row per symbol.
    context_total = F.sum(count).over(Window.partitionBy("model", "context"))
    return (
        counts.withColumn(
            "context", F.col("gram").bitwiseAND(masks[F.col("order") - 1])
        )
        .join(F.broadcast(stats_by_order), ["model", "order"])
        .withColumn("share", (count - F.col("discount")) / context_total)
        .filter(F.col("frequency") >= F.col("min_frequency"))
        .select("model", "gram", "context", "share")
    )


def compute_cross_entropies(
    texts: Sequence[bytes], models: Sequence[CharacterModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a text-by-model cross-entropy matrix (bits per symbol) and per-text symbol counts.

    A text with no letters gets zero for its symbol count and all its cross-entropies.
    """
    grams, lengths = _extract_ngrams(texts)
    encoded = pa.array(grams).dictionary_encode()
    indices = encoded.indices.to_numpy()
    offsets = (np.cumsum(lengths) - lengths)[lengths > 0]
    totals = np.zeros((len(texts), len(models)))
    for model_idx, probs in enumerate(
        iter_ngram_probabilities(encoded.dictionary.to_numpy(), models)
    ):
        totals[lengths > 0, model_idx] = -np.add.reduceat(
            np.log2(probs).take(indices), offsets
        )
    return totals / np.maximum(lengths, 1)[:, None], lengths


def iter_ngram_probabilities(
    grams: np.ndarray, models: Sequence[CharacterModel]
) -> Iterator[np.ndarray]:
    """Yield P(last symbol | context) for every n-gram, as one array per model."""
    lookups = []
    for order in range(1, ORDER + 1):
        suffixes = grams >> np.uint64(_SYMBOL_BITS * (ORDER - order))
        keys = suffixes, suffixes & np.uint64(_context_mask(order))
        lookups.append([np.unique(mix64(key), return_inverse=True) for key in keys])
    for model in models:
        probs = np.full(len(grams), 2.0**-_SYMBOL_BITS)
        for (suffixes, suffix_indices), (contexts, context_indices) in lookups:
            probs *= 1 - model.given_out.get(contexts)[context_indices]
            probs += model.shares.get(suffixes)[suffix_indices]
        yield probs


def _context_mask(order: int) -> int:
    return 2 ** (_SYMBOL_BITS * (order - 1)) - 1


def _extract_ngrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol of the texts, and the n-gram count per text."""
    char_map = _build_symbol_table()
    padding = np.full(ORDER - 1, _SPACE, "<u2")
    grams_per_text = []
    for text in map(decoded, texts):
        if not any(map(str.isalpha, text)):
            grams_per_text.append(np.empty(0, "<u8"))
            continue
        symbols = char_map.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), mode="clip"
        )
        is_letter = symbols != _SPACE
        symbols = np.concatenate([padding, symbols[1:][is_letter[1:] | is_letter[:-1]]])
        grams_per_text.append(
            np.ndarray(len(symbols) - ORDER + 1, "<u8", symbols, strides=2)
        )
    return np.concatenate(grams_per_text), np.array(list(map(len, grams_per_text)))


@cache
def _build_symbol_table() -> np.ndarray:
    """Map each code point to a symbol, folding letters beyond 16 bits into the surrogate range."""
    symbols = np.full(_N_CODE_POINTS, _SPACE)
    for character in map(chr, range(_N_CODE_POINTS)):
        if unicodedata.category(character)[0] in "LM":
            symbols[ord(character)] = ord(character.lower()[0])
    surrogates = _FIRST_SURROGATE + symbols % _N_SURROGATES
    return np.where(symbols < 2**_SYMBOL_BITS, symbols, surrogates).astype("<u2")
