"""Count tokens per document without encoding the documents."""

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.bpe import BytePairCodec
from starsift.llm.pretokens import PreTokenizer
from starsift.llm.support.documents import text_bytes, unwrap
from starsift.llm.support.selection import kth_largest
from starsift.llm.support.workers import (
    Columns,
    decoded,
    map_batches,
    map_texts,
    slice_batches,
)
from starsift.operators.joins import Lookup
from starsift.workspace import Scratch, materialize_to_parquet

# Together, these limit the size of the broadcast subset of the pre-token table.
MAX_COMMON_PRE_TOKENS = 300_000
MAX_COMMON_BYTES = 64
# A task flushes its partial counts after this many distinct pre-tokens or bytes of input text.
_MAX_TALLIES = 250_000
_MAX_TALLIED_BYTES = 32 * 2**20


def count_tokens(
    docs: DataFrame, codec: BytePairCodec, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns of each row, plus `n_bytes` and `n_tokens` for its full text.

    Each distinct pre-token in the corpus is split into BPE pieces once, and only the piece count
    is stored. These counts are joined with each document's pre-token frequencies. To avoid join
    skew, the counts for the most frequent pre-tokens are broadcast and applied map-side, so only
    the remaining rare pre-tokens are shuffled. Null or empty text has zero tokens. The counts do
    not depend on document IDs.
    """
    sc = docs.sparkSession.sparkContext
    with Scratch(docs.sparkSession, "token-counts") as scratch:
        piece_counts = scratch.store(count_pieces(docs, codec))
        common_counts_bc = sc.broadcast(_get_common_piece_counts(piece_counts))
        wrapped_docs = docs.select(F.struct(*keep).alias("doc"), "text")
        partial_counts = _count_common_tokens(
            wrapped_docs, codec.pre_tokenizer, common_counts_bc
        )
        # Materialize the row IDs before using them so that task retries cannot change them.
        indexed_counts = scratch.store(
            partial_counts.withColumn("row_no", F.monotonically_increasing_id())
        )
        common_counts_bc.unpersist()
        rare_counts = (
            Lookup.measure(piece_counts.select("pre_token", "n_pieces"))
            .join_to(indexed_counts.select("row_no", F.inline("rare")), "pre_token")
            .groupBy("row_no")
            .agg(F.sum(F.col("frequency") * F.col("n_pieces")).alias("n_rare"))
        )
        joined_counts = indexed_counts.drop("rare").join(rare_counts, "row_no", "left")
        n_tokens = F.col("n_common") + F.zeroifnull("n_rare")
        counts = materialize_to_parquet(
            joined_counts.select("doc", "n_bytes", n_tokens.alias("n")), "token-counts"
        )
    return unwrap(counts, n_bytes=F.col("n_bytes"), n_tokens=F.col("n"))


def count_pieces(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each distinct `pre_token` with its corpus `frequency` and piece count (`n_pieces`)."""
    pre_tokenizer = codec.pre_tokenizer
    codec_bc = docs.sparkSession.sparkContext.broadcast(codec)

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts, n_bytes = Counter(), 0
        for batch in slice_batches(batches):
            for text in batch["text"].to_pylist():
                counts.update(pre_tokenizer.split(decoded(text)))
                n_bytes += len(text)
            if len(counts) >= _MAX_TALLIES or n_bytes >= _MAX_TALLIED_BYTES:
                yield list(counts), list(counts.values())
                counts, n_bytes = Counter(), 0
        yield list(counts), list(counts.values())

    def add_piece_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            pieces = map(codec_bc.value.merge, batch["pre_token"].to_pylist())
            yield *batch.columns, list(map(len, pieces))

    schema = "pre_token string, frequency long"
    partial_counts = map_batches(docs.select(text_bytes()), count_pre_tokens, schema)
    frequencies = partial_counts.groupBy("pre_token").agg(
        F.sum("frequency").alias("frequency")
    )
    return map_batches(frequencies, add_piece_counts, f"{schema}, n_pieces long")


def _get_common_piece_counts(piece_counts: DataFrame) -> dict[str, int]:
    """Return piece counts for fewer than `MAX_COMMON_PRE_TOKENS` short, frequent pre-tokens."""
    short_pre_tokens = piece_counts.filter(
        F.octet_length("pre_token") <= MAX_COMMON_BYTES
    )
    cutoff = kth_largest(short_pre_tokens, "frequency", MAX_COMMON_PRE_TOKENS) or 1
    common_counts = (
        short_pre_tokens.filter(F.col("frequency") > cutoff)
        .select("pre_token", "n_pieces")
        .toArrow()
    )
    return dict(zip(*(column.to_pylist() for column in common_counts.columns)))


def _count_common_tokens(
    wrapped_docs: DataFrame, pre_tokenizer: PreTokenizer, common_counts_bc: Broadcast
) -> DataFrame:
    """Count each row's tokens from common pre-tokens and list its `rare` pre-token frequencies."""

    def count_text_tokens(text: bytes) -> tuple:
        get_piece_count = common_counts_bc.value.get
        n_common = 0
        rare_frequencies = []
        for pre_token, frequency in Counter(pre_tokenizer.split(decoded(text))).items():
            if n_pieces := get_piece_count(pre_token):
                n_common += n_pieces * frequency
            else:
                rare_frequencies.append((pre_token, frequency))
        return len(text), n_common, rare_frequencies

    schema = "n_bytes long, n_common long, rare array<struct<pre_token: string, frequency: int>>"
    return map_texts(
        wrapped_docs,
        lambda texts: list(zip(*map(count_text_tokens, texts))),
        schema,
        keep=["doc"],
    )
