"""Cross-document line deduplication for boilerplate such as menus, footers and licence notices."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.line_index import LINE_HASH_COLUMNS, LineIndex
from starsift.llm.support import documents
from starsift.llm.support.documents import ASCII_SPACE, ROW_KEY, join_results, unwrap
from starsift.operators.joins import Lookup
from starsift.workspace import Scratch


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds for treating a line as repeated.

    The line's key must have at least `min_length` code points and occur in at least `min_documents`
    documents. The key is the line with ASCII whitespace trimmed and ASCII letters lowercased.
    """

    min_length: int = 40
    min_documents: int = 5


DEFAULT_LINE_DEDUP_CONFIG = LineDedupConfig()


def drop_repeated_lines(
    docs: DataFrame,
    config: LineDedupConfig = DEFAULT_LINE_DEDUP_CONFIG,
    n_batches: int = 3,
) -> DataFrame:
    """Remove each repeated line from `text`, except in the largest `doc_id` that contains it.

    Returns all rows, adding `n_lines` (before removal) and `n_dropped`. Texts are split on line
    feeds; a null or empty text counts as one empty line and is unchanged. Rows that share an id
    count as one document. Rows with a null id have all repeated lines removed and do not count
    towards document frequency.

    Documents are added to a new `LineIndex` in `n_batches` batches, in descending id order. The
    batch count limits how much data is shuffled at once and does not affect the result.
    """
    with Scratch(docs.sparkSession, "line-dedup") as scratch:
        index = LineIndex(docs.sparkSession, scratch.new_path())
        lines = scratch.store(_hash_lines(docs, config.min_length))
        for batch_id, batch in enumerate(_iter_batches_by_id_desc(lines, n_batches)):
            index.add(batch, batch_id)
        return _drop_by_index(docs, lines, index, config, scratch)


def drop_repeated_lines_incremental(
    docs: DataFrame,
    batch_id: int,
    index: LineIndex,
    config: LineDedupConfig = DEFAULT_LINE_DEDUP_CONFIG,
) -> DataFrame:
    """Deduplicate one batch like `drop_repeated_lines`, counting all batches in `index` as well.

    Earlier batches retain ownership of the lines they introduced. Retrying the latest `batch_id`
    is idempotent, so this is safe to use in a streaming `foreachBatch`.
    """
    with Scratch(docs.sparkSession, "line-dedup") as scratch:
        lines = scratch.store(_hash_lines(docs, config.min_length))
        index.add(lines.filter(F.col("doc_id").isNotNull()), batch_id)
        return _drop_by_index(docs, lines, index, config, scratch)


def _drop_by_index(
    docs: DataFrame,
    lines: DataFrame,
    index: LineIndex,
    config: LineDedupConfig,
    scratch: Scratch,
) -> DataFrame:
    repeated = index.entries().filter(F.col("n_documents") >= config.min_documents)
    lines_to_drop = (
        Lookup.measure(scratch.store(repeated))
        .join_to(lines, LINE_HASH_COLUMNS)
        .filter(~F.col("doc_id").eqNullSafe(F.col("owner")))
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    annotated = join_results(docs, lines_to_drop, "repeated-lines")

    def rebuild_text(doc_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), "dropped"
        )
        return F.array_join(F.transform(retained_indices, lambda i: doc_lines[i]), "\n")

    deduped_text = documents.bind_once(_split_lines("doc.text"), rebuild_text)
    return unwrap(
        annotated,
        text=F.when(F.col("dropped").isNotNull(), deduped_text).otherwise(
            F.col("doc.text")
        ),
        n_lines=F.size(_split_lines("doc.text")).cast("bigint"),
        n_dropped=F.zeroifnull(F.array_size("dropped")).cast("bigint"),
    )


def _split_lines(column: str) -> Column:
    return F.split(documents.text(column), "\n")


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and key hash of each line whose trimmed length reaches `min_length`."""
    position_cols = ["doc_id", *ROW_KEY, "line_no"]
    stripped = F.btrim("line", F.lit(ASCII_SPACE))
    return (
        docs.select(documents.doc_id(), *documents.row_key(), "text")
        .select(
            "doc_id",
            *ROW_KEY,
            F.posexplode(_split_lines("text")).alias("line_no", "line")
        )
        .filter(F.length(stripped) >= min_length)
        .select(*position_cols, documents.lower_ascii(stripped).alias("key"))
        .select(
            *position_cols,
            *(F.xxhash64(F.lit(name), "key").alias(name) for name in LINE_HASH_COLUMNS)
        )
    )


def _iter_batches_by_id_desc(lines: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Yield lines with a non-null `doc_id` in roughly equal batches, never splitting a document."""
    doc_id = F.col("doc_id")
    quantiles = [i / n_batches for i in range(1, n_batches)]
    remaining = lines.filter(doc_id.isNotNull())
    bounds = (
        remaining.agg(F.approx_percentile(doc_id, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    for bound in sorted(set(bounds or ()), reverse=True):
        yield remaining.filter(doc_id > bound)
        remaining = remaining.filter(doc_id <= bound)
    yield remaining
