"""Vectorised bag-of-words counting over Arrow batches, run on the executors.

A document is either a list of words or cleaned text, split on every ASCII whitespace character.
This module is pickled by value with each job, so it must not import anything else from the package.
"""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TALLY_SCHEMA = "term string, term_count long, doc_freq long"

# Intermediate arrays are about ten times the size of the input text.
_BYTES_PER_PIECE = 8 * 2**20
# Caps the memory a task uses to buffer term counts while merging them across batches.
_BYTES_PER_MERGE = 32 * 2**20


def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term counts and document frequencies for the documents in the first column.

    Other columns are grouping keys, output after the counts. A null term holds the document count.
    Batches share most of their terms, so counts are pre-aggregated across batches before yielding.
    """
    buffer, n_bytes = [], 0
    for batch_counts in _count_terms_per_batch(batches):
        buffer.append(batch_counts)
        n_bytes += batch_counts.nbytes
        if n_bytes > _BYTES_PER_MERGE:
            buffer = _merge_term_counts(buffer)
            n_bytes = sum(batch.nbytes for batch in buffer)
            if n_bytes > _BYTES_PER_MERGE // 2:
                yield from buffer
                buffer, n_bytes = [], 0
    yield from _merge_term_counts(buffer) if buffer else ()


def weigh(
    batches: Iterable[pa.RecordBatch],
    terms: pa.Array,
    idf: np.ndarray,
    vector: pa.StructType,
    clean: Callable[[pa.Array], pa.Array] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Replace the last column with sparse TF-IDF `features` (term counts times `idf`)."""
    size = max(len(terms), 1)
    vocabulary = _append_space(terms)
    for batch in _split_batches(batches):
        documents = batch.columns[-1]
        words = _split_words(clean(documents) if clean else documents)
        term_ids = pc.index_in(words.flatten(), vocabulary).fill_null(-1).to_numpy()
        offsets, indices, counts = _count_words_per_document(words, term_ids, size)
        child_arrays = [
            np.zeros(len(batch), np.int8),
            np.full(len(batch), size, np.int32),
            pa.ListArray.from_arrays(offsets, indices, vector["indices"].type),
            pa.ListArray.from_arrays(
                offsets, counts * idf[indices], vector["values"].type
            ),
        ]
        features = pa.StructArray.from_arrays(child_arrays, fields=list(vector))
        yield batch.remove_column(batch.num_columns - 1).append_column(
            "features", features
        )


def _merge_term_counts(partials: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    names = partials[0].schema.names
    groups = pa.Table.from_batches(partials).group_by(
        ["term", *names[3:]], use_threads=False
    )
    totals = groups.aggregate([("term_count", "sum"), ("doc_freq", "sum")])
    term, *group_cols, term_count, doc_freq = totals.columns
    return pa.table([term, term_count, doc_freq, *group_cols], names=names).to_batches()


def _count_terms_per_batch(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        for group in _iter_groups(batch.filter(batch[0].is_valid())):
            words = _split_words(group[0])
            encoded = words.flatten().dictionary_encode()
            term_ids, size = encoded.indices.to_numpy(), len(encoded.dictionary)
            _, doc_term_ids, _ = _count_words_per_document(words, term_ids, size)
            terms = pc.binary_replace_slice(encoded.dictionary, -1, sys.maxsize, "")
            columns = [
                pa.concat_arrays([terms, pa.nulls(1, terms.type)]),
                np.append(np.bincount(term_ids, minlength=size), 0),
                np.append(np.bincount(doc_term_ids, minlength=size), len(group)),
                *(pa.repeat(column[0], size + 1) for column in group.columns[1:]),
            ]
            names = ["term", "term_count", "doc_freq", *group.schema.names[1:]]
            yield pa.record_batch(columns, names=names)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each fits the size limit or holds a single document."""
    for batch in batches:
        if batch.nbytes > _BYTES_PER_PIECE and len(batch) > 1:
            yield from _split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        else:
            yield batch


def _iter_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    group_cols = batch.schema.names[1:]
    if not group_cols:
        yield from [batch] if len(batch) else ()
        return
    indexed = pa.table(batch).set_column(0, "_row", pa.array(np.arange(len(batch))))
    for row_ids in indexed.group_by(group_cols, use_threads=False).aggregate(
        [("_row", "list")]
    )["_row_list"]:
        yield batch.take(row_ids.values)


def _append_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )


def _split_words(documents: pa.Array) -> pa.ListArray:
    """Tokenise documents. Each word has a trailing space so text can be split by offsets alone."""
    if pa.types.is_list(documents.type):
        list_offsets = np.append(
            0, documents.value_lengths().fill_null(0).to_numpy().cumsum()
        )
        return pa.ListArray.from_arrays(
            list_offsets, _append_space(documents.flatten())
        )
    texts = _append_space(documents)
    doc_offsets = np.append(0, pc.binary_length(texts).fill_null(0).to_numpy().cumsum())
    text_bytes = np.frombuffer(texts.buffers()[2], np.uint8, doc_offsets[-1]).copy()
    # Multi-byte UTF-8 sequences have no ASCII bytes, so separators can be replaced without decoding.
    text_bytes[(text_bytes >= ord("\t")) & (text_bytes <= ord("\r"))] = ord(" ")
    word_starts = np.append(0, np.flatnonzero(text_bytes == ord(" ")) + 1)
    offsets = word_starts.astype(
        np.int64 if pa.types.is_large_string(texts.type) else np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text_bytes)]
    words = pa.Array.from_buffers(texts.type, len(word_starts) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(word_starts, doc_offsets), words)


def _count_words_per_document(
    words: pa.ListArray, term_ids: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Return per-document term counts in CSR format: row offsets, sorted term IDs and counts.

    `term_ids` has one entry per word: an ID less than `size`, or -1 to skip the word.
    """
    # 32-bit keys sort about twice as fast.
    dtype = np.int32 if len(words) * size < 2**31 else np.int64
    base_keys = np.arange(len(words) + 1, dtype=dtype) * size
    keys = (
        np.repeat(base_keys[:-1], words.value_lengths().fill_null(0).to_numpy())
        + term_ids
    )
    keys, counts = np.unique(keys[term_ids >= 0], return_counts=True)
    offsets = np.searchsorted(keys, base_keys).astype(np.int32)
    return (
        offsets,
        (keys - np.repeat(base_keys[:-1], np.diff(offsets))).astype(np.int32),
        counts,
    )
