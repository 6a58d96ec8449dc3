"""Executor-side operations on blocks of sparse rows for random forest training.

This module is pickled by value with each job, so it imports nothing else from the package.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = (
    "starts binary, rows binary, values binary, repeats binary, labels binary, draws binary, "
    "n_drawn array<long>"
)
TALLY_SCHEMA = "slot int, term int, value double, n long, n_positive long"

_BLOCK_TYPES = (np.int32, np.uint16, np.float64, np.int32, np.uint8, np.uint8)
_MAX_ROWS = 2**16
_BYTES_PER_TERM = 12
# Per-row overhead: a bootstrap count and a node ID for every tree.
_OTHER_BYTES_PER_ROW = 1_000
# Intermediate arrays grow with the number of nodes processed at once.
_NODES_PER_STEP = 25
_ENTRIES_PER_MERGE = 1_000_000
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


class Block(NamedTuple):
    """Rows in compressed sparse column (CSC) layout: term `t` spans `starts[t]:starts[t + 1]`.

    Equal values are adjacent and run-length encoded, with the run lengths in `repeats`.
    `draws` holds each row's bootstrap count for each tree, in tree-major order.
    """

    starts: np.ndarray
    rows: np.ndarray
    values: np.ndarray
    repeats: np.ndarray
    labels: np.ndarray
    draws: np.ndarray


class Nodes(NamedTuple):
    """Nodes at one depth, each with a row of terms. The root is 1; n has children 2n and 2n + 1."""

    trees: np.ndarray
    numbers: np.ndarray
    terms: np.ndarray


def estimate_row_bytes(n_terms: int | np.ndarray) -> int | np.ndarray:
    """Estimate the task memory, in bytes, used by a row with `n_terms` terms."""
    return n_terms * _BYTES_PER_TERM + _OTHER_BYTES_PER_ROW


def bootstrap_draws(key_hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return a Poisson(1) bootstrap count for each tree and row."""
    return np.stack(
        [_sample_poisson(salt + key_hashes.view(np.uint64)) for salt in salts]
    )


def pack(
    batches: Iterable[pa.RecordBatch], max_bytes: int, n_terms: int, salts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Serialize batches into blocks, one output row per block.

    `n_drawn` interleaves the sample size and positive count of each tree's bootstrap sample.
    """
    for batch in _split_batches(batches, max_bytes):
        terms = batch["indices"].flatten().to_numpy()
        row_idx = np.repeat(
            np.arange(len(batch), dtype=np.uint16), _count_terms_per_row(batch)
        )
        encoded = batch["values"].flatten().dictionary_encode()
        codes = encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        )
        sort_order = np.lexsort([codes, terms.astype(np.min_scalar_type(n_terms))])
        codes = codes[sort_order]
        run_starts = _run_starts(codes)
        block = Block(
            starts=np.append(0, np.bincount(terms, minlength=n_terms).cumsum()),
            rows=row_idx[sort_order],
            values=encoded.dictionary.to_numpy()[codes[run_starts]],
            repeats=np.diff(run_starts, append=len(terms)),
            labels=batch["label"].to_numpy().astype(np.uint8),
            draws=bootstrap_draws(batch["key_hash"].to_numpy(), salts),
        )
        sample_counts = np.column_stack(
            [block.draws.sum(1), (block.draws * block.labels).sum(1)]
        )
        columns = [
            [array.astype(dtype).tobytes()] for array, dtype in zip(block, _BLOCK_TYPES)
        ]
        columns.append([sample_counts.astype(np.int64).ravel()])
        yield pa.record_batch(columns, names=[*Block._fields, "n_drawn"])


def tally(
    batches: Iterable[pa.RecordBatch],
    splits: Sequence[tuple[Nodes, np.ndarray]],
    tried: Nodes,
) -> Iterator[pa.RecordBatch]:
    """Count sampled rows by node, candidate term and stored value.

    `slot` is the node's index in `tried`. `splits` holds the nodes and thresholds of the preceding
    tree levels, in depth order.
    """
    histograms, n_unmerged = [], 0
    for block in _deserialize_blocks(batches):
        values = np.repeat(block.values, block.repeats)
        for histogram in _compute_block_histograms(
            block, values, _route_rows_to_nodes(block, values, splits), tried
        ):
            histograms.append(histogram)
            n_unmerged += len(histogram)
        if n_unmerged > _ENTRIES_PER_MERGE:
            histograms = [_merge_histograms(histograms)]
            n_unmerged = 0
    for histogram in _merge_histograms(histograms).to_batches() if histograms else ():
        slots, positions = np.divmod(
            histogram["asked"].to_numpy(), tried.terms.shape[1]
        )
        columns = [slots, tried.terms[slots, positions], *histogram.columns[1:]]
        yield pa.record_batch(
            columns, names=["slot", "term", *histogram.schema.names[1:]]
        )


def _sample_poisson(seeds: np.ndarray) -> np.ndarray:
    # SplitMix64 mixing steps.
    mixed = (seeds ^ seeds >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    uniform = (mixed >> 11) / 2.0**53
    # Direct comparison is much faster than binary search and resolves about 98% of samples.
    samples = (uniform > _POISSON_CDF[:4, None]).sum(0, dtype=np.uint8)
    tail_idx = np.flatnonzero(samples == 4)
    samples[tail_idx] = np.searchsorted(_POISSON_CDF, uniform[tail_idx])
    return samples


def _count_terms_per_row(batch: pa.RecordBatch) -> np.ndarray:
    return batch["indices"].value_lengths().to_numpy().astype(np.int64)


def _split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Recursively halve batches until each fits in a block or has a single row."""
    for batch in batches:
        mid = len(batch) // 2
        if mid and (
            len(batch) > _MAX_ROWS
            or estimate_row_bytes(_count_terms_per_row(batch)).sum() > max_bytes
        ):
            yield from _split_batches([batch[:mid], batch[mid:]], max_bytes)
        elif len(batch):
            yield batch


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run. A new run starts whenever any column changes."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def _compute_block_histograms(
    block: Block, values: np.ndarray, node_ids: np.ndarray, tried: Nodes
) -> Iterator[pa.Table]:
    for offset in range(0, len(tried.trees), _NODES_PER_STEP):
        nodes = Nodes(*(array[offset : offset + _NODES_PER_STEP] for array in tried))
        node_term_idx, entry_idx, tree_row_idx = _find_node_entries(
            block, node_ids, nodes
        )
        entry_values = values[entry_idx]
        weights = block.draws[tree_row_idx].astype(np.int64)
        run_starts = _run_starts(node_term_idx, entry_values)
        histogram = {
            "asked": node_term_idx[run_starts] + offset * tried.terms.shape[1],
            "value": entry_values[run_starts],
            "n": np.add.reduceat(weights, run_starts),
            "n_positive": np.add.reduceat(
                weights * block.labels[block.rows[entry_idx]], run_starts
            ),
        }
        yield pa.table(histogram)


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row in zip(*(batch[name] for name in Block._fields)):
            yield Block(
                *map(np.frombuffer, (field.as_py() for field in row), _BLOCK_TYPES)
            )


def _route_rows_to_nodes(
    block: Block, values: np.ndarray, splits: Sequence[tuple[Nodes, np.ndarray]]
) -> np.ndarray:
    """Return the current node ID for each tree and row, or 0 for out-of-bag rows."""
    node_ids = (block.draws > 0).astype(np.int32)
    for nodes, thresholds in splits:
        node_term_idx, entry_idx, tree_row_idx = _find_node_entries(
            block, node_ids, nodes
        )
        # Rows without the split term go to the left child, so only rows containing it are checked.
        node_ids *= 2
        node_ids[tree_row_idx[values[entry_idx] > thresholds[node_term_idx]]] += 1
    return node_ids


def _find_node_entries(
    block: Block, node_ids: np.ndarray, nodes: Nodes
) -> tuple[np.ndarray, ...]:
    """Return each node's term entries as indices into `nodes.terms`, `block.rows` and `node_ids`."""
    terms = nodes.terms.ravel()
    starts = block.starts[terms].astype(np.int64)
    lengths = block.starts[terms + 1] - starts
    entries_per_node = lengths.reshape(nodes.terms.shape).sum(1)
    node_term_idx = np.repeat(np.arange(len(terms), dtype=np.int32), lengths)
    entry_idx = np.repeat(starts - lengths.cumsum() + lengths, lengths)
    entry_idx += np.arange(len(entry_idx))
    tree_row_idx = np.repeat(nodes.trees * len(block.labels), entries_per_node)
    tree_row_idx += block.rows[entry_idx]
    matches = np.flatnonzero(
        node_ids[tree_row_idx] == np.repeat(nodes.numbers, entries_per_node)
    )
    return node_term_idx[matches], entry_idx[matches], tree_row_idx[matches]


def _merge_histograms(histograms: Sequence[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(histograms).group_by(
        ["asked", "value"], use_threads=False
    )
    sums = groups.aggregate([("n", "sum"), ("n_positive", "sum")])
    ordered = sums.select(["asked", "value", "n_sum", "n_positive_sum"])
    return ordered.rename_columns(histograms[0].column_names)
