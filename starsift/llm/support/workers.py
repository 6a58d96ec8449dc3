"""Helpers for running Python functions on executors over size-limited Arrow batches."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm.support.documents import text_bytes, unwrap
from starsift.sources import files
from starsift.workspace import new_scratch_path

# Used unless set in the session. Spark defaults to 64 MB, and several copies are held in memory.
BYTES_PER_BATCH = 2 * 2**20
# Intermediate arrays are tens of times larger than the input text.
TEXT_BYTES_PER_SLICE = 2**20

# A batch of results: one list or array per output column.
Columns = Sequence[Sequence]

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = __name__.partition(".")[0]
_contexts_with_package = weakref.WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, producing any number of output batches."""
    schema = _prepare_workers(df.sparkSession, schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                yield _as_batch(columns, arrow_schema)
        # Workers are reused and would otherwise retain unused pool memory through later stages.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must limit the group size."""
    schema = _prepare_workers(df.sparkSession, schema)
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_as_batch(func(group), arrow_schema)])

    return df.groupBy(*group_cols).applyInArrow(process_group, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[list[bytes]], Columns],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """Return the `keep` columns plus the columns `func` computes from each document's full text."""
    return map_wrapped(docs, F.struct(*keep), [text_bytes()], func, schema)


def map_wrapped(
    df: DataFrame, doc: Column, inputs: Sequence[Column], func: Callable, schema: str
) -> DataFrame:
    """Return the fields of the `doc` struct plus the columns `func` computes for each row.

    `func` takes one list per input column. Batches are sliced by the size of the first input.
    """
    computed_schema = StructType.fromDDL(schema)
    input_names = [f"input_{i}" for i in range(len(inputs))]
    input_df = df.select(doc, *inputs).toDF("doc", *input_names)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, input_names[0]):
            yield batch["doc"], *func(
                *(batch[name].to_pylist() for name in input_names)
            )

    result_df = map_batches(
        input_df,
        process_partition,
        StructType([input_df.schema["doc"], *computed_schema]),
    )
    return unwrap(result_df, **{name: F.col(name) for name in computed_schema.names})


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Slice batches to limit a binary or list column to `TEXT_BYTES_PER_SLICE` plus one row."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        lengths = length_func(values).fill_null(0).to_numpy().astype(np.int64)
        slice_ids = (np.cumsum(lengths) - lengths) // TEXT_BYTES_PER_SLICE
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def decoded(text: bytes) -> str:
    """Decode UTF-8 bytes, replacing invalid sequences with U+FFFD."""
    return text.decode(errors="replace")


def _as_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _prepare_workers(spark: SparkSession, schema: StructType | str) -> StructType:
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BYTES_PER_BATCH)
    if spark.sparkContext not in _contexts_with_package:
        _ship_package(spark)
        _contexts_with_package.add(spark.sparkContext)
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so it only needs to be installed on the driver."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files(_PACKAGE), _PACKAGE)
    path = f"{new_scratch_path(spark, _PACKAGE)}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    file_system, hadoop_path = files.get_fs_and_path(spark, path)
    spark.sparkContext.addPyFile(
        file_system.makeQualified(hadoop_path).toUri().toString()
    )


def _add_sources(archive: zipfile.ZipFile, directory, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
