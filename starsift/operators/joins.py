"""Joins against a lookup table with one row per key, handling large tables and skewed keys."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from starsift.workspace import cut_lineage

MAX_BROADCAST_BYTES = 32 * 2**20
# Target number of fact rows per salt bucket of a hot key.
ROWS_PER_PORTION = 500
# At these limits, no unsalted key or salt bucket holds more than about 0.1% of the rows.
MAX_HOT_KEYS = 1_000
MAX_PORTIONS = 1_000

_SAMPLED_SHARE = 0.02
_BYTES_PER_FIELD = 16
_BYTES_PER_ELEMENT = 8


@dataclass(frozen=True)
class Lookup:
    """A lookup table whose estimated size determines the join strategy."""

    rows: DataFrame
    n_bytes: float

    @classmethod
    def of(cls, rows: DataFrame) -> "Lookup":
        """Materialize `rows` once and estimate their size."""
        return cls.measure(cut_lineage(rows))

    @classmethod
    def measure(cls, rows: DataFrame) -> "Lookup":
        """Estimate the size of rows that are cheap to re-read. Map columns are not supported."""
        row_bytes = _variable_length_bytes(rows, rows.schema)
        return cls(rows, rows.agg(F.sum(row_bytes)).first()[0] or 0)

    @classmethod
    def large(cls, rows: DataFrame) -> "Lookup":
        """Treat `rows` as large without measuring them. Use for tables that grow with the input."""
        return cls(rows, math.inf)

    @property
    def is_empty(self) -> bool:
        return self.n_bytes == 0

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= MAX_BROADCAST_BYTES

    def hinted(self) -> DataFrame:
        """Return the rows, with a broadcast hint if small. Use for keys that cannot be skewed."""
        return F.broadcast(self.rows) if self.is_small else self.rows

    def join_to(
        self, facts: DataFrame, on: str | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join distinct `facts` (left) with this table (right) on a key that may be skewed.

        A small table is broadcast. Otherwise hot keys are salted, which reads `facts` twice: their
        fact rows are spread across salt buckets, and only their lookup rows are replicated to
        each bucket.
        """
        join_keys = [on] if isinstance(on, str) else list(on)
        # Cast to the lookup's types so a key hashes the same on both sides even if types differ.
        dtypes = dict(self.rows.dtypes)
        key_hash = f"xxhash64({', '.join(f'try_cast({name} AS {dtypes[name]})' for name in join_keys)})"
        salt_counts = (
            {} if self.is_small else _estimate_hot_key_salt_counts(facts, key_hash)
        )
        if not salt_counts:
            return facts.join(self.hinted(), join_keys, how)
        n_salts = _salt_count(salt_counts, key_hash)
        salt = F.pmod(F.hash(*facts.columns), n_salts)
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        return (
            facts.withColumn("_salt", salt)
            .join(self.rows.withColumn("_salt", all_salts), [*join_keys, "_salt"], how)
            .drop("_salt")
        )


def _estimate_hot_key_salt_counts(facts: DataFrame, key_hash: str) -> dict[int, int]:
    """Return the number of salt buckets for each of the most frequent keys, by key hash.

    Frequencies are estimated from a sample. They only affect partitioning, never the join result.
    """
    samples_per_bucket = ROWS_PER_PORTION * _SAMPLED_SHARE
    sampled_keys = facts.select(F.expr(key_hash).alias("key")).sample(
        _SAMPLED_SHARE, seed=0
    )
    hot_keys = (
        sampled_keys.groupBy("key").count().filter(F.col("count") > samples_per_bucket)
    )
    return {
        key: min(math.ceil(n / samples_per_bucket), MAX_PORTIONS)
        for key, n in hot_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    }


def _salt_count(salt_counts: dict[int, int], key_hash: str) -> Column:
    # SQL text sends all literals to the JVM in one call. Map lookup is linear, so check IN first.
    is_hot = f"{key_hash} IN ({', '.join(f'{key}L' for key in salt_counts)})"
    salt_count_map = (
        f"map({', '.join(f'{key}L, {n}' for key, n in salt_counts.items())})"
    )
    return F.expr(f"if({is_hot}, {salt_count_map}[{key_hash}], 1)")


def _variable_length_bytes(
    value: Column | DataFrame, data_type: DataType
) -> Column | None:
    """Estimate the bytes a value uses beyond its slot in a row; None for fixed-width types."""
    if isinstance(data_type, StringType | BinaryType):
        n_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        field_sizes = (
            _variable_length_bytes(value[field.name], field.dataType)
            for field in data_type
        )
        fixed_bytes = F.lit(_BYTES_PER_FIELD * len(data_type))
        n_bytes = sum((size for size in field_sizes if size is not None), fixed_bytes)
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        n_bytes = F.array_size(value) * _BYTES_PER_ELEMENT
        if _variable_length_bytes(value[0], element_type) is not None:
            n_bytes = F.aggregate(
                value,
                n_bytes,
                lambda acc, x: acc + _variable_length_bytes(x, element_type),
            )
    else:
        return None
    return F.coalesce(n_bytes, F.lit(0))
