"""Small test corpora and helpers. All texts and identifiers in this directory are synthetic."""

import random
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starsift.llm.support.tiles import map_tiles

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}

# Column names that the operators use internally.
CLASHING_NAMES = """
    doc row_id row_hash words spans lines dropped fingerprint hash count kept id wanted Selected
    n_lines n_words matches input_0 _salt component_id odd.name
""".split()

_WORDS = [
    "".join(parts) for parts in product("bdklmnrst", "aeiou", "bdklmnrst", "aeiou")
]


def random_text(seed, n_words):
    """Generate text from synthetic words. Texts from different seeds share no long n-grams."""
    return " ".join(random.Random(seed).choices(_WORDS, k=n_words))


def replace_random_words(text, seed, n_edits):
    """Replace `n_edits` random words. Few edits are possible, so different seeds may collide."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(0, len(words), 7), n_edits):
        words[position] = rng.choice(["xx", "yy"])
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 345 !?",
    "Ünï ÇÖDE İ ΟΔΟΣ K é 日本語 \U0001f4da \U00010400 a b c\x1cd\x85e\x00f",
    random_text("long", 40_000),
    "z" * 100_000,
    "same " * 3_000,
]
# Rows with unique IDs, including the minimum and maximum int64 values.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 9_000),
    *((n, random_text("edge", 60)) for n in (-(2**63), 2**63 - 1)),
]
# Null IDs, an exact duplicate row, and a duplicate ID with conflicting texts.
INVALID_KEY_ROWS = [
    (None, random_text("edge", 60)),
    (None, None),
    *[(9_100, random_text("twice", 70))] * 2,
    (9_101, random_text("twice", 70)),
    (9_101, random_text("other", 70)),
]


def as_arrow(table_name, rows):
    """Build an Arrow table from tuples in schema order. Missing trailing columns are null."""
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, table_name, rows):
    """Build a multi-partition DataFrame with extra columns that collide with internal names."""
    extra_cols = {name: F.lit("extra") for name in CLASHING_NAMES}
    return (
        spark.createDataFrame(as_arrow(table_name, rows))
        .repartition(3)
        .withColumns(extra_cols)
    )


def make_documents_df(spark, rows):
    return make_df(spark, "documents", rows)


def write_tables(data_dir, **rows_by_table):
    """Write all tables as Parquet and return the directory path. Unspecified tables are empty."""
    for table_name in SCHEMAS:
        table = as_arrow(table_name, rows_by_table.get(table_name, []))
        pq.write_table(table, Path(data_dir, f"{table_name}.parquet"))
    return str(data_dir)


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(statement).to_arrow_table()


def read_rows(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def assert_rows(df, expected_rows):
    """Assert that `df` equals `expected_rows`, ignoring order. Failures truncate long rows."""
    actual = sorted(map(repr, map(tuple, df.collect())))
    expected = sorted(map(repr, expected_rows))
    assert [row[:200] for row in set(actual) ^ set(expected)] == []
    assert list(map(hash, actual)) == list(map(hash, expected))


def count_tile_rows(monkeypatch, operator_module):
    """Spy on a module's `map_tiles` and return a list recording each call's tile row count."""
    counts = []

    def map_tiles_spy(members_df, *args):
        counts.append(members_df.select(F.explode("partners")).count())
        return map_tiles(members_df, *args)

    monkeypatch.setattr(operator_module, "map_tiles", map_tiles_spy)
    return counts


def reference_connected_components(edges):
    """Return a union-find lookup that maps each node to the smallest node in its component."""
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return find_root
