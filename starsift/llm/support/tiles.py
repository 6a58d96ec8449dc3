"""Tiled pairwise comparison within arbitrarily large groups, with bounded task size.

Each group is split into blocks, and a tile pairs a block with itself or with another block. A tile
is compared with one matrix multiplication and emits no more rows than it reads, so the pairs are
never materialized as rows. Rows whose comparison results are already known can be assigned to one
of two exclusion sets (`camp`), within which comparisons are skipped. If nearly all of a group is
in one set, the cost is linear rather than quadratic in the group size.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.support.workers import Columns, map_groups
from starsift.operators.joins import Lookup
from starsift.workspace import Scratch

NO_CAMP, FIRST_CAMP, SECOND_CAMP = range(3)


def assign_blocks(
    df: DataFrame, group_cols: Sequence[str], block_fraction: Column, scratch: Scratch
) -> DataFrame:
    """Add each row's `block` ID and, as `partners`, the block IDs to compare it against.

    `df` needs a `camp` column and a `fingerprint` that identifies each row, and is scanned more
    than once. `block_fraction` is the fraction of a block's capacity that one row uses.
    """
    exclusion_set = F.col("camp")
    offsets = F.col("borders")
    block_counts = (
        F.ceil(
            F.sum(F.when(exclusion_set == set_id, block_fraction).otherwise(0))
        ).cast("int")
        for set_id in (NO_CAMP, FIRST_CAMP, SECOND_CAMP)
    )
    offsets_expr = F.array(*accumulate(block_counts, initial=F.lit(0))).alias("borders")
    offsets_lookup = Lookup.measure(
        scratch.store(df.groupBy(*group_cols).agg(offsets_expr))
    )
    start = offsets[exclusion_set]
    end = offsets[exclusion_set + 1]
    block_id = start + F.pmod(F.hash("fingerprint"), end - start)
    all_block_ids = F.sequence(F.lit(0), F.array_max(offsets) - 1)
    partner_ids = F.filter(
        all_block_ids, lambda i: (exclusion_set == NO_CAMP) | (i < start) | (i >= end)
    )
    return offsets_lookup.join_to(df, group_cols).select(
        *df.columns, block_id.alias("block"), partner_ids.alias("partners")
    )


def map_tiles(
    df: DataFrame,
    group_cols: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `compare` to the two blocks of every tile.

    The first block never belongs to `SECOND_CAMP`. When a block is compared with itself, the same
    object is passed as both arguments.
    """
    exploded = df.withColumn("partner", F.explode("partners"))
    tiles = exploded.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    ).drop("partner", "partners")

    def compare_tile(tile: pa.Table) -> Columns:
        if tile["low"][0] == tile["high"][0]:
            return compare(tile, tile)
        in_low_block = pc.equal(tile["block"], tile["low"])
        return compare(tile.filter(in_low_block), tile.filter(pc.invert(in_low_block)))

    return map_groups(tiles, [*group_cols, "low", "high"], compare_tile, schema)
