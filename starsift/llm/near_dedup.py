"""Near-duplicate document clustering using bottom-k MinHash over word shingles.

1. A document's sketch is the `sketch_size` smallest values of one hash function over its shingles.
   Identical shingle sets are deduplicated, so any number of exact copies is compared only once.
2. Similar sketches share many values, including at least one of the rarest few in each. Only those
   are indexed (prefix filtering), which keeps common boilerplate out of the posting lists.
3. Each posting list pairs its members with its hub, the member with the most frequent values. The
   sketch of a pair's union estimates its similarity, and candidates are verified on their full
   sets. This linear step is enough to connect a group of near duplicates of any size.
4. A posting list may still have members outside its largest component. These are compared exactly
   with the others in tiles of bounded size, so no edge is lost to a size cap. In large lists,
   counting each member's unique shingles first prunes members that only partially overlap.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starsift.llm.support import documents
from starsift.llm.support.components import (
    connected_components,
    spanning_stars,
    with_component,
)
from starsift.llm.support.hashing import hash_ngrams, hash_words, sorted_distinct
from starsift.llm.support.tiles import (
    FIRST_CAMP,
    NO_CAMP,
    SECOND_CAMP,
    assign_blocks,
    map_tiles,
)
from starsift.llm.support.workers import Columns, map_texts
from starsift.operators.joins import Lookup
from starsift.workspace import Scratch, materialize_to_parquet

# Approximate limits on the number of documents and shingles in each block of a tile.
DOCUMENTS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 2**19

_SHINGLES_PER_PRODUCT = 4096
_POOL = ["first_id", "largest"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least `threshold`.

    Text is tokenized on ASCII whitespace, with ASCII letters lowercased. A text with fewer than
    `shingle_words` words forms one shingle. There are no false positives. The false negative rate
    is at most `miss_rate` for pairs at the threshold, and much lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(f"Not a usable similarity: {self}")
        if self.min_hits < 1:
            raise ValueError(f"A threshold of {self.threshold} needs a larger sketch")

    @property
    def min_hits(self) -> int:
        """High-probability lower bound on shared values in a matching pair's union sketch."""
        k, p = self.sketch_size, self.threshold
        cdf = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k + 1)
        )
        return next(
            n for n, probability in enumerate(cdf) if probability > self.miss_rate
        )

    def is_reached(self, n_shared, n_union):
        """Check the Jaccard threshold using integer arithmetic. Accepts columns or arrays."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return n_shared * ratio.denominator >= n_union * ratio.numerator

    def is_plausible(self, n_shared: Column, n_sampled: Column) -> Column:
        """Check whether a pair shares enough values of its union sketch to be a candidate."""
        return (n_shared >= self.min_hits) | self.is_reached(n_shared, n_sampled)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct hashes of a text's shingles."""
        words = hash_words(text.lower().split())
        hashes = hash_ngrams(words, max(min(self.shingle_words, len(words)), 1))
        return sorted_distinct(hashes.view(np.int64))


DEFAULT_SIMILARITY = SimilarityConfig()


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    The smallest id in each connected component is its `component_id` and is marked `kept`. Rows
    with no words or a null id match nothing and are kept. Rows that share an id share a component.
    """

    def compute_sketch(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        return _fingerprint(shingles), len(shingles), shingles[: similarity.sketch_size]

    texts = docs.select(documents.doc_id(), "text")
    schema = "fingerprint binary, n_shingles long, sketch array<long>"
    sketches = map_texts(
        texts, lambda batch: list(zip(*map(compute_sketch, batch))), schema, ["doc_id"]
    )
    with Scratch(docs.sparkSession, "near-dedup") as scratch:
        stored_sketches = scratch.store(sketches)
        eligible = stored_sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        distinct_sets = scratch.store(
            eligible.groupBy("fingerprint", "n_shingles", "sketch")
            .agg(F.min("doc_id").alias("id"), F.count("*").alias("n_copies"))
            .withColumn("set_no", F.monotonically_increasing_id())
        )
        duplicate_sets = Lookup.measure(
            distinct_sets.filter(F.col("n_copies") > 1).select("fingerprint", "id")
        )
        exact_duplicates = duplicate_sets.join_to(
            eligible.select("fingerprint", "doc_id"), "fingerprint"
        )
        edges = _find_similarity_edges(distinct_sets, texts, similarity, scratch)
        components = connected_components(
            edges.union(exact_duplicates.select("doc_id", "id")), scratch
        )
        groups = with_component(
            stored_sketches.select("doc_id", "n_shingles"), components, "doc_id"
        )
        is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return materialize_to_parquet(
            groups.withColumn("kept", is_canonical), "near-duplicates"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return one unchanged row per connected component, plus all rows with a null id.

    If several rows share the retained id, the one whose text sorts first is returned.
    """
    groups = group_near_duplicates(docs, similarity).dropna(subset="doc_id")
    id_counts = groups.groupBy("doc_id", "kept").count()
    affected_ids = id_counts.filter(~F.col("kept") | (F.col("count") > 1))
    affected_ids = Lookup.measure(
        materialize_to_parquet(affected_ids, "near-duplicates")
    )
    wrapped = docs.select(F.struct("*").alias("doc"), documents.doc_id())
    retained = wrapped.join(affected_ids.hinted(), "doc_id", "left_anti")
    duplicate_ids = Lookup.measure(affected_ids.rows.filter("kept"))
    if not duplicate_ids.is_empty:
        window = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("doc.text"))
        candidates = wrapped.join(duplicate_ids.hinted(), "doc_id", "left_semi")
        first_rows = candidates.withColumn("place", F.row_number().over(window)).filter(
            "place = 1"
        )
        retained = retained.unionByName(first_rows.drop("place"))
    return documents.unwrap(retained)


def _fingerprint(shingles: np.ndarray) -> bytes:
    return xxh3_128_digest(shingles.tobytes())


def _find_similarity_edges(
    distinct_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return id pairs that give the same connected components as the full similarity graph."""
    postings = scratch.store(_build_inverted_index(distinct_sets, similarity, scratch))
    sets = _build_candidate_shingle_sets(postings, texts, similarity, scratch)
    hub_components = connected_components(
        _find_hub_edges(postings, sets, similarity, scratch), scratch
    )
    labelled = scratch.store(with_component(postings, hub_components, "id"))
    members = _prune_large_groups(
        _find_unresolved_groups(labelled, scratch), sets, similarity, scratch
    )
    block_fraction = F.greatest(
        F.col("n_shingles") / SHINGLES_PER_BLOCK, F.lit(1 / DOCUMENTS_PER_BLOCK)
    )
    blocks = (
        assign_blocks(members, _POOL, block_fraction, scratch)
        .join(sets, "fingerprint")
        .select(*_POOL, "block", "partners", "id", "shingles")
    )
    compare = partial(_compare_blocks, similarity)
    return hub_components.union(
        map_tiles(blocks, _POOL, compare, "node long, root long")
    )


def _build_inverted_index(
    distinct_sets: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Index each set by just enough of its rarest sketch values to find all of its matches."""
    member_cols = ["id", "fingerprint", "n_shingles"]
    values = distinct_sets.select("set_no", F.explode("sketch").alias("value"))
    frequencies = scratch.store(
        values.groupBy("value").count().filter(F.col("count") > 1)
    )
    most_common_first = F.sort_array(
        F.collect_list(F.struct("count", "value")), asc=False
    )
    ranked = (
        Lookup.measure(frequencies)
        .join_to(values, "value")
        .groupBy("set_no")
        .agg(
            most_common_first.alias("shared"), F.sum(F.log("count")).alias("centrality")
        )
        .join(distinct_sets.select("set_no", *member_cols), "set_no")
        .select(
            *member_cols,
            "centrality",
            F.posexplode("shared.value").alias("n_commoner", "value"),
        )
    )
    # If this is the rarest value two sketches share, their overlap is at most `n_commoner` + 1.
    sketch_length = F.least("n_shingles", F.lit(similarity.sketch_size))
    in_prefix = similarity.is_plausible(
        F.col("n_commoner").cast("bigint") + 1, sketch_length
    )
    return ranked.filter(in_prefix).drop("n_commoner")


def _build_candidate_shingle_sets(
    postings: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Compute `fingerprint`, `sketch` and `shingles` for only the sets in the inverted index."""

    def compute_shingles(batch: list[bytes]) -> Columns:
        sets = list(map(similarity.shingles, batch))
        return list(map(_fingerprint, sets)), sets

    indexed_ids = Lookup.measure(
        scratch.store(postings.select(F.col("id").alias("doc_id")).distinct())
    )
    candidates = texts.join(indexed_ids.hinted(), "doc_id", "left_semi")
    sets = map_texts(
        candidates,
        compute_shingles,
        "fingerprint binary, shingles array<long>",
        ["doc_id"],
    )
    sketch = F.slice("shingles", 1, similarity.sketch_size)
    row_no = F.monotonically_increasing_id()
    sets = scratch.store(sets.withColumns({"sketch": sketch, "row_no": row_no}))
    # Duplicate rows produce the same set. Deduplicate by row number to avoid shuffling the sets.
    set_counts = sets.groupBy("fingerprint").agg(
        F.min("row_no").alias("pick"), F.count("*").alias("n")
    )
    duplicates = Lookup.measure(scratch.store(set_counts.filter(F.col("n") > 1)))
    is_first = F.col("row_no") == F.coalesce("pick", "row_no")
    deduped = duplicates.join_to(sets, "fingerprint", "left").filter(is_first)
    return deduped.select("fingerprint", "sketch", "shingles")


def _find_hub_edges(
    postings: DataFrame, sets: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the verified edges between each posting list's members and its hub."""

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        member_sets = sets.select("fingerprint", F.col(column).alias("own"))
        hub_sets = Lookup.large(member_sets.toDF("hub_fingerprint", "theirs"))
        return hub_sets.join_to(scratch.store(pairs), "hub_fingerprint").join(
            member_sets, "fingerprint"
        )

    hub = F.max(F.struct("centrality", "id", "fingerprint")).alias("hub")
    hubs = (
        postings.groupBy("value")
        .agg(hub, F.count("*").alias("n"))
        .filter(F.col("n") > 1)
    )
    hubs = hubs.selectExpr(
        "value", "hub.id AS hub_id", "hub.fingerprint AS hub_fingerprint"
    )
    hub_pairs = (
        Lookup.measure(scratch.store(hubs))
        .join_to(postings, "value")
        .filter(F.col("id") != F.col("hub_id"))
        .select("id", "fingerprint", "hub_id", "hub_fingerprint")
        .distinct()
    )
    intersection = F.array_intersect("own", "theirs")
    union_sketch = F.slice(
        F.sort_array(F.array_union("own", "theirs")), 1, similarity.sketch_size
    )
    n_hits = _size(F.array_intersect(union_sketch, intersection))
    is_candidate = similarity.is_plausible(n_hits, _size(union_sketch))
    candidates = (
        join_both_sides(hub_pairs, "sketch")
        .filter(is_candidate)
        .select(hub_pairs.columns)
    )
    n_union = _size(F.col("own")) + _size(F.col("theirs")) - _size(intersection)
    edges = join_both_sides(candidates, "shingles").filter(
        similarity.is_reached(_size(intersection), n_union)
    )
    return edges.select("id", "hub_id")


def _find_unresolved_groups(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of posting lists that span multiple components.

    Members of a list's largest component are assigned to `FIRST_CAMP`. Near duplicates produce many
    almost identical lists, so lists with the same smallest id and largest component are merged into
    one group. A group can merge at most as many lists as one sketch has values.
    """
    component_sizes = postings.groupBy("value", "component_id").agg(
        F.count("*").alias("n"), F.min("id").alias("first_id")
    )
    unresolved = (
        component_sizes.groupBy("value")
        .agg(
            F.min("first_id").alias("first_id"),
            F.max(F.struct("n", "component_id"))["component_id"].alias("largest"),
            F.count("*").alias("n_components"),
            F.sum("n").alias("n"),
        )
        .filter((F.col("n_components") > 1) & (F.col("n") > 2))
    )
    exclusion_group = F.when(
        F.col("component_id") == F.col("largest"), FIRST_CAMP
    ).otherwise(NO_CAMP)
    return scratch.store(
        Lookup.measure(scratch.store(unresolved.select("value", *_POOL)))
        .join_to(postings, "value")
        .select(
            *_POOL, "id", "fingerprint", "n_shingles", exclusion_group.alias("camp")
        )
        .distinct()
    )


def _prune_large_groups(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Prune comparisons that cannot produce a match from groups larger than one block.

    A shingle unique to one member cannot be in any intersection, so a member with too many unique
    shingles cannot match at all. With somewhat fewer, it can match only a smaller set. Two such
    members cannot match each other, so they are assigned to `SECOND_CAMP`.
    """
    group_sizes = (
        members.groupBy(*_POOL).count().filter(F.col("count") > DOCUMENTS_PER_BLOCK)
    )
    large_groups = Lookup.measure(scratch.store(group_sizes))
    if large_groups.is_empty:
        return members
    large_group_members = scratch.store(
        large_groups.join_to(members, _POOL, "left_semi")
    )
    unique_counts = (
        sets.join(large_group_members, "fingerprint", "left_semi")
        .select("fingerprint", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.first("fingerprint").alias("fingerprint"), F.count("*").alias("n"))
        .filter(F.col("n") == 1)
        .groupBy("fingerprint")
        .agg(F.count("*").alias("n_own"))
    )
    size = F.col("n_shingles")
    max_overlap = size - F.zeroifnull("n_own")
    matches_only_smaller = ~similarity.is_reached(max_overlap, 2 * size - max_overlap)
    exclusion_group = F.when(
        (F.col("camp") == NO_CAMP) & matches_only_smaller, SECOND_CAMP
    )
    pruned = (
        large_group_members.join(unique_counts, "fingerprint", "left")
        .filter(similarity.is_reached(max_overlap, size))
        .withColumn("camp", F.coalesce(exclusion_group, "camp"))
        .drop("n_own")
    )
    return scratch.store(
        large_groups.join_to(members, _POOL, "left_anti").unionByName(pruned)
    )


def _size(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _compare_blocks(
    similarity: SimilarityConfig, left: pa.Table, right: pa.Table
) -> Columns:
    combined = left if right is left else pa.concat_tables([left, right])
    left_slice = slice(len(left))
    right_slice = slice(len(combined) - len(right), None)
    n_shared = np.zeros((len(left), len(right)), np.int64)
    for matrix in _incidence_matrices(combined["shingles"].combine_chunks()):
        n_shared += (matrix[left_slice] @ matrix[right_slice].T).astype(np.int64)
    sizes = pc.list_value_length(combined["shingles"]).to_numpy()
    ids = combined["id"].to_numpy()
    n_union = sizes[left_slice, None] - n_shared + sizes[right_slice]
    left_indices, right_indices = np.nonzero(similarity.is_reached(n_shared, n_union))
    return spanning_stars(
        ids[left_slice][left_indices], ids[right_slice][right_indices]
    )


def _incidence_matrices(sets: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield column chunks of the set-by-shingle incidence matrix, for shingles in multiple sets."""
    values = pc.list_flatten(sets).to_numpy()
    rows = pc.list_parent_indices(sets).to_numpy()
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    shared_mask = is_shared[inverse]
    rows = rows[shared_mask]
    columns = (np.cumsum(is_shared) - 1)[inverse[shared_mask]]
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _SHINGLES_PER_PRODUCT):
        width = min(_SHINGLES_PER_PRODUCT, n_columns - start)
        in_chunk = (start <= columns) & (columns < start + width)
        matrix = np.zeros((len(sets), width), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        yield matrix
