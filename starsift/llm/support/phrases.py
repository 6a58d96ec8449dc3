"""Phrase matching over a corpus using only built-in DataFrame functions."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 200 MB as a hash table.
MAX_BROADCAST_HASHES = 4_000_000


def scan_for_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find the sliding windows over `words` whose hash matches that of a `phrase` array.

    Returns the other columns of `texts`, each window's 0-based `start`, and its words as `phrase`.
    Phrase hashes are counted and then broadcast, so the corpus is never shuffled. If they exceed
    the broadcast limit, they are split into buckets and the corpus is scanned once per bucket.
    """
    phrase_hashes = phrases.select(
        F.xxhash64("phrase").alias("hash"), F.size("phrase").alias("length")
    )
    n_phrases, lengths = phrase_hashes.agg(
        F.count("*"), F.collect_set("length")
    ).first()
    passthrough_cols = texts.drop("words").columns
    last_start = F.size("words") - F.col("length")
    windows = (
        texts.withColumn("length", F.explode(F.lit(sorted(lengths)).cast("array<int>")))
        .withColumn(
            "start",
            F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))),
        )
        .select(
            *passthrough_cols,
            "start",
            F.slice("words", F.col("start") + 1, "length").alias("phrase"),
        )
        .withColumn("hash", F.xxhash64("phrase"))
    )
    n_buckets = max(math.ceil(n_phrases / MAX_BROADCAST_HASHES), 1)
    buckets = (
        phrase_hashes.filter(F.pmod("hash", F.lit(n_buckets)) == bucket_id).select(
            "hash"
        )
        for bucket_id in range(n_buckets)
    )
    matches = (
        windows.join(F.broadcast(bucket), "hash", "left_semi") for bucket in buckets
    )
    return reduce(DataFrame.unionByName, matches).drop("hash")
