import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.llm import inputs, quality
from starsift.llm.quality import (
    ResamplingConfig,
    resample_documents,
    compute_importance_weights,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    INVALID_KEY_ROWS,
    assert_rows,
    make_documents_df,
    random_text,
    read_rows,
)

RULES = ResamplingConfig(n_buckets=2**16)
GOOD = [(n, random_text(n, 1 + n % 80)) for n in range(300)]
JUNK = [(n, random_text(n, 60).replace(" ", " $$$ ")) for n in range(300, 330)]
JUNK += [(n, f"{random_text(n, 1)} " * 60) for n in range(330, 360)]
LABELS = [(n, n < 300) for n in range(0, 360, 2)]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, wanted boolean")


def test_drops_unlabelled_low_quality_rows_and_preserves_good_rows(spark, either_size):
    edge_case_labels = [(None, True), (1, None), (300, True), (2, True), (77_777, True)]
    docs_df = make_documents_df(
        spark, GOOD + JUNK + EDGE_CASE_ROWS[:6] + INVALID_KEY_ROWS
    )
    sampled_df = resample_documents(
        docs_df, make_labels_df(spark, LABELS + edge_case_labels), rules=RULES
    )
    assert_rows(
        sampled_df,
        [tuple(row) for row in docs_df.collect() if row.doc_id not in dict(JUNK)],
    )


def test_weights_match_target_to_raw_log_likelihood_ratio(spark):
    rows = GOOD + JUNK + EDGE_CASE_ROWS
    features = {
        n: quality.hash_ngrams_to_buckets(
            (text or "").encode(), RULES.n_buckets
        ).tolist()
        for n, text in rows
    }
    raw_counts = Counter(bucket for buckets in features.values() for bucket in buckets)
    target_counts = Counter(
        bucket for n, is_target in LABELS if is_target for bucket in features[n]
    )
    target_fraction = target_counts.total() / raw_counts.total()
    prior = RULES.prior_count
    log_ratios = {
        b: math.log((target_counts[b] + prior) / (n * target_fraction + prior))
        for b, n in raw_counts.items()
    }
    informative_ratios = {
        b: r for b, r in log_ratios.items() if abs(r) >= math.log(RULES.min_contrast)
    }

    weighted_df = compute_importance_weights(
        make_documents_df(spark, rows), make_labels_df(spark, LABELS), rules=RULES
    )
    offsets = [
        (log_weight - sum(informative_ratios.get(bucket, 0) for bucket in features[n]))
        / len(features[n])
        for n, log_weight in weighted_df.select("doc_id", "log_weight").collect()
        if features[n]
    ]
    assert offsets == pytest.approx([offsets[0]] * len(offsets))


def test_weighting_does_not_fan_out_duplicate_rows(spark):
    rows = GOOD + JUNK * 3 + INVALID_KEY_ROWS
    weighted_df = compute_importance_weights(
        make_documents_df(spark, rows), make_labels_df(spark, LABELS), rules=RULES
    )
    assert_rows(
        weighted_df.select("doc_id", "selected"),
        [(n, n not in dict(JUNK)) for n, _ in rows],
    )


@pytest.mark.parametrize("k", [0, 100, 1_000])
def test_samples_k_rows_regardless_of_partitioning(spark, k):
    docs_df = make_documents_df(spark, GOOD + JUNK)
    labels_df = make_labels_df(spark, LABELS)
    sampled_rows = (
        resample_documents(docs_df, labels_df, k, RULES).select("doc_id").collect()
    )
    assert len(sampled_rows) == min(k, 360)
    if k == 100:
        rerun_df = resample_documents(docs_df.coalesce(1), labels_df, k, RULES)
        assert_rows(rerun_df.select("doc_id"), map(tuple, sampled_rows))


def test_gumbel_noise_samples_in_proportion_to_weights(spark):
    df = spark.range(40_000).selectExpr("id AS row_id", "id AS row_hash")
    noise = (
        df.select(quality._gumbel_noise(seed=1))
        .toArrow()
        .column(0)
        .to_numpy()
        .reshape(-1, 4)
    )
    samples = (np.log([1, 2, 3, 4]) + noise).argmax(axis=1)
    assert np.bincount(samples) / len(samples) == pytest.approx(
        [0.1, 0.2, 0.3, 0.4], abs=0.02
    )


def test_retains_all_rows_without_target_labels(spark):
    sampled_df = resample_documents(
        make_documents_df(spark, GOOD + JUNK), make_labels_df(spark, []), rules=RULES
    )
    assert sampled_df.count() == 360


def test_selection_agrees_with_held_out_labels(spark, sample_dir):
    train_labels_df = inputs.read_quality_labels(spark, sample_dir).filter(
        F.col("doc_id") % 3 > 0
    )
    weighted_df = compute_importance_weights(
        inputs.read_documents(spark, sample_dir), train_labels_df
    )
    selected = dict(weighted_df.select("doc_id", "selected").collect())
    held_out = [row for row in read_rows(sample_dir, "labels") if row[0] % 3 == 0]
    assert (
        np.mean([selected[n] for n, good, toxic in held_out if good and not toxic])
        >= 0.98
    )
    assert np.mean([selected[n] for n, good, _ in held_out if not good]) <= 0.05
