"""Training datasets for MLlib, featurized once and partitioned deterministically."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.concurrency import map_concurrently
from starsift.functions.labels import CLASS_NAMES
from starsift.functions.rows import create_literal_df
from starsift.models.features import TfidfFeatures
from starsift.operators import terms
from starsift.operators.splitting import REVIEW_KEY, TEST, TRAIN, is_train
from starsift.operators.terms import TermRules
from starsift.workspace import Scratch, cut_lineage

log = logging.getLogger(__name__)

FitOn = Literal["all", "train"]

# About 100 MB of sparse vectors for reviews of typical length.
ROWS_PER_PARTITION = 200_000

_CARRIED = ("review_id", "asin", "overall", "sentiment_label")


def select_training_columns(
    corpus: DataFrame, key: Sequence[str] = REVIEW_KEY
) -> DataFrame:
    """Select the columns needed for training. Materialize the result to clean the text only once."""
    return corpus.select(*dict.fromkeys([*key, *_CARRIED]), "cleaned_text")


def text_hash() -> Column:
    """Return a content hash that identifies a document's text regardless of its key."""
    return F.xxhash64("cleaned_text").alias("text_hash")


@dataclass(frozen=True)
class Dataset:
    """Featurized documents on shared storage, with row counts by `(split_name, label)`."""

    features: TfidfFeatures
    key: Sequence[str]
    rows: DataFrame
    counts: Counter

    @classmethod
    def build(
        cls,
        split_corpus: DataFrame,
        rules: TermRules,
        fit_on: FitOn = "all",
        key: Sequence[str] = REVIEW_KEY,
    ) -> "Dataset":
        """Fit features on all documents or only the training split, then transform all documents.

        `split_corpus` is the materialized output of `select_training_columns` plus `split_name`.
        Rows are partitioned and sorted by key. The partition count depends only on the row count,
        not on the cluster or the file layout.
        """
        if fit_on not in ("all", TRAIN):
            raise ValueError(f"fit_on must be 'all' or 'train', not {fit_on!r}")
        fit_df = split_corpus if fit_on == "all" else split_corpus.filter(is_train())
        features = TfidfFeatures.fit(fit_df, rules)
        count_rows = (
            split_corpus.groupBy("split_name", "sentiment_label").count().collect()
        )
        counts = Counter(
            {(split_name, label): n for split_name, label, n in count_rows}
        )
        passthrough_cols = _retained_columns(key, "split_name")
        vectors = features.transform_batches(
            split_corpus, passthrough_cols, F.col("cleaned_text")
        )
        return cls(
            features, key, _repartition_by_key(vectors, key, counts.total()), counts
        )

    @classmethod
    def holding_out(
        cls,
        corpus_with_folds: DataFrame,
        rules: TermRules,
        folds: Sequence[int],
        key: Sequence[str] = REVIEW_KEY,
    ) -> list["Dataset"]:
        """Build one cross-validation dataset per fold.

        Each is equivalent to `build` with that fold as the test split and features fitted on the
        rest. `corpus_with_folds` is the materialized output of `select_training_columns` plus
        `fold`. Its text is scanned twice and its rows are shuffled once, for any number of folds.
        """
        spark = corpus_with_folds.sparkSession
        fold = F.col("fold")

        def fit_fold_features(test_fold: int) -> TfidfFeatures:
            train_stats = term_stats.filter(fold != test_fold)
            return TfidfFeatures.of(
                terms.build_merged_vocabulary(train_stats, rules), rules
            )

        with Scratch(spark, "terms") as scratch:
            batch_stats = terms.batch_term_statistics(
                corpus_with_folds, rules, by=["fold"]
            )
            term_stats = scratch.store(
                terms.merge_term_statistics(batch_stats, by=["fold"])
            )
            fold_features = map_concurrently(spark, fit_fold_features, folds)
        count_rows = (
            corpus_with_folds.groupBy("fold", "sentiment_label").count().collect()
        )
        combined_features = TfidfFeatures.covering(fold_features)
        count_vectors = combined_features.transform_batches(
            corpus_with_folds, _retained_columns(key, "fold")
        )
        count_vectors = _repartition_by_key(
            count_vectors, key, sum(n for *_, n in count_rows)
        )

        def build_fold_dataset(
            fold_and_features: tuple[int, TfidfFeatures],
        ) -> "Dataset":
            test_fold, features = fold_and_features
            counts = Counter()
            for fold_id, label, n in count_rows:
                counts[TEST if fold_id == test_fold else TRAIN, label] += n
            # Materialize the splits separately so training and evaluation each scan only their own.
            split_dfs = []
            for split_name, predicate in {
                TRAIN: fold != test_fold,
                TEST: fold == test_fold,
            }.items():
                vectors = features.reweigh(
                    count_vectors.filter(predicate).drop("fold"), combined_features
                )
                split_dfs.append(
                    cut_lineage(vectors).withColumn("split_name", F.lit(split_name))
                )
            return cls(features, key, DataFrame.unionByName(*split_dfs), counts)

        return map_concurrently(spark, build_fold_dataset, zip(folds, fold_features))

    @property
    def n_train(self) -> int:
        return sum(self.counts[TRAIN, label] for label in CLASS_NAMES)

    @property
    def n_test(self) -> int:
        return sum(self.counts[TEST, label] for label in CLASS_NAMES)

    @property
    def n_documents(self) -> int:
        return self.n_train + self.n_test

    @property
    def n_partitions(self) -> int:
        """Number of partitions holding the training rows."""
        return _n_partitions(self.n_documents)

    @property
    def trains_both_classes(self) -> bool:
        return all(self.counts[TRAIN, label] for label in CLASS_NAMES)

    def train_rows(self) -> DataFrame:
        """Return `label`, `features` and `key_hash` for the training rows.

        If there are none, fall back to one empty document per class, which trains a neutral model.
        """
        train_df = self.rows.filter(is_train())
        key = self.key
        if not self.n_train:
            log.warning("There are no training rows; every text will get the score 0.5")
            placeholder_df = create_literal_df(
                train_df.sparkSession, ({"sentiment_label": c} for c in CLASS_NAMES)
            )
            train_df = self.features.transform(
                placeholder_df, words=F.array().cast("array<string>")
            )
            key = ["sentiment_label"]
        return train_df.select("sentiment_label", "features", F.xxhash64(*key)).toDF(
            "label", "features", "key_hash"
        )

    def trained_on(self) -> DataFrame:
        """Return `review_id` and `text_hash` for the training rows."""
        return self.rows.filter(is_train()).select("review_id", "text_hash")

    def test_rows(self) -> DataFrame:
        """Return the held-out test rows."""
        return self.rows.filter(~is_train())


def _retained_columns(key: Sequence[str], split_col: str) -> list[Column | str]:
    return [*dict.fromkeys([*key, *_CARRIED]), text_hash(), split_col]


def _repartition_by_key(
    vectors: DataFrame, key: Sequence[str], n_rows: int
) -> DataFrame:
    return cut_lineage(
        vectors.repartition(_n_partitions(n_rows), *key).sortWithinPartitions(*key)
    )


def _n_partitions(n_rows: int) -> int:
    return n_rows // ROWS_PER_PARTITION + 1
