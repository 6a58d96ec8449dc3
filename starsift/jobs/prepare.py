"""Preprocessing jobs that write each stage from raw reviews to feature vectors."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession

from starsift.functions.labels import FIVE_STARS, RatingScale
from starsift.functions.rows import bigint_literal, create_literal_df
from starsift.models.features import TfidfFeatures
from starsift.operators import exploration, preparation
from starsift.operators.splitting import REVIEW_KEY
from starsift.operators.terms import TermRules
from starsift.sources.stored import VersionedFolder, store

log = logging.getLogger(__name__)

_LABELLED_COLUMNS = (
    "review_id",
    "asin",
    "overall",
    "full_review",
    "sentiment_label",
    "sentiment_text",
    "review_date",
)


def write_labelled(
    reviews: DataFrame,
    output: str,
    scale: RatingScale = FIVE_STARS,
    key: Sequence[str] = REVIEW_KEY,
) -> DataFrame:
    """Write reviews with their labels and dates to `labelled` and record the funnel counts."""
    with _track_funnel(reviews, output, scale) as observed:
        labelled = preparation.label_reviews(observed, scale)
        columns = dict.fromkeys([*key, *_LABELLED_COLUMNS])
        return store(labelled.select(*columns), output, "labelled")


def write_corpus(
    reviews: DataFrame,
    output: str,
    scale: RatingScale = FIVE_STARS,
    key: Sequence[str] = REVIEW_KEY,
) -> DataFrame:
    """Write the cleaned, labelled texts to `corpus` and record the funnel counts."""
    with _track_funnel(reviews, output, scale) as observed:
        corpus = preparation.clean_corpus(preparation.label_reviews(observed, scale))
        columns = (*key, "cleaned_text", "sentiment_label", "sentiment_text")
        return store(corpus.select(*columns), output, "corpus")


def write_dropped(
    reviews: DataFrame,
    output: str,
    scale: RatingScale = FIVE_STARS,
    key: Sequence[str] = REVIEW_KEY,
) -> DataFrame:
    """Write the reviews excluded from the corpus to `dropped`, with the reason for each."""
    dropped = preparation.dropped_reviews(reviews, scale)
    return store(dropped.select(*key, "asin", "overall", "reason"), output, "dropped")


def write_exploration(labelled: DataFrame, output: str) -> DataFrame:
    """Write the total review count and the counts by rating, class and month to `exploration`."""
    return store(exploration.exploration_report(labelled), output, "exploration")


def fit_features(corpus: DataFrame, rules: TermRules, output: str) -> TfidfFeatures:
    """Fit the vocabulary and IDF weights on a corpus and save them to `features`."""
    features = TfidfFeatures.fit(corpus, rules)
    folder = VersionedFolder(corpus.sparkSession, output, "features")
    with folder.new_part(0, folder.next_version()) as part:
        features.save(part.path)
    log.info("Kept %d terms as features", features.n_terms)
    return features


def load_features(spark: SparkSession, output: str) -> TfidfFeatures:
    """Load the latest features saved by `fit_features`."""
    return TfidfFeatures.load(
        spark, VersionedFolder(spark, output, "features").newest_part().path
    )


def write_vectors(
    corpus: DataFrame,
    features: TfidfFeatures,
    output: str,
    key: Sequence[str] = REVIEW_KEY,
) -> DataFrame:
    """Write each document's term counts and TF-IDF vector to `vectors`, including zero vectors."""
    vectors = features.transform(corpus).select(
        *key, "sentiment_label", "term_counts", "features"
    )
    # Drop MLlib's per-feature column metadata, which would otherwise be duplicated in every file.
    return store(vectors.withMetadata("term_counts", {}), output, "vectors")


@contextmanager
def _track_funnel(
    reviews: DataFrame, output: str, scale: RatingScale
) -> Iterator[DataFrame]:
    """Yield observed reviews for the caller to write, then save per-filter counts to `funnel`."""
    observation = Observation()
    yield reviews.observe(observation, *preparation.funnel_count_aggs(scale))
    log.info("Reviews left after each filter: %s", observation.get)
    counts = {stage: bigint_literal(n) for stage, n in observation.get.items()}
    funnel = preparation.unpivot_funnel_counts(
        create_literal_df(reviews.sparkSession, [counts])
    )
    store(funnel, output, "funnel")
