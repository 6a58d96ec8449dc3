"""Term and vocabulary reports based on fitted TF-IDF features."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import utc_date, week_start
from starsift.functions.rows import bigint_literal
from starsift.functions.vectors import vector_indices, vector_values
from starsift.models.features import TfidfFeatures
from starsift.operators import terms
from starsift.operators.terms import TermRules
from starsift.workspace import cut_lineage


def bag_of_words(
    corpus: DataFrame, features: TfidfFeatures, key: str = "review_id"
) -> DataFrame:
    """Return each document's vocabulary term indices in ascending order, with their counts."""
    return features.transform(corpus).select(
        key,
        F.lit(features.n_terms).alias("n_features"),
        vector_indices("term_counts").alias("term_indices"),
        _term_counts().alias("term_counts"),
    )


def term_weights(
    vectors: DataFrame, features: TfidfFeatures, key: str = "review_id"
) -> DataFrame:
    """Explode the output of `features.transform` to one row per document and in-vocabulary term."""
    entries = F.arrays_zip(
        vector_indices("term_counts").alias("term_index"),
        _term_counts().alias("term_count"),
        vector_values("features").alias("tfidf"),
    )
    weights_df = features.name_terms(vectors.select(key, F.inline(entries)))
    return weights_df.select(key, "term", "term_count", "tfidf")


def product_keywords(
    corpus: DataFrame, features: TfidfFeatures, n: int = 5
) -> DataFrame:
    """Return the top `n` terms per product by total TF-IDF weight across its documents."""
    entries = F.arrays_zip(
        vector_indices("term_counts").alias("term_index"), _term_counts().alias("n")
    )
    product_term_counts = (
        features.transform(corpus.filter(F.col("asin").isNotNull()))
        .select("asin", F.inline(entries))
        .groupBy("asin", "term_index")
        .agg(F.sum("n").alias("term_count"))
    )
    # Each window partition has at most one row per vocabulary term, regardless of review count.
    rank_window = Window.partitionBy("asin").orderBy(F.desc("weight"), "term")
    return (
        features.name_terms(product_term_counts, "idf")
        .filter(F.col("term") != "")
        .withColumn("weight", F.col("term_count") * F.col("idf"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n)
        .select("asin", "place", "term", "term_count", "weight")
    )


def vocabulary_coverage(corpus: DataFrame, rules: TermRules) -> DataFrame:
    """Return a single-row summary of vocabulary size and corpus coverage."""
    term_stats = cut_lineage(terms.term_statistics(corpus, rules))
    features = TfidfFeatures.of(terms.select_vocabulary(term_stats, rules), rules)
    n_distinct, n_eligible, n_tokens = (
        term_stats.filter(F.col("term").isNotNull())
        .agg(
            F.count("*"),
            F.count_if(F.col("doc_freq") >= rules.min_doc_freq),
            F.sum("term_count"),
        )
        .first()
    )
    return features.transform(corpus).agg(
        F.count("*").alias("n_documents"),
        bigint_literal(n_distinct).alias("n_distinct_terms"),
        bigint_literal(n_eligible).alias("n_eligible_terms"),
        F.lit(features.n_terms).alias("n_terms"),
        bigint_literal(n_tokens or 0).alias("n_tokens"),
        bigint_literal(sum(features.vocabulary["term_count"].to_pylist())).alias(
            "n_known_tokens"
        ),
        F.count_if(F.size(vector_indices("term_counts")) == 0).alias(
            "n_zero_documents"
        ),
    )


def vocabulary_drift(feed_corpus: DataFrame, features: TfidfFeatures) -> DataFrame:
    """Return the feed's out-of-vocabulary token rate per UTC week of arrival."""
    token_counts = features.transform(feed_corpus).select(
        "change_id",
        week_start(utc_date("received_at")).alias("week_start"),
        F.size(features.rules.terms("words")).alias("n_tokens"),
        F.aggregate(_term_counts(), F.lit(0), lambda acc, count: acc + count).alias(
            "n_known"
        ),
    )
    # Deduplicate redelivered records only after each text has been reduced to two counts.
    return (
        token_counts.distinct()
        .groupBy("week_start")
        .agg(
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_tokens") - F.col("n_known")).alias("n_unknown"),
        )
        .withColumn("unknown_share", F.try_divide("n_unknown", "n_tokens"))
    )


def _term_counts() -> Column:
    return vector_values("term_counts").cast("array<int>")
