"""Tokenization, vocabulary and TF-IDF feature queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions import text
from starsift.jobs import prepare
from starsift.models import term_reports
from starsift.models.features import TfidfFeatures
from starsift.operators import preparation, terms
from starsift.plans import inputs, sql
from starsift.sources.tables import read_repartitioned
from starsift.workspace import new_scratch_path


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's tokens in order, with and without stop words."""
    corpus, rules = inputs.load_corpus_and_rules(spark, data_dir)
    tokenized = corpus.select("review_id", text.split_words().alias("words"))
    return tokenized.withColumn("filtered_words", rules.terms("words"))


REVIEW_TOKENS_SQL = f"""{sql.WITH_DOCUMENTS}
SELECT review_id, words, list_filter(words, lambda w: NOT list_contains(stops, w)) AS filtered_words
FROM (SELECT review_id, {sql.words("cleaned_text")} AS words,
             (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stops
      FROM documents)
"""


def vocabulary_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vocabulary, indexed by descending term frequency."""
    vocabulary = terms.vocabulary(*inputs.load_corpus_and_rules(spark, data_dir))
    return vocabulary.select("term", "term_index", "term_count", "doc_freq")


VOCABULARY_TERMS_SQL = f"""{sql.WITH_VOCABULARY}
SELECT term, term_index, term_count, doc_freq FROM vocabulary
"""


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vocabulary term's inverse document frequency."""
    vocabulary = terms.vocabulary(*inputs.load_corpus_and_rules(spark, data_dir))
    return vocabulary.select("term", "doc_freq", "n_documents", "idf")


IDF_WEIGHTS_SQL = f"""{sql.WITH_VOCABULARY}
SELECT term, doc_freq, n_documents, idf FROM vocabulary
"""


def class_marker_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each vocabulary term's association with the negative class."""
    return terms.term_class_association(*inputs.load_corpus_and_rules(spark, data_dir))


CLASS_MARKER_TERMS_SQL = f"""{sql.WITH_VOCABULARY}
SELECT term, count(DISTINCT review_id) FILTER (sentiment_label = 0) AS n_negative,
       count(DISTINCT review_id) FILTER (sentiment_label = 1) AS n_positive,
       n_negative / (n_negative + n_positive) AS negative_share,
       negative_share / (SELECT nullif(avg(1 - sentiment_label), 0) FROM documents) AS lift
FROM tokens SEMI JOIN vocabulary USING (term) GROUP BY term
"""


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop word candidates: terms estimated to make up over 0.1% of all occurrences."""
    return terms.frequent_terms(*inputs.load_corpus_and_rules(spark, data_dir))


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as a sparse vector of term counts."""
    return term_reports.bag_of_words(*_load_corpus_and_fit_features(spark, data_dir))


BAG_OF_WORDS_SQL = f"""{sql.WITH_VOCABULARY},
bags AS (
    SELECT review_id, list(term_index ORDER BY term_index) AS indices,
           list(n ORDER BY term_index) AS counts
    FROM (SELECT review_id, term_index, count(*)::INT AS n
          FROM tokens JOIN vocabulary USING (term) GROUP BY ALL)
    GROUP BY review_id)
SELECT review_id, (SELECT count(*)::INT FROM vocabulary) AS n_features,
       coalesce(indices, []) AS term_indices, coalesce(counts, []) AS term_counts
FROM documents LEFT JOIN bags USING (review_id)
"""


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the TF-IDF model, write the document vectors and return their term weights."""
    corpus = inputs.corpus(spark, data_dir)
    output_dir = new_scratch_path(spark, "features")
    features = prepare.fit_features(
        corpus, inputs.load_term_rules(spark, data_dir), output_dir
    )
    return term_reports.term_weights(
        prepare.write_vectors(corpus, features, output_dir), features
    )


TFIDF_FEATURES_SQL = f"""{sql.WITH_VOCABULARY}
SELECT review_id, term, count(*)::INT AS term_count, count(*) * idf AS tfidf
FROM tokens JOIN vocabulary USING (term) GROUP BY review_id, term, idf
"""


def featurize_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved TF-IDF model to each distinct request's raw text, as at scoring time."""
    output_dir = new_scratch_path(spark, "features")
    prepare.fit_features(*inputs.load_corpus_and_rules(spark, data_dir), output_dir)
    features = prepare.load_features(spark, output_dir)
    tokens = text.tokenize(F.col("request_text"))
    vectors = features.transform(inputs.read_distinct_requests(spark, data_dir), tokens)
    return term_reports.term_weights(vectors, features, key="request_id")


FEATURIZE_NEW_TEXTS_SQL = rf"""{sql.WITH_VOCABULARY},
requests AS (
    SELECT DISTINCT request_id, coalesce(request_text, '') AS raw,
           -- DuckDB drops the dot that Unicode's rules give the lowercase of U+0130.
           lower(replace(raw, chr(304), 'i' || chr(775))) AS lowered,
           regexp_replace(lowered, '[ \x09-\x0D]+$', '') AS body
    FROM score_requests)
SELECT request_id, term, count(*)::INT AS term_count, count(*) * idf AS tfidf
FROM (SELECT request_id, unnest({sql.words("body")}) AS term
      FROM requests WHERE body <> '' OR raw = '')
JOIN vocabulary USING (term) GROUP BY request_id, term, idf
"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vocabulary size and its coverage of the corpus."""
    return term_reports.vocabulary_coverage(
        *inputs.load_corpus_and_rules(spark, data_dir)
    )


VOCABULARY_COVERAGE_SQL = f"""{sql.WITH_VOCABULARY},
known AS (FROM tokens SEMI JOIN vocabulary USING (term))
SELECT (SELECT count(*) FROM documents) AS n_documents,
       (SELECT count(*) FROM all_terms) AS n_distinct_terms,
       (SELECT count(*) FROM all_terms WHERE doc_freq >= 2) AS n_eligible_terms,
       (SELECT count(*)::INT FROM vocabulary) AS n_terms,
       (SELECT count(*) FROM tokens) AS n_tokens,
       (SELECT count(*) FROM known) AS n_known_tokens,
       (SELECT count(*) FROM documents ANTI JOIN known USING (review_id)) AS n_zero_documents
"""


def feed_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly out-of-vocabulary token rate of the review feed."""
    _, features = _load_corpus_and_fit_features(spark, data_dir)
    feed = preparation.label_reviews(read_repartitioned(spark, data_dir, "review_feed"))
    return term_reports.vocabulary_drift(preparation.clean_corpus(feed), features)


FEED_VOCABULARY_DRIFT_SQL = f"""{sql.WITH_VOCABULARY},
feed AS (
    SELECT DISTINCT change_id, {sql.cleaned()} AS cleaned_text,
           date_trunc('week', make_timestamp(epoch_us(received_at)))::DATE AS week_start
    FROM review_feed WHERE {sql.IS_LABELLED} AND cleaned_text <> ''),
feed_tokens AS (
    FROM (SELECT change_id, unnest({sql.words("cleaned_text")}) AS term FROM feed)
    WHERE {sql.not_stop_word()})
SELECT week_start, count(DISTINCT change_id) AS n_documents, count(term) AS n_tokens,
       n_tokens - count(term_index) AS n_unknown, n_unknown / nullif(n_tokens, 0) AS unknown_share
FROM feed LEFT JOIN feed_tokens USING (change_id) LEFT JOIN vocabulary USING (term)
GROUP BY week_start
"""


def product_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by TF-IDF weight in each product's reviews."""
    return term_reports.product_keywords(
        *_load_corpus_and_fit_features(spark, data_dir)
    )


PRODUCT_KEYWORDS_SQL = f"""{sql.WITH_VOCABULARY}
SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY weight DESC, term)::INT AS place,
       term, term_count, weight
FROM (SELECT asin, term, count(*) AS term_count, count(*) * idf AS weight
      FROM tokens JOIN vocabulary USING (term)
      WHERE asin IS NOT NULL AND term <> '' GROUP BY asin, term, idf)
QUALIFY place <= 5
"""


def _load_corpus_and_fit_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TfidfFeatures]:
    corpus, rules = inputs.load_corpus_and_rules(spark, data_dir)
    return corpus, TfidfFeatures.fit(corpus, rules)
