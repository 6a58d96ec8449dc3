"""Queries that run each operator on a table in a data directory and return compact per-row results.

Each `*_SQL` constant is an equivalent brute-force DuckDB query, used as a reference in tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm import inputs
from starsift.llm.bpe import encode_documents
from starsift.llm.decontamination import mark_contamination
from starsift.llm.embedding_dedup import cluster_embeddings
from starsift.llm.language_id import LanguageIdentifier
from starsift.llm.line_dedup import drop_repeated_lines
from starsift.llm.near_dedup import SimilarityConfig, group_near_duplicates
from starsift.llm.pii import DISCOVERED_KIND, detect_pii
from starsift.llm.pii_rules import BASE_KINDS
from starsift.llm.quality import compute_importance_weights
from starsift.llm.substring_dedup import remove_repeated_passages
from starsift.llm.support.documents import text
from starsift.llm.token_counts import count_tokens

TOKEN_LIMIT = 512


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and flagging the rest `held_out`."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = inputs.read_documents(spark, data_dir)
    return (
        LanguageIdentifier.fit(docs.filter(~held_out))
        .identify(docs)
        .select(
            "doc_id",
            held_out.alias("held_out"),
            F.col("language").alias("lang_pred"),
            F.col("confidence").alias("score"),
            "cross_entropy",
            "rejected",
        )
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the matching items."""
    docs = inputs.read_documents(spark, data_dir)
    benchmark = inputs.read_benchmark(spark, data_dir)
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_DECONTAMINATION_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item, words[i:i + 9] AS phrase
    FROM items, range(1, greatest(len(words) - 8, 2)) AS starts(i) WHERE len(words) > 0
),
texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts),
ahead AS (
    SELECT doc_id, i, word, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS upcoming FROM tokens
),
hits AS (
    SELECT doc_id, item, unnest(range(i, i + len(phrase))) AS i
    FROM ahead, (SELECT DISTINCT len(phrase) AS n FROM windows), windows
    WHERE upcoming[:n] = phrase
),
found AS (
    SELECT doc_id, count(DISTINCT i) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by five or more documents; return counts and an output text hash."""
    return drop_repeated_lines(inputs.read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", _sha256(text()).alias("kept_sha256")
    )


LINE_DEDUP_SQL = rf"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS i FROM texts),
keyed AS (
    SELECT *, regexp_replace({_LOWER_TEXT}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
),
repeated AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < owner) AS n_dropped,
       sha256(coalesce(
           string_agg(text, chr(10) ORDER BY i) FILTER (doc_id = coalesce(owner, doc_id)), ''
       )) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key) GROUP BY doc_id
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return counts and an output text hash."""
    docs = inputs.read_documents(spark, data_dir).select("doc_id", "text")
    remaining_text = F.array_join(F.regexp_extract_all(text(), F.lit(r"\S++"), 0), " ")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", _sha256(remaining_text).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts),
windows AS (
    SELECT *, count(*) OVER ahead AS n, md5(string_agg(word, ' ') OVER ahead) AS passage FROM tokens
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, n = 50 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS again FROM windows
),
covered AS (
    SELECT *, bool_or(again) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, and flag those over `TOKEN_LIMIT`."""
    tokenizer = inputs.tokenizer(inputs.BYTE_LEVEL_TOKENIZER, tokenizer_dir)
    counts = count_tokens(inputs.read_documents(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors at cosine similarity >= 0.98 and count each vector's edges."""
    return cluster_embeddings(inputs.table(spark, data_dir, "embeddings"))


def _components_sql(table: str, key: str) -> str:
    """Build the `components` CTE. The query must already define `links` in both directions."""
    return f"""
reached(node, root) AS (
    SELECT {key}, {key} FROM {table}
    UNION SELECT links.other, root FROM reached JOIN links USING (node) WHERE root < links.other
),
components AS (SELECT node AS {key}, min(root) AS component_id FROM reached GROUP BY node)"""


EMBEDDING_DEDUP_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
pairs AS MATERIALIZED (
    SELECT a.vec_id AS node, b.vec_id AS other,
           CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END AS cosine
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
),
links AS (SELECT node, other FROM pairs WHERE cosine >= 0.98),
{_components_sql("embeddings", "vec_id")}
SELECT vec_id, (SELECT count(*) FROM links WHERE node = vec_id) AS n_links, component_id,
       vec_id = component_id AS kept
FROM components
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, with span counts by kind."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("bigint")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    base_spans = F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)
    return detect_pii(inputs.read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        _sha256(format_spans(base_spans)).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(DISCOVERED_KIND).alias("n_discovered"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with word-level BPE, and return hashes of both outputs."""
    tokenizer = inputs.tokenizer(inputs.WORD_TOKENIZER, tokenizer_dir)
    docs = inputs.read_documents(spark, data_dir)
    return encode_documents(docs, tokenizer, packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        _sha256(F.col("token_ids")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log importance weight from the quality labels, and a `kept` flag."""
    docs = inputs.read_documents(spark, data_dir)
    labels = inputs.read_quality_labels(spark, data_dir)
    weighted_docs = compute_importance_weights(docs, labels)
    return weighted_docs.select("doc_id", "log_weight", F.col("selected").alias("kept"))


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at Jaccard similarity >= 0.85 over five-word shingles."""
    return group_near_duplicates(
        inputs.read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


MINHASH_DEDUP_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM tokens
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY i = 1 OR count(*) OVER ahead = 5
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS node, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY node, other, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
),
{_components_sql("documents", "doc_id")}
SELECT doc_id, count(shingle) AS n_shingles, component_id, doc_id = component_id AS kept
FROM components LEFT JOIN shingles USING (doc_id) GROUP BY doc_id, component_id
"""


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
