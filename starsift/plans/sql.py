"""DuckDB SQL expressions and CTEs shared by the `*_SQL` statements."""

# Unicode's White_Space characters plus U+001C to U+001F, for use inside a regex character class.
_WHITESPACE_CHARS = r"\x09-\x0D\x1C-\x1F\x85\pZ"

FULL_REVIEW = "concat_ws(' ', summary, review_text)"

EPOCH_DATE = """CASE WHEN unix_review_time BETWEEN -62135596800 AND 253402300799
    THEN DATE '1970-01-01' + floor(unix_review_time / 86400)::INT END"""

WRITTEN_DATE = r"""CASE WHEN review_time SIMILAR TO '\d\d \d\d?, \d{4}'
    AND review_time NOT LIKE '%0000' THEN try_strptime(review_time, '%m %d, %Y')::DATE END"""

IS_LABELLED = "overall <> 3 AND summary <> '' AND review_text <> ''"


def without_tags(text: str) -> str:
    """Return SQL that strips markup tags, treating null as an empty string."""
    return f"regexp_replace(coalesce({text}, ''), '<[^>]+>', '', 'g')"


def letters_only(text: str) -> str:
    """Return SQL that strips tags and keeps only ASCII letters and whitespace."""
    return (
        f"regexp_replace({without_tags(text)}, '[^a-zA-Z{_WHITESPACE_CHARS}]', '', 'g')"
    )


def cleaned(text: str = FULL_REVIEW) -> str:
    """Return SQL that applies the text normalization used for training."""
    return f"regexp_replace(lower({letters_only(text)}), '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def words(text: str) -> str:
    """Return SQL that splits text on every ASCII whitespace character."""
    return rf"string_split(regexp_replace({text}, '[\x09-\x0D]', ' ', 'g'), ' ')"


def not_stop_word(term: str = "term") -> str:
    """Return a SQL predicate checking that a lowercase term is not a stop word."""
    return f"{term} NOT IN (SELECT lower(word) FROM stop_words)"


def class_name(label: str) -> str:
    """Return SQL that maps a 0/1 label to its class name."""
    return f"CASE {label} WHEN 0 THEN 'Negative' ELSE 'Positive' END"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a safe division that yields 0 when the denominator is 0."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def round_three_decimals(value: str) -> str:
    """Return SQL that rounds to three decimal places using half-even rounding."""
    return f"round_even({value} * 1000, 0) / 1000"


def auc(table: str, group_by: str = "model_name") -> str:
    """Return a query that computes AUC per group using the rank-sum formula."""
    return f"""
    SELECT {group_by}, n_positive, n_negative,
           (rank_sum - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM (SELECT {group_by}, count(*) FILTER (label = 1) AS n_positive,
                 count(*) FILTER (label = 0) AS n_negative, sum(label * mid_rank) AS rank_sum
          FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
                FROM {table} WINDOW w AS (PARTITION BY {group_by} ORDER BY score))
          GROUP BY {group_by})"""


WITH_LABELLED = f"""
WITH labelled AS (
    SELECT *, {FULL_REVIEW} AS full_review, (overall > 2)::INT AS sentiment_label,
           {class_name("sentiment_label")} AS sentiment_text, {EPOCH_DATE} AS review_date,
           date_trunc('month', review_date)::DATE AS review_month
    FROM reviews WHERE {IS_LABELLED})"""

WITH_DOCUMENTS = f"""{WITH_LABELLED},
documents AS (
    SELECT *, {cleaned("full_review")} AS cleaned_text FROM labelled WHERE cleaned_text <> '')"""

WITH_VOCABULARY = f"""{WITH_DOCUMENTS},
tokens AS (
    FROM (SELECT review_id, asin, sentiment_label, unnest({words("cleaned_text")}) AS term
          FROM documents)
    WHERE {not_stop_word()}),
all_terms AS (
    SELECT term, count(*) AS term_count, count(DISTINCT review_id) AS doc_freq
    FROM tokens GROUP BY term),
vocabulary AS (
    SELECT *, (row_number() OVER (ORDER BY term_count DESC, term) - 1)::INT AS term_index,
           (SELECT count(*) FROM documents) AS n_documents,
           ln(((SELECT count(*) FROM documents) + 1) / (doc_freq + 1)) AS idf
    FROM all_terms WHERE doc_freq >= 2 QUALIFY term_index < 10000)"""

WITH_PREDICTIONS = """
WITH predictions AS (
    SELECT *, (overall > 2)::INT AS label, (score > 0.5)::INT AS prediction,
           CASE WHEN score > 0.5 THEN score ELSE 1 - score END AS confidence
    FROM model_scores WHERE score BETWEEN 0 AND 1)"""

WITH_CLASS_QUALITY = f"""{WITH_PREDICTIONS},
class_counts AS (
    SELECT model_name, class, count(*) FILTER (label = class) AS support,
           count(*) FILTER (prediction = class) AS n_predicted,
           count(*) FILTER (label = class AND prediction = class) AS hits,
           count(*) FILTER (label = class AND prediction = 1) AS predicted_positive
    FROM (SELECT *, unnest([0, 1]) AS class FROM predictions) GROUP BY ALL),
class_quality AS (
    SELECT *, {ratio("hits", "n_predicted")} AS p, {ratio("hits", "support")} AS r,
           {ratio("2 * p * r", "p + r")} AS f1
    FROM class_counts)"""

BEST_MODEL = f"""
    SELECT model_name FROM ({auc("predictions")})
    ORDER BY auc DESC NULLS LAST, model_name LIMIT 1"""

WITH_CURRENT_FEED = """
WITH current_feed AS (
    FROM review_feed
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY posted_at DESC NULLS LAST, change_id DESC) = 1)"""

_CSV_FIELD = r'"(?:[^"]|"")*"|[^",\r\n]*'

WITH_CSV_FIELDS = f"""
WITH records AS (
    SELECT *, CASE WHEN regexp_full_match(',' || nullif(csv_text, ''), '(?:,(?:{_CSV_FIELD}))+')
        THEN list_transform(
            regexp_extract_all(',' || csv_text, ',({_CSV_FIELD})', 1),
            lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))
        END AS fields
    FROM review_csv),
data_records AS (FROM records WHERE len(fields) = 10 AND fields[2] IS DISTINCT FROM 'asin')"""
