"""Distributions and trends of the labelled reviews."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs import prepare
from starsift.operators import exploration
from starsift.plans import inputs, sql
from starsift.workspace import new_scratch_path


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return labelled review counts, in total and by rating, class and month."""
    labelled = inputs.labelled(spark, data_dir)
    return prepare.write_exploration(labelled, new_scratch_path(spark, "exploration"))


EXPLORATION_REPORT_SQL = f"""{sql.WITH_LABELLED}
SELECT 'total' AS section, 'all' AS item, NULL AS sentiment_text, count(*) AS n FROM labelled
UNION ALL
SELECT 'rating', overall::VARCHAR, sentiment_text, count(*) FROM labelled GROUP BY ALL
UNION ALL
SELECT 'class', sentiment_label::VARCHAR, sentiment_text, count(*) FROM labelled GROUP BY ALL
UNION ALL
SELECT 'month', left(review_month::VARCHAR, 7), NULL, count(*) FROM labelled
WHERE review_month IS NOT NULL GROUP BY ALL
"""


def class_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, percentage and rank of each class, to show class imbalance."""
    return exploration.class_share(inputs.labelled(spark, data_dir))


CLASS_SHARE_SQL = f"""{sql.WITH_LABELLED}
SELECT *, round_even(1000 * n / sum(n) OVER (), 0) / 10 AS pct,
       row_number() OVER (ORDER BY n DESC, sentiment_label)::INT AS place
FROM (SELECT sentiment_text, sentiment_label, count(*) AS n FROM labelled GROUP BY ALL)
"""


def rating_sentiment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate review counts by rating and class."""
    return exploration.rating_crosstab(inputs.labelled(spark, data_dir))


RATING_SENTIMENT_CROSSTAB_SQL = f"""{sql.WITH_LABELLED}
SELECT overall, count(*) FILTER (overall <= 2) AS n_negative,
       count(*) FILTER (overall > 2) AS n_positive, count(*) AS n
FROM labelled GROUP BY overall
"""


def trend_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether there are enough labelled reviews and dates for a monthly trend."""
    return exploration.trend_coverage(inputs.labelled(spark, data_dir))


TREND_COVERAGE_SQL = f"""{sql.WITH_LABELLED}
SELECT count(*) AS n_rows, count(review_date) AS n_dated, count(DISTINCT review_month) AS n_months,
       CASE WHEN n_rows <= 100 OR n_dated = 0 THEN 'limited'
            WHEN n_dated = 1 THEN 'few_dates'
            WHEN n_months = 1 THEN 'one_month'
            ELSE 'ok' END AS status
FROM labelled
"""


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review volume, negative share and mean rating by month."""
    return exploration.monthly_trend(inputs.labelled(spark, data_dir))


MONTHLY_SENTIMENT_TREND_SQL = f"""{sql.WITH_LABELLED},
months AS (
    SELECT review_month, count(*) AS n, count(*) FILTER (overall <= 2) AS n_negative,
           n - n_negative AS n_positive, n_negative / n AS negative_share,
           avg(overall) AS avg_rating
    FROM labelled WHERE review_month IS NOT NULL GROUP BY review_month)
SELECT months.*, months.n - coalesce(previous.n, 0) AS n_change
FROM months LEFT JOIN months previous
    ON previous.review_month + INTERVAL 1 MONTH = months.review_month
"""


def product_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews by product and month, with a running total and running positive share."""
    return exploration.product_monthly_ratings(inputs.labelled(spark, data_dir))


PRODUCT_MONTHLY_RATINGS_SQL = f"""{sql.WITH_LABELLED}
SELECT *, (sum(n) OVER so_far)::BIGINT AS running_n,
       sum(n - n_negative) OVER so_far / sum(n) OVER so_far AS running_positive_share
FROM (SELECT asin, review_month, count(*) AS n, count(*) FILTER (overall <= 2) AS n_negative,
             avg(overall) AS avg_rating
      FROM labelled WHERE asin IS NOT NULL AND review_month IS NOT NULL GROUP BY ALL)
WINDOW so_far AS (PARTITION BY asin ORDER BY review_month)
"""


def product_sentiment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's negative share in new feed reviews against its earlier reviews."""
    before = inputs.labelled(spark, data_dir)
    after = inputs.read_new_labelled_reviews(spark, data_dir)
    return exploration.sentiment_shifts(before, after)


PRODUCT_SENTIMENT_SHIFTS_SQL = f"""{sql.WITH_CURRENT_FEED},
earlier AS (
    SELECT asin, count(*) AS n, count(*) FILTER (overall <= 2) AS bad
    FROM reviews WHERE {sql.IS_LABELLED} GROUP BY asin),
later AS (
    SELECT asin, count(*) AS n, count(*) FILTER (overall <= 2) AS bad
    FROM current_feed ANTI JOIN reviews USING (review_id) WHERE {sql.IS_LABELLED} GROUP BY asin)
SELECT * EXCLUDE p,
       (negative_share_after - negative_share_before)
           / nullif(sqrt(p * (1 - p) * (1 / n_before + 1 / n_after)), 0) AS z_score
FROM (SELECT asin, e.n AS n_before, l.n AS n_after, e.bad / e.n AS negative_share_before,
             l.bad / l.n AS negative_share_after, (e.bad + l.bad) / (e.n + l.n) AS p
      FROM earlier e JOIN later l USING (asin) WHERE e.n >= 5 AND l.n >= 5)
"""


def helpfulness_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate helpfulness votes by rating to compare negative and positive reviews."""
    return exploration.helpfulness(inputs.labelled(spark, data_dir))


HELPFULNESS_BY_RATING_SQL = rf"""{sql.WITH_LABELLED},
voted AS (
    SELECT *, if(helpful SIMILAR TO '\[\d{{1,9}}, \d{{1,9}}\]', helpful::INT[], NULL) AS pair,
           if(pair[1] <= pair[2], pair, [0, 0]) AS votes
    FROM labelled)
SELECT overall, sentiment_text, count(*) AS n, count(*) FILTER (votes[2] > 0) AS n_voted_on,
       sum(votes[2])::BIGINT AS n_votes, sum(votes[1])::BIGINT AS n_helpful,
       n_helpful / nullif(n_votes, 0) AS helpful_share
FROM voted GROUP BY overall, sentiment_text
"""


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of reviewers and products per month."""
    return exploration.monthly_reach(inputs.labelled(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of review length per class."""
    return exploration.length_quantiles(inputs.labelled(spark, data_dir))
