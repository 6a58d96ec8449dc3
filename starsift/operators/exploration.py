"""Distributions and trends of labelled reviews.

Each report aggregates first, so window functions run over classes or calendar months rather than
individual reviews. This avoids skew from high-volume products or months.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.dates import month_start
from starsift.functions.labels import NEGATIVE, POSITIVE, label_name
from starsift.functions.numbers import percentage, fraction_where
from starsift.functions.rows import create_literal_df, explode_rows
from starsift.functions.votes import parse_votes
from starsift.operators import sketches

LENGTH_PERCENTILES = (5, 25, 50, 75, 95, 99)


def class_count_aggs() -> list[Column]:
    """Return aggregate expressions for the review counts `n`, `n_negative` and `n_positive`."""
    label = F.col("sentiment_label")
    return [
        F.count("*").alias("n"),
        F.count_if(label == NEGATIVE).alias("n_negative"),
        F.count_if(label == POSITIVE).alias("n_positive"),
    ]


def with_month(labelled: DataFrame) -> DataFrame:
    """Drop undated reviews and add the first day of the month as `review_month`."""
    dated_reviews = labelled.filter(F.col("review_date").isNotNull())
    return dated_reviews.withColumn("review_month", month_start("review_date"))


def class_share(labelled: DataFrame) -> DataFrame:
    """Return the count, percentage and rank (largest first) of each class present."""
    counts = labelled.groupBy("sentiment_text", "sentiment_label").agg(
        F.count("*").alias("n")
    )
    rank_window = Window.orderBy(F.desc("n"), "sentiment_label")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "pct": percentage(F.col("n"), F.sum("n").over(total_window)),
            "place": F.row_number().over(rank_window),
        }
    )


def rating_crosstab(labelled: DataFrame) -> DataFrame:
    """Return the rating histogram, with one column per class."""
    counts = labelled.groupBy("overall").agg(*class_count_aggs())
    return counts.select("overall", "n_negative", "n_positive", "n").orderBy("overall")


def exploration_report(labelled: DataFrame) -> DataFrame:
    """Count reviews in total and by rating, class and month, in a single scan."""
    label = F.col("sentiment_label")
    counts = labelled.groupBy(
        "overall", label, month_start("review_date").alias("month")
    ).count()
    columns = ("section", "item", "sentiment_text")
    total, *breakdowns = (
        dict(zip(columns, section))
        for section in [
            ("total", "all", None),
            ("rating", F.col("overall").cast("string"), label_name(label)),
            ("class", label.cast("string"), label_name(label)),
            ("month", F.substring_index(F.col("month").cast("string"), "-", 2), None),
        ]
    )
    zero_total = create_literal_df(labelled.sparkSession, [{**total, "count": 0}])
    return (
        counts.select(explode_rows([total, *breakdowns]), "count")
        .filter(F.col("item").isNotNull())
        .unionByName(zero_total)
        .groupBy(*columns)
        .agg(F.sum("count").alias("n"))
        .orderBy("section", F.col("item").try_cast("int"), "item")
    )


def trend_coverage(labelled: DataFrame, min_rows: int = 101) -> DataFrame:
    """Return one row whose `status` shows if there are enough reviews and dates for a trend."""
    monthly_counts = labelled.groupBy(month_start("review_date").alias("month")).agg(
        F.count("*").alias("n_rows"), F.count("review_date").alias("n_dated")
    )
    status = (
        F.when((F.col("n_rows") < min_rows) | (F.col("n_dated") == 0), "limited")
        .when(F.col("n_dated") == 1, "few_dates")
        .when(F.col("n_months") == 1, "one_month")
        .otherwise("ok")
    )
    return monthly_counts.agg(
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("n_rows", "n_dated")
        ),
        F.count("month").alias("n_months"),
    ).withColumn("status", status)


def monthly_volume(labelled: DataFrame) -> DataFrame:
    """Count reviews per month and class. Supports streaming DataFrames."""
    return with_month(labelled).groupBy("review_month").agg(*class_count_aggs())


def monthly_trend(labelled: DataFrame) -> DataFrame:
    """Compute monthly volume, negative share, mean rating and month-over-month volume change."""
    monthly_stats = (
        with_month(labelled)
        .groupBy("review_month")
        .agg(*class_count_aggs(), F.avg("overall").alias("avg_rating"))
    )
    month_index = F.year("review_month") * 12 + F.month("review_month")
    n_previous_month = F.sum("n").over(Window.orderBy(month_index).rangeBetween(-1, -1))
    return monthly_stats.select(
        "review_month",
        "n",
        "n_negative",
        "n_positive",
        (F.col("n_negative") / F.col("n")).alias("negative_share"),
        "avg_rating",
        (F.col("n") - F.coalesce(n_previous_month, F.lit(0))).alias("n_change"),
    )


def product_monthly_ratings(labelled: DataFrame) -> DataFrame:
    """Aggregate reviews by product and month, with a running count and running positive share."""
    monthly_stats = (
        with_month(labelled.filter(F.col("asin").isNotNull()))
        .groupBy("asin", "review_month")
        .agg(*class_count_aggs(), F.avg("overall").alias("avg_rating"))
    )
    cumulative_window = Window.partitionBy("asin").orderBy("review_month")
    running_n = F.sum("n").over(cumulative_window)
    return monthly_stats.withColumns(
        {
            "running_n": running_n,
            "running_positive_share": F.sum("n_positive").over(cumulative_window)
            / running_n,
        }
    ).drop("n_positive")


def sentiment_shifts(
    before: DataFrame, after: DataFrame, min_reviews: int = 5
) -> DataFrame:
    """Compare the negative share of products with at least `min_reviews` in both labelled sets.

    `z_score` is the two-proportion z-test statistic: above about 2, the increase in negative share
    is statistically significant. It is null if all the product's reviews belong to one class.
    """
    is_negative = F.col("sentiment_label") == NEGATIVE
    is_after = F.col("is_after")
    combined = before.select(
        "asin", "sentiment_label", F.lit(False).alias("is_after")
    ).union(after.select("asin", "sentiment_label", F.lit(True)))
    product_stats = (
        combined.filter(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(
            F.count_if(~is_after).alias("n_before"),
            F.count_if(is_after).alias("n_after"),
            fraction_where(F.when(~is_after, is_negative)).alias(
                "negative_share_before"
            ),
            fraction_where(F.when(is_after, is_negative)).alias("negative_share_after"),
            fraction_where(is_negative).alias("pooled"),
        )
        .filter(F.least("n_before", "n_after") >= min_reviews)
    )
    pooled = F.col("pooled")
    std_error = F.sqrt(
        pooled * (1 - pooled) * (1 / F.col("n_before") + 1 / F.col("n_after"))
    )
    share_diff = F.col("negative_share_after") - F.col("negative_share_before")
    return product_stats.withColumn(
        "z_score", F.try_divide(share_diff, std_error)
    ).drop("pooled")


def helpfulness(labelled: DataFrame) -> DataFrame:
    """Compute vote counts and the share of helpful votes per rating."""
    reviews_with_votes = labelled.withColumn("votes", parse_votes(F.col("helpful")))
    return (
        reviews_with_votes.groupBy("overall", "sentiment_text")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("votes.n_votes") > 0).alias("n_voted_on"),
            *(
                F.sum(F.coalesce(f"votes.{name}", F.lit(0))).alias(name)
                for name in ("n_votes", "n_helpful")
            ),
        )
        .withColumn("helpful_share", F.try_divide("n_helpful", "n_votes"))
    )


def monthly_reach(labelled: DataFrame) -> DataFrame:
    """Count reviews per month, with approximate distinct counts of reviewers and products."""
    return (
        sketches.coalesce_for_sketching(with_month(labelled))
        .groupBy("review_month")
        .agg(
            F.count("*").alias("n"),
            sketches.approx_distinct(F.col("reviewer_id")).alias("approx_reviewers"),
            sketches.approx_distinct(F.col("asin")).alias("approx_products"),
        )
    )


def length_quantiles(
    labelled: DataFrame, percentiles: Sequence[int] = LENGTH_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of the raw review length per class."""
    quantiles = sketches.approx_quantiles(
        F.length("full_review"), [p / 100 for p in percentiles]
    )
    class_stats = (
        sketches.coalesce_for_sketching(labelled)
        .groupBy("sentiment_text")
        .agg(F.count("*").alias("n"), quantiles.alias("lengths"))
    )
    return class_stats.select(
        "sentiment_text",
        explode_rows(
            {
                "pct_point": percentile,
                "n": F.col("n"),
                "n_chars": F.col("lengths")[index],
            }
            for index, percentile in enumerate(percentiles)
        ),
    )
