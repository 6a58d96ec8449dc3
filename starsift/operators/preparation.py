"""Label and clean raw reviews to build the training corpus, and report on dropped rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions import dates, text
from starsift.functions.labels import FIVE_STARS, RatingScale, label_name
from starsift.functions.rows import explode_rows


def is_complete() -> Column:
    """Return whether a review has a rating, a summary and a body."""
    has_text = text.is_non_empty(F.col("summary")) & text.is_non_empty(
        F.col("review_text")
    )
    return F.col("overall").isNotNull() & has_text


def is_labelled(scale: RatingScale = FIVE_STARS) -> Column:
    """Return whether a review is complete and has a positive or negative rating."""
    return is_complete() & scale.is_polar(F.col("overall"))


def is_document(scale: RatingScale = FIVE_STARS) -> Column:
    """Return whether a review is labelled and has non-empty text after cleaning."""
    return is_labelled(scale) & text.has_letters(text.full_review())


def cleaned_review(bulk: bool = False) -> Column:
    """Concatenate and clean a review's summary and body."""
    return text.clean_text(text.full_review(), bulk)


def label_reviews(reviews: DataFrame, scale: RatingScale = FIVE_STARS) -> DataFrame:
    """Filter to complete reviews with a positive or negative rating, and label them.

    Adds `full_review`, `sentiment_label`, `sentiment_text` and `review_date`.
    """
    label = scale.label(F.col("overall"))
    return reviews.filter(is_labelled(scale)).withColumns(
        {
            "full_review": text.full_review(),
            "sentiment_label": label,
            "sentiment_text": label_name(label),
            "review_date": dates.date_from_epoch(F.col("unix_review_time")),
        }
    )


def clean_corpus(labelled: DataFrame, bulk: bool = False) -> DataFrame:
    """Return the documents: labelled reviews with a non-empty `cleaned_text`.

    `bulk` is passed through to `clean_text`.
    """
    # A filter on the cleaned text would be pushed down and clean every review twice.
    full_review = F.col("full_review")
    return labelled.filter(text.has_letters(full_review)).withColumn(
        "cleaned_text", text.clean_text(full_review, bulk)
    )


def get_unlabelled_texts(
    reviews: DataFrame, scale: RatingScale = FIVE_STARS, bulk: bool = False
) -> DataFrame:
    """Return the neutral and unrated reviews with a non-empty `cleaned_text`."""
    is_unlabelled_text = ~scale.is_polar(F.col("overall")) & text.has_letters(
        text.full_review()
    )
    return reviews.filter(is_unlabelled_text).withColumn(
        "cleaned_text", cleaned_review(bulk)
    )


def funnel_count_aggs(scale: RatingScale = FIVE_STARS) -> list[Column]:
    """Return aggregates that count the reviews left after each stage, in order, named by stage."""
    return [
        F.count("*").alias("loaded"),
        F.count_if(is_complete()).alias("complete"),
        F.count_if(is_labelled(scale)).alias("labelled"),
        F.count_if(is_document(scale)).alias("with_text"),
    ]


def cleaning_funnel(reviews: DataFrame, scale: RatingScale = FIVE_STARS) -> DataFrame:
    """Count the reviews retained and dropped at each preparation stage, in a single scan."""
    return unpivot_funnel_counts(reviews.agg(*funnel_count_aggs(scale)))


def unpivot_funnel_counts(counts: DataFrame) -> DataFrame:
    """Unpivot the single-row result of `funnel_count_aggs` to one row per stage."""
    stages = counts.columns
    return counts.select(
        explode_rows(
            {
                "stage": stage,
                "stage_no": stage_no,
                "n": F.col(stage),
                "n_dropped": F.col(previous) - F.col(stage),
            }
            for stage_no, (previous, stage) in enumerate(
                zip(stages[:1] + stages, stages), start=1
            )
        )
    )


def dropped_reviews(reviews: DataFrame, scale: RatingScale = FIVE_STARS) -> DataFrame:
    """Return the reviews excluded from the corpus, each with the first `reason` that applies."""
    reason = (
        F.when(F.col("overall").isNull(), "no_rating")
        .when(~text.is_non_empty(F.col("review_text")), "no_body")
        .when(~text.is_non_empty(F.col("summary")), "no_summary")
        .when(~scale.is_polar(F.col("overall")), "neutral")
        .otherwise("no_letters")
    )
    return reviews.filter(~is_document(scale)).withColumn("reason", reason)


def with_cleaning_stages(df: DataFrame, text_col: str) -> DataFrame:
    """Add the output of each cleaning step: `without_tags`, `letters_only`, `cleaned_text`."""
    return (
        df.withColumn(
            "without_tags", text.strip_tags(text.null_to_empty(F.col(text_col)))
        )
        .withColumn("letters_only", text.keep_letters(F.col("without_tags")))
        .withColumn("cleaned_text", text.lower_trim(F.col("letters_only")))
    )


def with_review_dates(reviews: DataFrame) -> DataFrame:
    """Add `review_date`, `review_month` and `date_source`, preferring date text to epoch time."""
    parsed_date = F.col("_written")
    epoch_date = dates.date_from_epoch(F.col("unix_review_time"))
    source = (
        F.when(parsed_date.isNotNull(), "text")
        .when(epoch_date.isNotNull(), "epoch")
        .otherwise("none")
    )
    return (
        reviews.withColumn("_written", dates.lenient_date(F.col("review_time")))
        .withColumn("review_date", F.coalesce(parsed_date, epoch_date))
        .withColumns(
            {"review_month": dates.month_start("review_date"), "date_source": source}
        )
        .drop("_written")
    )
