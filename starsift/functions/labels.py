"""Binary sentiment labels and class names, derived from star ratings or probabilities."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NEGATIVE = 0
POSITIVE = 1
CLASS_NAMES = {NEGATIVE: "Negative", POSITIVE: "Positive"}


@dataclass(frozen=True)
class RatingScale:
    """Thresholds for negative and positive ratings. Ratings in between are neutral.

    There is no range check: on the five-star scale, 0 is negative and 6 is positive.
    """

    negative_max: int = 2
    positive_min: int = 4

    def is_polar(self, rating: Column) -> Column:
        """Check whether the rating is negative or positive; false if it is neutral or null."""
        return rating.isNotNull() & (
            (rating <= self.negative_max) | (rating >= self.positive_min)
        )

    def label(self, rating: Column) -> Column:
        """Return 0 for a negative rating, otherwise 1."""
        return F.when(rating <= self.negative_max, NEGATIVE).otherwise(POSITIVE)


FIVE_STARS = RatingScale()


def label_name(label: Column) -> Column:
    """Return `Negative` for label 0, otherwise `Positive`."""
    return F.when(label == NEGATIVE, CLASS_NAMES[NEGATIVE]).otherwise(
        CLASS_NAMES[POSITIVE]
    )


def predicted_label(probability: Column) -> Column:
    """Return 1 if the positive-class probability exceeds 0.5, otherwise 0."""
    return F.when(probability > 0.5, POSITIVE).otherwise(NEGATIVE)


def confidence(probability: Column) -> Column:
    """Return the probability of the predicted class, given the positive-class probability."""
    return F.greatest(probability, 1 - probability)
