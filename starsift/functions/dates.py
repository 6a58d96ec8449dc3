"""Date expressions that are independent of the session time zone and tolerate invalid values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400
_MONTH_DAY_YEAR = r"\A(\d\d) (\d\d?), (?!0000)(\d{4})\z"
_YEAR_MONTH_DAY = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def date_from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, returning null outside the years 1 to 9999."""
    days = F.floor(seconds / _SECONDS_PER_DAY).try_cast("int")
    return F.when(
        seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS),
        F.date_from_unix_date(days),
    )


def parse_date(text: Column) -> Column:
    """Parse a date in strict `MM d, yyyy` format, returning null if invalid."""
    reordered = F.regexp_replace(text, _MONTH_DAY_YEAR, "$3-$1-$2")
    return F.when(text.rlike(_MONTH_DAY_YEAR), reordered.try_cast("date"))


def lenient_date(text: Column) -> Column:
    """Parse a date in `MM d, yyyy` or `yyyy-MM-dd` format, returning null if invalid."""
    return F.when(text.rlike(_YEAR_MONTH_DAY), text.try_cast("date")).otherwise(
        parse_date(text)
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date, "week")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_epoch(F.unix_seconds(timestamp))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(_SECONDS_PER_HOUR)))
