"""Cleaning and tokenization of review text.

All regexes run in linear time, so a pathological review cannot stall a task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starsift.functions import batch_text

# Unicode's White_Space characters plus the separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# Only ASCII whitespace separates words.
WORD_SEPARATORS = " \t\n\v\f\r"

# The second alternative captures the text after an unclosed "<" in one match and preserves it.
# Without it, each subsequent "<" would rescan the rest of the text for a ">".
_TAG_OR_UNCLOSED_TAG = r"<[^>]++>|(<[^>]*+\z)"
# Named classes and look-behinds run about twenty times faster on the JVM than a list of ranges.
_NEITHER_LETTER_NOR_SPACE = r"\P{Alpha}(?<! )(?<![\p{IsWhite_Space}\x1C-\x1F])"
_LETTER_OUTSIDE_TAGS = r"\A(?:[^\p{Alpha}<]++|<[^>]*+>)*+\P{Alpha}*+\p{Alpha}"


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_non_empty(text: Column) -> Column:
    """Check that the text is neither null nor empty. Whitespace-only text counts as non-empty."""
    return text.isNotNull() & (text != "")


def full_review(
    summary: Column | str = "summary", body: Column | str = "review_text"
) -> Column:
    """Concatenate the summary and body with a space, skipping nulls."""
    return F.concat_ws(" ", summary, body)


def strip_tags(text: Column) -> Column:
    """Remove markup tags, including multiline ones. Preserve entities, `<>` and an unclosed `<`."""
    stripped = F.regexp_replace(text, _TAG_OR_UNCLOSED_TAG, "$1")
    return F.when(text.contains("<"), stripped).otherwise(text)


def keep_letters(text: Column) -> Column:
    """Remove all characters except ASCII letters and whitespace, without inserting separators."""
    return F.regexp_replace(text, _NEITHER_LETTER_NOR_SPACE, "")


def lower_trim(text: Column) -> Column:
    """Lowercase the text and trim leading and trailing Unicode whitespace."""
    return F.btrim(F.lower(text), F.lit(WHITE_SPACE))


def clean_text(text: Column, bulk: bool = False) -> Column:
    """Normalize text for training to lowercase ASCII letters and whitespace. Never returns null.

    `bulk` uses an equivalent Arrow UDF that is cheaper on large tables but requires Python workers.
    """
    if bulk:
        return F.arrow_udf(batch_text.clean, StringType())(null_to_empty(text))
    return lower_trim(keep_letters(strip_tags(null_to_empty(text))))


def has_letters(text: Column) -> Column:
    """Check whether `clean_text` would be non-empty. Short-circuits at the first letter."""
    return null_to_empty(text).rlike(_LETTER_OUTSIDE_TAGS)


def snippet(text: Column, length: int = 100) -> Column:
    """Truncate the text for display, always appending an ellipsis."""
    return F.concat(F.substring(text, 1, length), F.lit("..."))


def split_words(cleaned_text: Column | str = "cleaned_text") -> Column:
    """Split cleaned text into tokens at each ASCII whitespace character.

    Consecutive separators produce empty tokens, and an empty string produces one empty token.
    """
    return F.split(cleaned_text, r"\s")


def tokenize(text: Column) -> Column:
    """Lowercase and tokenize raw text, matching MLlib's `Tokenizer`. Null is treated as empty.

    Trailing empty tokens are dropped; otherwise the text is split as in `split_words`.
    """
    text = null_to_empty(text)
    trimmed = F.rtrim(text, F.lit(WORD_SEPARATORS))
    only_separators = (trimmed == "") & (text != "")
    return F.when(only_separators, F.array()).otherwise(split_words(F.lower(trimmed)))


def normalize_for_tokenization(text: Column) -> Column:
    """Normalize text so that `split_words` matches `tokenize`; null if there are no tokens."""
    text = null_to_empty(text)
    trimmed = F.rtrim(text, F.lit(WORD_SEPARATORS))
    return F.when((trimmed != "") | (text == ""), F.lower(trimmed))
