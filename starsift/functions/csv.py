"""Column expressions for strict CSV parsing and validation.

A field either contains no quotes or line breaks, or is enclosed in double quotes with embedded
quotes doubled. Backslash is not an escape character. Spark's CSV reader silently repairs malformed
records; these expressions detect them so that they can be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",\r\n]*+)'
_COMPLETE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_UNTERMINATED_RECORD = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'


def is_well_formed(text: Column) -> Column:
    """Check whether the text is a single complete record with any number of fields."""
    return text.rlike(_COMPLETE_RECORD)


def has_odd_quotes(text: Column) -> Column:
    """Check for an odd number of quotes, which indicates an incomplete or malformed record."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))) % 2 == 1


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return, if any, from a line split on line feeds."""
    return F.when(
        line.endswith("\r"), F.substring(line, 1, F.length(line) - 1)
    ).otherwise(line)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the text is a partial record ending in an unterminated quoted field."""
    return text.rlike(_UNTERMINATED_RECORD)


def split_fields(record: Column) -> Column:
    """Split a well-formed record into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_FIELD})"))


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields, quoted or not, become null."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def quote(value: Column) -> Column:
    """Format a value as a CSV field, quoting it if needed. Null becomes an empty field."""
    text = F.coalesce(value.cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def parse_integer(value: Column, data_type: DataType | str) -> Column:
    """Parse an integer with optional minus sign and `.0` suffix; null if invalid or on overflow."""
    return F.regexp_extract(value, r"\A(-?\d++)(?:\.0)?\z", 1).try_cast(data_type)
