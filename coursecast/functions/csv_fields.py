"""Parsing of CSV lines whose schema varies between files, which `from_csv` does not support."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers avoid a stack
# overflow on long fields.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line on commas outside quotes. The fields keep their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN)
    )
    return F.when(line.contains('"'), regex_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Whitespace is preserved."""
    length = F.length(field)
    unquoted = F.replace(F.substring(field, 2, length - 2), F.lit('""'), F.lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (length > 1)
    return F.when(is_quoted, unquoted).otherwise(field)


def is_digits(text: Column, max_length: int) -> Column:
    """Check whether the text is empty or consists of at most `max_length` ASCII digits."""
    return text.rlike(rf"\A[0-9]{{0,{max_length}}}\z")
