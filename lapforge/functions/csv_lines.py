"""Strict parsing of individual CSV lines.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Delivered files each
have their own header, and malformed lines must be detected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes; null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), quoted_fields
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a field returned by :func:`split_fields` and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
