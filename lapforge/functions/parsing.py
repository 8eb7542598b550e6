"""Parse raw table strings into typed values. Invalid input returns null and never raises an error.

A failed cast throws a costly exception inside Spark, so common placeholders are excluded before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from lapforge.functions.columns import finite_or_null

# The range from tab to "9" covers whitespace, signs, the decimal point and digits; Spark's cast checks their order.
# Only exponent letters are allowed, since the cast would otherwise accept "1d", "inf" and "0x1p3".
_DECIMAL_CHARACTERS = r"^[\t-9eE]++\z"
_NAN = r"(?i)^\s*nan\s*\z"
_PLACEHOLDER = r"(?i)^\s*+(?:nan|nat|none)?\s*+\z"

_DATE = r"\d{4}-\d\d-\d\d"
_MINUTE = r"\d\d:\d\d"
_SECOND = r":\d\d(?:\.\d++)?+"
_OFFSET = r"Z|[+-]\d\d(?::?\d\d)?"
_LOADER_TIMESTAMP = rf"^{_DATE} {_MINUTE}{_SECOND}(?:\+00:00)?+\z"
_ISO_TIMESTAMP = rf"^\s*({_DATE})(?:([ T]{_MINUTE})({_SECOND})? ?({_OFFSET})?)?\s*\z"
# Defaults for omitted parts of an ISO timestamp, keyed by capture group.
_DEFAULT_TIMESTAMP_PARTS = {2: "T00:00", 3: ":00", 4: "Z"}


def decimal(text: Column) -> Column:
    """Parse a finite decimal, with an optional exponent, as a double."""
    return finite_or_null(_try_parse_double(text))


def decimal_or_nan(text: Column) -> Column:
    """Parse like :func:`decimal`, but return NaN for the string "nan"."""
    return coalesce(decimal(text), when(text.rlike(_NAN), float("nan")))


def truncated_decimal(text: Column) -> Column:
    """Parse a decimal and truncate it toward zero, for counters written as floats ("12.0")."""
    return _try_parse_double(text).try_cast("int")


def integer(text: Column) -> Column:
    """Parse a 32-bit integer with no fractional part."""
    return text.try_cast("int")


def boolean(text: Column) -> Column:
    """Parse a case-insensitive boolean: true, t, yes, y, 1 or false, f, no, n, 0."""
    return nullify_placeholders(text, "nan", "None", "").try_cast("boolean")


def timestamp(text: Column) -> Column:
    """Parse an ISO date with optional time and offset, defaulting to UTC regardless of the session time zone."""
    parts = [regexp_extract(text, _ISO_TIMESTAMP, 1)]
    for group, default in _DEFAULT_TIMESTAMP_PARTS.items():
        parts.append(
            regexp_replace(regexp_extract(text, _ISO_TIMESTAMP, group), "^$", default)
        )
    # The first branch is a fast path for the format that nearly all values use.
    return (
        when(
            text.rlike(_LOADER_TIMESTAMP),
            concat(substring_index(text, "+", 1), lit("Z")),
        )
        .when(text.rlike(_ISO_TIMESTAMP), concat(*parts))
        .try_cast("timestamp")
    )


def nullify_placeholders(text: Column, *placeholders: str) -> Column:
    """Replace strings that exactly match one of the placeholders with null."""
    return when(~text.isin(*placeholders), text)


def is_placeholder(text: Column) -> Column:
    """Return whether the string is a missing-value placeholder written by a loader."""
    return text.rlike(_PLACEHOLDER)


def _try_parse_double(text: Column) -> Column:
    return when(text.rlike(_DECIMAL_CHARACTERS), text.try_cast("double"))
