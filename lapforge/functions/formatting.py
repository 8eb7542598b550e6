"""Format typed values as strings for the raw table. Results are never null."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    format_string,
    instr,
    lit,
    regexp_replace,
    rpad,
    substring,
    substring_index,
    transform,
    when,
)

from lapforge.functions.clock import to_utc_ntz

# Raw table placeholders for missing numbers, timestamps and all other values.
MISSING_NUMBER = "nan"
MISSING_TIME = "NaT"
MISSING_VALUE = "None"

# Enough optional digits for the smallest double.
_PLAIN_PATTERN = "0.0" + "#" * 340


def seconds(microseconds: Column) -> Column:
    """Format a duration as exact seconds with at least one decimal place: "91.2", "12.0" or "nan"."""
    fixed_point = (microseconds.cast("decimal(19, 0)") * Decimal("0.000001")).cast(
        "string"
    )
    return coalesce(regexp_replace(fixed_point, "0{1,5}$", ""), lit(MISSING_NUMBER))


def decimal(value: Column) -> Column:
    """Format a double as the shortest round-trip decimal without an exponent, or "nan", "inf" or "-inf"."""
    magnitude = F.abs(value)
    return (
        when(value.isNull() | value.isNaN(), MISSING_NUMBER)
        .when(
            (magnitude == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7)),
            value.cast("string"),
        )
        .when(
            magnitude < 1e16, call_function("format_number", value, lit(_PLAIN_PATTERN))
        )
        .when(magnitude < float("inf"), _format_large_decimal(value))
        .when(value > 0, "inf")
        .otherwise("-inf")
    )


def timestamp(value: Column) -> Column:
    """UTC time cut to milliseconds, "2025-04-11 08:33:02.000", or "NaT"."""
    utc_string = to_utc_ntz(value).cast("string")
    milliseconds = rpad(substring(utc_string, 21, 3), 3, "0")
    return coalesce(
        concat(substring(utc_string, 1, 19), lit("."), milliseconds), lit(MISSING_TIME)
    )


def boolean(value: Column) -> Column:
    """Format a boolean as "True" or "False", or "None" if null."""
    return when(value, "True").when(~value, "False").otherwise(MISSING_VALUE)


def text(value: Column) -> Column:
    """Return the string unchanged, or "None" if null."""
    return coalesce(value, lit(MISSING_VALUE))


def _format_large_decimal(value: Column) -> Column:
    """Zero-pad the fewest digits that round-trip, since Java may print excess digits at 1e16 and above."""

    def expand_scientific(scientific: Column) -> Column:
        digits = regexp_replace(scientific, r"\.|e.*", "")
        width = (
            instr(scientific, ".")
            - 1
            + substring_index(scientific, "e", -1).cast("int")
        )
        return concat(rpad(digits, width, "0"), lit(".0"))

    candidates = array(
        *(format_string(f"%.{precision}e", value) for precision in (14, 15, 16))
    )
    return transform(
        F.filter(candidates, lambda candidate: candidate.cast("double") == value),
        expand_scientific,
    )[0]
