"""Time unit and timestamp conversions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    nanvl,
    rint,
    signum,
    timestamp_add,
    timestamp_micros,
    try_subtract,
    unix_micros,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 24 * 60 * 60


def rounded_milliseconds(seconds: Column) -> Column:
    """Convert seconds to rounded milliseconds as a double, preserving order at any magnitude; null for NaN."""
    return nanvl(_round_half_away_from_zero(seconds * 1e3), lit(None))


def whole_milliseconds(seconds: Column) -> Column:
    """Convert seconds to rounded bigint milliseconds for exact sums and ties; null for NaN or on overflow."""
    return _round_half_away_from_zero(seconds * 1e3).try_cast("bigint")


def seconds_to_microseconds(seconds: Column) -> Column:
    """Convert seconds to rounded bigint microseconds; null for NaN or on overflow."""
    return _round_half_away_from_zero(seconds * 1e6).try_cast("bigint")


def bigint_difference(end: Column, start: Column) -> Column:
    """Return the difference of two rounded doubles as a bigint; null only if the result overflows."""
    exact_diff = try_subtract(end.try_cast("bigint"), start.try_cast("bigint"))
    return when(end == start, 0).otherwise(
        coalesce(exact_diff, (end - start).try_cast("bigint"))
    )


def microseconds_to_seconds(microseconds: Column) -> Column:
    """Convert microseconds to fractional seconds."""
    return microseconds / 1e6


def interval_microseconds(interval: Column) -> Column:
    """Convert a day-time interval to microseconds."""
    seconds = interval.cast("interval second").cast("decimal(19, 6)")
    return (seconds * 1_000_000).cast("bigint")


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(instant), _epoch_ntz())


def from_utc_ntz(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a timestamp."""
    return timestamp_micros(interval_microseconds(timestamp_ntz - _epoch_ntz()))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def _epoch_ntz() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def _round_half_away_from_zero(value: Column) -> Column:
    # Round ties away from zero like round(), but avoid its per-row BigDecimal conversion.
    return when(
        F.abs(value - rint(value)) == 0.5, value + signum(value) * 0.5
    ).otherwise(rint(value))
