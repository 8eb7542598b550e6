"""Staging: parse all-string raw rows into typed laps."""

import uuid
from collections.abc import Callable, Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    isnull,
    lit,
    raise_error,
    when,
)

from lapforge.functions import parsing
from lapforge.functions.columns import all_not_null, without_codegen
from lapforge.operators.joins import excluding, matching
from lapforge.schemas import LAP_COLUMNS, STAGED_LAPS, LapColumn

# Rows without a valid race key and load time can't be used downstream.
REQUIRED_COLUMNS = ("year", "round_number", "loaded_at")

_PARSERS_BY_TYPE = {
    "double": parsing.decimal,
    "int": parsing.truncated_decimal,
    "boolean": parsing.boolean,
    "timestamp": parsing.timestamp,
    "string": lambda text: text,
}

_PARSERS_BY_COLUMN = {
    "session_time_sec": parsing.decimal_or_nan,
    "tyre_compound": lambda text: parsing.nullify_placeholders(text, "nan", "None"),
    "deleted_reason": lambda text: parsing.nullify_placeholders(text, "nan", ""),
    "year": parsing.integer,
    "round_number": parsing.integer,
}

# Every job that parses more than about ten columns reads one of these, and none filters on them.
_WIDE_PROJECTION_MARKERS = ("session_time_sec", "sector_1_time_sec")


@cache
def typed_value(column: LapColumn) -> Column:
    """Return the expression that parses a raw column into its staged column."""
    parser = _PARSERS_BY_COLUMN.get(column.name, _PARSERS_BY_TYPE[column.type])
    text = col(column.raw_name)
    return parser(
        without_codegen(text) if column.name in _WIDE_PROJECTION_MARKERS else text
    ).alias(column.name)


def parse_laps(
    raw: DataFrame, column_names: Collection[str] = tuple(STAGED_LAPS)
) -> DataFrame:
    """Parse the given staged columns from every raw row. Malformed values become null."""
    return raw.select(
        *(typed_value(column) for column in LAP_COLUMNS if column.name in column_names)
    )


def has_required_values() -> Column:
    """Return whether a parsed row has a non-null race key and load time."""
    return all_not_null(*REQUIRED_COLUMNS)


def stage_laps(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse raw rows into typed laps, keeping duplicates and dropping the rows in :func:`get_quarantined_rows`.

    Other malformed values become null. With ``strict``, a malformed number or load time fails the job.
    """
    if not strict:
        return _observe_quarantined_count(parse_laps(raw)).where(has_required_values())
    parsed = _observe_quarantined_count(
        raw.select(
            *map(typed_value, LAP_COLUMNS), _first_parse_error().alias("complaint")
        )
    )
    # Validate in a filter rather than with failing casts, so that columns pruned downstream are still checked.
    valid_or_raise = when(isnull("complaint"), True).otherwise(
        raise_error(col("complaint"))
    )
    return parsed.where(valid_or_raise).drop("complaint")


def filter_raw_by_keys(raw: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the raw rows that match one of the staged ``keys``, parsing only the key columns."""
    return _filter_by_typed_key(matching, raw, keys)


def without_raw_rows_of(raw: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the raw rows that match none of the staged ``keys``, the complement of :func:`filter_raw_by_keys`."""
    return _filter_by_typed_key(excluding, raw, keys)


def get_quarantined_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows rejected by staging, with the names of the required columns that failed to parse."""
    required_columns = (
        column for column in LAP_COLUMNS if column.name in REQUIRED_COLUMNS
    )
    invalid_columns = concat_ws(
        ",",
        *(
            when(typed_value(column).isNull(), column.raw_name)
            for column in required_columns
        ),
    )
    return raw.withColumn("unreadable_columns", invalid_columns).where(
        col("unreadable_columns") != ""
    )


def _filter_by_typed_key(
    join_fn: Callable[[DataFrame, DataFrame], DataFrame],
    raw: DataFrame,
    keys: DataFrame,
) -> DataFrame:
    key_columns = keys.columns
    typed_key = {
        f"typed_{column.name}": typed_value(column)
        for column in LAP_COLUMNS
        if column.name in key_columns
    }
    return join_fn(
        raw.withColumns(typed_key),
        keys.toDF(*(f"typed_{name}" for name in key_columns)),
    ).drop(*typed_key)


def _observe_quarantined_count(parsed: DataFrame) -> DataFrame:
    """Report the quarantined row count to listeners and streaming progress. This also blocks predicate pushdown.

    A filter pushed below the parsing projection still couldn't reach the scan. It would parse its columns a
    second time, and each of them would double the constraints that the optimizer has to process.
    """
    return parsed.observe(
        f"staging_{uuid.uuid4().hex}",
        count_if(~has_required_values()).alias("unplaceable_rows"),
    )


def _first_parse_error() -> Column:
    """Return an error message for the first numeric or required column that fails to parse, or null if none does."""
    errors = []
    for column in LAP_COLUMNS:
        text = col(column.raw_name)
        parsed_is_null = typed_value(column).isNull()
        error_message = concat_ws(" ", lit(f"Unreadable {column.raw_name}:"), text)
        if column.name in REQUIRED_COLUMNS:
            errors.append(when(parsed_is_null, error_message))
        elif column.type in ("double", "int"):
            errors.append(
                when(parsed_is_null & ~parsing.is_placeholder(text), error_message)
            )
    return coalesce(*errors)
