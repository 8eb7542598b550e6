"""Select timing feed laps that are missing from the raw table and format them as raw string rows."""

from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, count, lit, when

from lapforge.functions import formatting
from lapforge.functions.columns import all_of, all_not_null
from lapforge.functions.laps import RACE_SESSION
from lapforge.operators.joins import join_lookup, excluding, matching
from lapforge.schemas import FEED_LAPS, RACE_KEY, TIMING_COLUMNS

_FORMATTERS_BY_TYPE = {
    "bigint": formatting.seconds,
    "double": formatting.decimal,
    "timestamp": formatting.timestamp,
    "boolean": formatting.boolean,
    "string": formatting.text,
}


def current_load_timestamp() -> str:
    """Return the current UTC time in the raw table's format. Call once per load so task retries use the same value."""
    return datetime.now(UTC).isoformat(sep=" ", timespec="microseconds")


def get_loaded_rounds(raw_laps: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each loaded round whose year and round number are canonical integer strings."""
    typed_keys = {name: col(name).try_cast(FEED_LAPS[name]) for name in RACE_KEY}
    return (
        raw_laps.groupBy(*RACE_KEY)
        .agg(count("*").alias("row_count"))
        .where(
            all_of(
                typed_key.cast("string") == col(name)
                for name, typed_key in typed_keys.items()
            )
        )
        .withColumns(typed_keys)
    )


def filter_unloaded_rounds(rounds: DataFrame, raw_laps: DataFrame) -> DataFrame:
    """Return the rows of ``rounds`` whose year and round number are not in the raw table."""
    return excluding(rounds, get_loaded_rounds(raw_laps).select(*RACE_KEY))


def filter_race_laps(feed_laps: DataFrame) -> DataFrame:
    """Keep only race laps, excluding practice, qualifying and sprint sessions."""
    return feed_laps.where(col("session_type") == RACE_SESSION)


def get_available_rounds(feed_laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the scheduled rounds that have race laps in the feed, with their ``event_name``."""
    return matching(
        calendar.select(*RACE_KEY, "event_name"),
        filter_race_laps(feed_laps).select(*RACE_KEY).distinct(),
    )


def get_race_laps_for_rounds(feed_laps: DataFrame, rounds: DataFrame) -> DataFrame:
    """Return the feed's race laps for the given rounds, joined with each round's ``event_name``."""
    return join_lookup(
        filter_race_laps(feed_laps),
        rounds.select(*RACE_KEY, "event_name"),
        RACE_KEY,
        "inner",
    )


def get_keyed_race_laps(feed_laps: DataFrame) -> DataFrame:
    """Add ``lap_number``, cast as in staging, and return the race laps with a non-null driver and lap number."""
    race_laps = filter_race_laps(feed_laps).withColumn(
        "lap_number", col("lapnumber").try_cast("int")
    )
    return race_laps.where(all_not_null("driver", "lap_number"))


def to_raw_rows(laps: DataFrame, loaded_at: str) -> DataFrame:
    """Convert feed laps with an ``event_name`` to the all-string raw schema, replacing nulls with placeholders."""
    return laps.select(
        *map(_format_column, TIMING_COLUMNS), *build_metadata_columns(loaded_at)
    )


def exports_to_raw_rows(laps: DataFrame, loaded_at: str) -> DataFrame:
    """Like :func:`to_raw_rows`, but write "nan", not "None", for string and boolean columns ``absent`` from the file."""
    overrides = {
        name: when(array_contains("absent", name), formatting.MISSING_NUMBER)
        .otherwise(_format_column(name))
        .alias(name)
        for name in TIMING_COLUMNS
        if FEED_LAPS[name] in ("string", "boolean")
    }
    return laps.select(
        *(overrides.get(name, _format_column(name)) for name in TIMING_COLUMNS),
        *build_metadata_columns(loaded_at)
    )


def build_metadata_columns(loaded_at: str) -> list[Column]:
    """Build the raw table's metadata columns, which identify each row's race and load."""
    return [
        *(col(name).cast("string") for name in RACE_KEY),
        formatting.text(col("event_name")).alias("event_name"),
        lit(RACE_SESSION).alias("session_type"),
        lit(loaded_at).alias("loaded_at"),
    ]


@cache
def _format_column(name: str) -> Column:
    return _FORMATTERS_BY_TYPE[FEED_LAPS[name]](col(name)).alias(name)
