"""Racing domain predicates and aggregates over staged lap columns.

Building a Column requires an active Spark session, so the fixed predicates are cached functions, not constants.
"""

from functools import cache

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, isnan, lead, min_by, when

from lapforge.functions.columns import null_as_false, all_not_null, as_bigint
from lapforge.schemas import ENTRY_KEY

# Tyre compounds defined by the regulations.
DRY_COMPOUNDS = ("SOFT", "MEDIUM", "HARD")
WET_COMPOUNDS = ("INTERMEDIATE", "WET")
COMPOUNDS = (*DRY_COMPOUNDS, *WET_COMPOUNDS)

# Session types in the timing feed. Only races are loaded into the warehouse.
RACE_SESSION = "R"
QUALIFYING_SESSION = "Q"
# A car within this interval of the car ahead is running in dirty air.
CLOSE_INTERVAL_MS = 1000

# Columns required by visits_pit_lane, is_clean and is_valid, respectively.
PIT_COLUMNS = ("pit_in_time_sec", "pit_out_time_sec")
CLEAN_COLUMNS = ("lap_time_sec", *PIT_COLUMNS, "track_status", "is_accurate")
VALID_COLUMNS = ("is_accurate", "is_deleted")
# Columns describing a lap's tyre set.
TYRE_COLUMNS = ("stint", "tyre_compound", "tyre_life_laps")


@cache
def under_caution(track_status: str = "track_status") -> Column:
    """Return whether the status includes yellow (2), safety car (3, 4), red (5) or virtual safety car (6, 7)."""
    return col(track_status).rlike("[2-7]")


@cache
def is_green() -> Column:
    """Return whether the lap had no caution; null if its track status is unknown."""
    return ~under_caution()


@cache
def is_pit_lap() -> Column:
    """Return whether the lap ended in the pit lane."""
    return all_not_null("pit_in_time_sec")


@cache
def is_outlap() -> Column:
    """Return whether the lap began in the pit lane."""
    return all_not_null("pit_out_time_sec")


@cache
def visits_pit_lane() -> Column:
    """Return whether the lap began or ended in the pit lane."""
    return is_pit_lap() | is_outlap()


@cache
def is_flying() -> Column:
    """Return whether the lap is timed and neither began nor ended in the pit lane."""
    return all_not_null("lap_time_sec") & ~visits_pit_lane()


@cache
def is_clean() -> Column:
    """Return whether the lap has representative pace: flying, accurately timed and under green flag."""
    return is_flying() & col("is_accurate") & is_green()


@cache
def is_valid() -> Column:
    """Return whether the lap is eligible for lap records: accurately timed and not deleted."""
    return col("is_accurate") & ~null_as_false(col("is_deleted"))


@cache
def has_clock() -> Column:
    """Return whether the session time at the end of the lap is neither null nor NaN."""
    return all_not_null("session_time_sec") & ~isnan("session_time_sec")


@cache
def has_team() -> Column:
    """Return whether the team is a real name rather than a placeholder."""
    return ~col("team").isin("", "nan", "None")


@cache
def on_dry_tyres() -> Column:
    """Return whether the lap was driven on a dry compound."""
    return col("tyre_compound").isin(*DRY_COMPOUNDS)


@cache
def by_lap() -> WindowSpec:
    """Return a window per race and driver, ordered by lap. On current laps, race length bounds the partition size."""
    return Window.partitionBy(*ENTRY_KEY).orderBy("lap_number")


def previous_lap_value(value: Column) -> Column:
    """Return the driver's value at ``lap_number - 1``; null if that lap is missing."""
    return _adjacent_lap_value(value, -1)


def next_lap_value(value: Column) -> Column:
    """Return the driver's value at ``lap_number + 1``; null if that lap is missing."""
    return _adjacent_lap_value(value, 1)


def first_non_null(value: Column) -> Column:
    """Aggregate to the first non-null value in lap order."""
    return min_by(value, when(value.isNotNull(), col("lap_number")))


def _adjacent_lap_value(value: Column, offset: int) -> Column:
    window = by_lap()
    is_adjacent = (
        lead("lap_number", offset).over(window) == as_bigint("lap_number") + offset
    )
    return when(is_adjacent, lead(value, offset).over(window))
