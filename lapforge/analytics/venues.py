"""Venue analytics: fastest laps, deleted lap reasons and year-over-year pace."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    nullif,
    regexp_extract,
    row_number,
    split,
    substring_index,
    trim,
    upper,
)

from lapforge.functions.columns import all_not_null, as_bigint
from lapforge.functions.laps import is_clean, is_valid, on_dry_tyres
from lapforge.operators.joins import join_lookup
from lapforge.operators.medians import aggregate_with_medians
from lapforge.schemas import RACE_KEY

# Match the end of the offence text and the corner number in a ruling such as "OFF TRACK AT CORNER 4 LAP 12".
_END_OF_OFFENCE = " AT CORNER | LAP "
_CORNER = " AT CORNER ([0-9]{1,3})(?![0-9])"


def with_venue(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join ``venue`` from the calendar, dropping rows whose race has no venue."""
    return join_lookup(
        df,
        calendar.where(all_not_null("venue")).select(*RACE_KEY, "venue"),
        RACE_KEY,
        "inner",
    )


def fastest_laps(laps: DataFrame, calendar: DataFrame, places: int = 10) -> DataFrame:
    """Return the fastest valid laps per venue and season. A driver may appear more than once."""
    # Spark applies the per-group limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("venue", "year").orderBy(
        "lap_time_sec", "round_number", "driver", "lap_number"
    )
    detail_columns = (
        "round_number",
        "driver",
        "team",
        "lap_number",
        "lap_time_sec",
        "tyre_compound",
        "tyre_life_laps",
    )
    return (
        with_venue(laps.where(all_not_null("lap_time_sec") & is_valid()), calendar)
        .select(
            "venue",
            "year",
            row_number().over(rank_window).alias("place"),
            *detail_columns
        )
        .where(col("place") <= places)
    )


def deleted_lap_reasons(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count deleted laps per venue, offence and corner, parsing the ruling and ignoring any trailing note."""
    offence = nullif(trim(split("ruling", _END_OF_OFFENCE, 2)[0]), lit(""))
    corner = nullif(regexp_extract("ruling", _CORNER, 1), lit("")).cast("int")
    return (
        with_venue(laps.where("is_deleted"), calendar)
        .withColumn("ruling", upper(substring_index("deleted_reason", ";", 1)))
        .withColumns({"offence": coalesce(offence, lit("UNKNOWN")), "corner": corner})
        .groupBy("venue", "offence", "corner")
        .agg(
            count("*").alias("deleted_laps"),
            count_distinct("driver").alias("drivers"),
            count_distinct(*RACE_KEY).alias("races"),
        )
    )


def year_over_year(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare clean-lap pace on dry tyres per venue and season with the previous season."""
    season_stats = aggregate_with_medians(
        with_venue(laps.where(is_clean() & on_dry_tyres()), calendar),
        ["venue", "year"],
        count_distinct("round_number").alias("races"),
        count("*").alias("clean_laps"),
        F.min("lap_time_sec").alias("fastest_lap_sec"),
        median_lap_sec="lap_time_sec",
    )
    previous_year_window = (
        Window.partitionBy("venue").orderBy(as_bigint("year")).rangeBetween(-1, -1)
    )
    comparison = season_stats.withColumn(
        "previous_median_sec", F.max("median_lap_sec").over(previous_year_window)
    )
    return comparison.withColumn(
        "change_sec", col("median_lap_sec") - col("previous_median_sec")
    )
