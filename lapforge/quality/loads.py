"""Load audits: completeness, type casting and reconciliation with the source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    nanvl,
    struct,
    when,
)

from lapforge.functions import parsing
from lapforge.functions.clock import (
    microseconds_to_seconds,
    utc_date,
    seconds_to_microseconds,
)
from lapforge.ingest.feed import get_keyed_race_laps, filter_race_laps
from lapforge.models.current import get_tracked_values_by_load
from lapforge.models.enriched import with_flags
from lapforge.models.marts import race_summary
from lapforge.models.staging import stage_laps, typed_value
from lapforge.operators.joins import matching, materialize_lookup
from lapforge.schemas import (
    LABELLED_ENTRY_KEY,
    LAP_KEY,
    LAP_COLUMNS,
    RACE_KEY,
    LapColumn,
)

_VALUE_CLASSES = ("null_rows", "missing_rows", "readable_rows", "unreadable_rows")
_DRIFT_MEASURES = ("total_laps", "pit_stop_count", "finish_position", "fastest_lap_sec")


def round_load_status(
    staged: DataFrame, calendar: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return each scheduled or staged round's status (loaded, pending, unavailable or unscheduled) and load delay."""
    load_stats = staged.groupBy(*RACE_KEY).agg(
        count("*").alias("row_count"),
        count_distinct("loaded_at").alias("loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    feed_rounds = (
        filter_race_laps(feed)
        .select(*RACE_KEY)
        .distinct()
        .withColumn("is_offered", lit(True))
    )
    status = (
        when(isnull("is_scheduled"), "unscheduled")
        .when(col("row_count") > 0, "loaded")
        .when(col("is_offered"), "pending")
        .otherwise("unavailable")
    )
    return (
        calendar.withColumn("is_scheduled", lit(True))
        .join(feed_rounds, list(RACE_KEY), "left")
        .join(load_stats, list(RACE_KEY), "full")
        .fillna(0, ["row_count", "loads"])
        .select(
            *RACE_KEY,
            "event_name",
            status.alias("status"),
            *load_stats.drop(*RACE_KEY).columns,
            datediff(utc_date(col("first_loaded_at")), "event_date").alias(
                "days_to_load"
            ),
        )
    )


def cast_profile(raw: DataFrame) -> DataFrame:
    """Count null, placeholder, parseable and unparseable values for each raw column cast to a non-string type."""
    typed_columns = [column for column in LAP_COLUMNS if column.type != "string"]
    # There are few distinct combinations of value classes, so aggregate before exploding to one row per column.
    pattern_counts = raw.groupBy(
        array(*map(_classify_value, typed_columns)).alias("classes")
    ).count()
    # A zero-count row keeps every column in the report when the table is empty.
    zero_count_row = raw.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(0), len(typed_columns)), lit(0)
    )
    class_by_column = map_from_arrays(
        lit([column.raw_name for column in typed_columns]), "classes"
    )
    class_counts = (
        F.sum(when(col("value_class") == class_index, col("count")).otherwise(0)).alias(
            name
        )
        for class_index, name in enumerate(_VALUE_CLASSES)
    )
    return (
        pattern_counts.union(zero_count_row)
        .select(explode(class_by_column).alias("column_name", "value_class"), "count")
        .groupBy("column_name")
        .agg(*class_counts)
    )


def load_effects(raw: DataFrame) -> DataFrame:
    """Count the new, corrected and unchanged laps and the duplicate rows in each load.

    Each lap is compared with its previously loaded version on the columns tracked by the revision history.
    """
    tracked = col("tracked")
    previous = col("previous")
    return (
        get_tracked_values_by_load(stage_laps(raw))
        .groupBy("loaded_at")
        .agg(
            count_distinct(*RACE_KEY).alias("races"),
            count_if(previous.isNull()).alias("new_laps"),
            count_if(tracked != previous).alias("corrected_laps"),
            count_if(tracked == previous).alias("unchanged_laps"),
            F.sum(col("copies") - 1).alias("surplus_rows"),
        )
    )


def feed_reconciliation(laps: DataFrame, feed: DataFrame) -> DataFrame:
    """For races in both the warehouse and the feed, find current laps that are missing from either or differ in time."""
    feed_laps = get_keyed_race_laps(feed).withColumn(
        "round_number", col("round_number").try_cast("int")
    )
    shared_races = materialize_lookup(
        matching(
            laps.select(*RACE_KEY).distinct(), feed_laps.select(*RACE_KEY).distinct()
        )
    ).rows
    stored_laps = matching(laps, shared_races).select(
        *LAP_KEY,
        col("lap_time_sec").alias("stored_lap_sec"),
        lit(True).alias("is_stored"),
    )
    feed_laps = (
        matching(feed_laps, shared_races)
        .groupBy(*LAP_KEY)
        .agg(
            microseconds_to_seconds(F.min("laptime")).alias("feed_lap_sec"),
            lit(True).alias("is_offered"),
        )
    )
    times_match = seconds_to_microseconds(col("stored_lap_sec")).eqNullSafe(
        seconds_to_microseconds(col("feed_lap_sec"))
    )
    finding = (
        when(isnull("is_stored"), "only_feed")
        .when(isnull("is_offered"), "only_stored")
        .when(~times_match, "time_differs")
    )
    return (
        stored_laps.join(feed_laps, list(LAP_KEY), "full")
        .select(*LAP_KEY, finding.alias("finding"), "stored_lap_sec", "feed_lap_sec")
        .where(isnotnull("finding"))
    )


def summary_drift(stored_summary: DataFrame, laps: DataFrame) -> DataFrame:
    """Find missing, extra and mismatched rows in an append-only race summary versus one recomputed from current laps."""
    # Wrapping the columns in structs makes the join and the comparison null-safe.
    entry_key = struct(*LABELLED_ENTRY_KEY).alias("entry")
    measures = struct(*_DRIFT_MEASURES)
    sides = {"stored": col("stored_side"), "true": col("true_side")}
    finding = (
        when(sides["stored"].isNull(), "missing")
        .when(sides["true"].isNull(), "extra")
        .otherwise("differs")
    )
    return (
        stored_summary.select(entry_key, measures.alias("stored_side"))
        .join(
            race_summary(with_flags(laps)).select(
                entry_key, measures.alias("true_side")
            ),
            "entry",
            "full",
        )
        .where(~sides["stored"].eqNullSafe(sides["true"]))
        .select(
            "entry.*",
            finding.alias("finding"),
            *(
                values[name].alias(f"{side}_{name}")
                for name in _DRIFT_MEASURES
                for side, values in sides.items()
            ),
        )
    )


def _classify_value(column: LapColumn) -> Column:
    """Return the value's index in ``_VALUE_CLASSES``. Most values parse and so skip the placeholder check."""
    raw_value = col(column.raw_name)
    parsed_value = typed_value(column)
    is_parseable = (
        nanvl(parsed_value, lit(None)) if column.type == "double" else parsed_value
    ).isNotNull()
    return (
        when(is_parseable, 2)
        .when(raw_value.isNull(), 0)
        .when(parsing.is_placeholder(raw_value), 1)
        .otherwise(3)
    )
