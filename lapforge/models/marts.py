"""The three marts over enriched laps. Null keys form groups, strings are compared exactly and duplicates are counted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    median,
    sort_array,
    stddev_samp,
    struct,
    try_subtract,
    when,
)

from lapforge.functions.columns import all_not_null, as_bigint
from lapforge.functions.laps import CLEAN_COLUMNS
from lapforge.models.enriched import with_flags, with_gap_to_fastest
from lapforge.models.tables import RACE_SUMMARY, SECTORS, SPEED_TRAPS, TYRE_STRATEGY
from lapforge.operators.joins import join_lookup
from lapforge.schemas import ENTRY_KEY, LABELLED_ENTRY_KEY, STINT_KEY

# Number of laps at each end of a stint that are compared to measure degradation.
STINT_END_LAPS = 3
# The staged columns required by the race summary.
SUMMARY_COLUMNS = (
    *LABELLED_ENTRY_KEY,
    "lap_number",
    "position",
    "stint",
    "tyre_compound",
    "loaded_at",
    *CLEAN_COLUMNS,
)


def compute_race_pace(enriched: DataFrame) -> DataFrame:
    """Compute pace, consistency, sector times and speeds per driver and race.

    Only clean laps are included: timed, accurate, under green flag and without a pit lane visit. The median
    stores one count per distinct lap time in each group, so duplicates don't increase its memory use.
    """
    return (
        enriched.where(_is_clean_lap())
        .groupBy(*LABELLED_ENTRY_KEY)
        .agg(
            count("lap_number").alias("total_green_flag_laps"),
            F.min("lap_time_sec").alias("fastest_lap_sec"),
            avg("lap_time_sec").alias("avg_lap_time_sec"),
            median("lap_time_sec").alias("median_lap_time_sec"),
            stddev_samp("lap_time_sec").alias("lap_time_stddev"),
            *(
                avg(f"sector_{n}_time_sec").alias(f"avg_sector_{n}_sec")
                for n in SECTORS
            ),
            *(
                F.min(f"sector_{n}_time_sec").alias(f"best_sector_{n}_sec")
                for n in SECTORS
            ),
            *(
                avg(f"speed_trap_{trap}").alias(f"avg_speed_trap_{trap}")
                for trap in SPEED_TRAPS
            ),
            avg("gap_to_fastest_lap_sec").alias("avg_gap_to_fastest_lap_sec"),
            F.max("loaded_at").alias("loaded_at"),
        )
    )


def compute_race_pace_from_staged(staged: DataFrame) -> DataFrame:
    """Run :func:`compute_race_pace` on complete races of staged laps, adding only the enrichment it needs."""
    return compute_race_pace(with_flags(with_gap_to_fastest(staged, among=staged)))


def tyre_strategy(enriched: DataFrame) -> DataFrame:
    """Compute length, pace and degradation per stint and compound, over timed laps outside the pit lane.

    ``stint_lap_number`` counts all laps of a stint but ``stint_lap_count`` only the filtered ones, so the
    "first three" and "last three" rarely contain exactly three laps. For a measure that does, see
    :func:`lapforge.analytics.tyres.stint_degradation_trend`.
    """
    flying_laps = enriched.where(_is_flying_lap() & all_not_null("tyre_compound"))
    stint_lengths = (
        flying_laps.where(all_not_null("driver", "stint"))
        .groupBy(*STINT_KEY)
        .agg(count("lap_number").alias("stint_lap_count"))
    )
    stint_lap_number = col("stint_lap_number")
    first_laps_avg = _mean_time_where(stint_lap_number <= STINT_END_LAPS)
    last_laps_avg = _mean_time_where(
        stint_lap_number > col("stint_lap_count") - STINT_END_LAPS
    )
    return (
        join_lookup(flying_laps, stint_lengths, STINT_KEY)
        .groupBy(*LABELLED_ENTRY_KEY, "stint", "tyre_compound", "stint_lap_count")
        .agg(
            F.min("lap_number").alias("stint_start_lap"),
            F.max("lap_number").alias("stint_end_lap"),
            F.max("tyre_life_laps").alias("max_tyre_age"),
            F.min("lap_time_sec").alias("fastest_lap_sec"),
            avg("lap_time_sec").alias("avg_lap_time_sec"),
            first_laps_avg.alias("avg_first_3_laps_sec"),
            last_laps_avg.alias("avg_last_3_laps_sec"),
            (last_laps_avg - first_laps_avg).alias("deg_first_to_last_sec"),
            _mean_time_where(col("is_green_flag_lap")).alias("avg_green_flag_lap_sec"),
            F.max("loaded_at").alias("loaded_at"),
        )
        .select(*TYRE_STRATEGY.layout)
    )


def race_summary(flagged: DataFrame) -> DataFrame:
    """Summarize start and finish position, laps, pit stops, pace and compounds per driver and race, over all laps."""
    return build_summary_from_totals(aggregate_entry_totals(flagged))


def aggregate_entry_totals(flagged: DataFrame) -> DataFrame:
    """Compute the race summary totals in a single aggregation, so that it also works on a streaming DataFrame."""
    return flagged.groupBy(*LABELLED_ENTRY_KEY).agg(
        _max_position_by(-as_bigint("lap_number")).alias("first_lap"),
        _max_position_by(as_bigint("lap_number")).alias("last_lap"),
        count("lap_number").alias("total_laps"),
        count_if("is_green_flag_lap").alias("green_flag_laps"),
        count_if("is_pit_lap").alias("pit_stop_count"),
        F.min(when(col("is_accurate"), col("lap_time_sec"))).alias("fastest_lap_sec"),
        _mean_time_where(_is_clean_lap()).alias("avg_green_flag_lap_sec"),
        F.max("stint").alias("total_stints"),
        sort_array(collect_set("tyre_compound")).alias("compounds_used"),
        F.max("loaded_at").alias("loaded_at"),
    )


def build_summary_from_totals(totals: DataFrame) -> DataFrame:
    """Build the race summary from the output of :func:`aggregate_entry_totals`.

    Start and finish positions are taken at the end of the driver's first and last recorded laps, even after
    a retirement. They are shared across all spellings of the team and event names.
    """

    def get_position(lap_column: str) -> Column:
        return when(
            all_not_null("driver"),
            F.max(lap_column).over(Window.partitionBy(*ENTRY_KEY))["position"],
        )

    return (
        totals.withColumns(
            {
                "start_position": get_position("first_lap"),
                "finish_position": get_position("last_lap"),
            }
        )
        .withColumn(
            "positions_gained", try_subtract("start_position", "finish_position")
        )
        .select(*RACE_SUMMARY.layout)
    )


def _is_flying_lap() -> Column:
    """Match timed laps outside the pit lane, using the stored flags to allow Parquet predicate pushdown."""
    return all_not_null("lap_time_sec") & ~col("is_pit_lap") & ~col("is_outlap")


def _is_clean_lap() -> Column:
    return _is_flying_lap() & col("is_green_flag_lap") & col("is_accurate")


def _mean_time_where(condition: Column) -> Column:
    return avg(when(condition, col("lap_time_sec")))


def _max_position_by(priority: Column) -> Column:
    """Return the maximum ``(priority, position)`` struct over laps with a non-null lap number."""
    return F.max(
        when(all_not_null("lap_number"), struct(priority.alias("priority"), "position"))
    )
