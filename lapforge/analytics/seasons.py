"""Season analytics: standings, driver summaries, team totals and teammate comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    flatten,
    floor,
    get,
    grouping,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    max_by,
    shiftright,
    size,
    sort_array,
    struct,
    try_divide,
    try_subtract,
    when,
)

from lapforge.functions.clock import whole_milliseconds
from lapforge.functions.columns import all_not_null
from lapforge.functions.laps import has_team, is_clean, is_green, is_pit_lap
from lapforge.operators.joins import join_lookup
from lapforge.operators.lineage import materialize
from lapforge.operators.ordered import (
    sum_aggregate,
    with_preceding_aggregates,
    with_rank,
)
from lapforge.operators.pairs import generate_pairs_within_groups
from lapforge.quality.laps import team_spellings
from lapforge.schemas import ENTRY_KEY, RACE_KEY

# Points for the finishing positions from first to tenth.
POINTS_SCALE = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)
# Lap bucket size. Exceeds a typical race length and caps the number of lap times collected into one row.
LAPS_PER_SPAN = 100

_DRIVER_SEASON = ["year", "driver"]


def driver_season_summary(
    summary: DataFrame, pace: DataFrame, stints: DataFrame
) -> DataFrame:
    """Aggregate the race summary, race pace and tyre strategy marts into one row per driver and season."""
    finish_position = col("finish_position")
    season_stats = (
        summary.where(all_not_null("driver"))
        .groupBy(*ENTRY_KEY)
        .agg(
            F.min(finish_position).alias("finish_position"),
            F.sum("total_laps").alias("laps"),
            F.sum("pit_stop_count").alias("stops"),
        )
        .groupBy(*_DRIVER_SEASON)
        .agg(
            count("*").alias("races"),
            count_if(finish_position == 1).alias("wins"),
            count_if(finish_position.between(1, 3)).alias("podiums"),
            F.min(finish_position).alias("best_finish"),
            F.sum("laps").alias("total_laps"),
            F.sum("stops").alias("pit_stops"),
        )
    )
    weight = col("total_green_flag_laps")
    pace_stats = pace.groupBy(*_DRIVER_SEASON).agg(
        try_divide(
            F.sum(col("avg_gap_to_fastest_lap_sec") * weight), F.sum(weight)
        ).alias("mean_gap_sec"),
        avg("lap_time_stddev").alias("mean_stddev_sec"),
    )
    degradation = stints.groupBy(*_DRIVER_SEASON).agg(
        avg("deg_first_to_last_sec").alias("mean_degradation_sec")
    )
    return season_stats.join(pace_stats, _DRIVER_SEASON, "left").join(
        degradation, _DRIVER_SEASON, "left"
    )


def season_standings(
    laps: DataFrame, calendar: DataFrame, points_scale: Sequence[int] = POINTS_SCALE
) -> DataFrame:
    """Compute each driver's points per race, running total in date order and final season rank."""
    points = _points_for_position(col("finish_position"), points_scale).alias("points")
    finishes = laps.groupBy(*ENTRY_KEY).agg(
        max_by("position", "lap_number").alias("finish_position")
    )
    dated_finishes = join_lookup(
        finishes, calendar.select(*RACE_KEY, "event_date"), RACE_KEY
    )
    results = materialize(
        dated_finishes.select(*ENTRY_KEY, "event_date", "finish_position", points)
    )

    order_by = [asc_nulls_last("event_date"), "round_number"]
    running_totals = with_preceding_aggregates(
        results, _DRIVER_SEASON, order_by, points_before=sum_aggregate(col("points"))
    )
    season_totals = results.groupBy(*_DRIVER_SEASON).agg(
        F.sum("points").alias("season_points")
    )
    ranks = with_rank(
        season_totals, ["year"], "season_points", "season_rank", descending=True
    )
    cumulative_points = (col("points_before") + col("points")).alias("points_so_far")
    return join_lookup(running_totals, ranks, _DRIVER_SEASON).select(
        *results.columns, cumulative_points, "season_points", "season_rank"
    )


def team_standings(
    laps: DataFrame, points_scale: Sequence[int] = POINTS_SCALE
) -> DataFrame:
    """Compute each season's team standings, normalizing team names to their most frequent spelling.

    Each result is attributed to the last team recorded for the driver in that race.
    """
    finish_position = col("finish_position")
    results = laps.groupBy(*ENTRY_KEY).agg(
        max_by("position", "lap_number").alias("finish_position"),
        max_by("team", when(has_team(), col("lap_number"))).alias("team"),
    )
    team_totals = (
        join_lookup(results, team_spellings(laps), ["team"], "inner")
        .groupBy("year", col("canonical_team").alias("team"))
        .agg(
            count("*").alias("entries"),
            count_if(finish_position == 1).alias("wins"),
            F.sum(_points_for_position(finish_position, points_scale)).alias("points"),
        )
    )
    return with_rank(
        materialize(team_totals), ["year"], "points", "team_rank", descending=True
    )


def team_season_rollup(laps: DataFrame) -> DataFrame:
    """Compute counts per driver with team and season subtotals and a grand total; ``level`` identifies the grain."""
    count_conditions = {
        "green_laps": is_green(),
        "pit_entries": is_pit_lap(),
        "deleted_laps": col("is_deleted"),
        "laps_led": col("position") == 1,
    }
    level = (
        when(grouping("year") == 1, "all")
        .when(grouping("team") == 1, "year")
        .when(grouping("driver") == 1, "team")
        .otherwise("driver")
    )
    # Pre-aggregate laps to race entries, because the rollup with distinct counts expands each row 12x.
    entries = laps.groupBy(*ENTRY_KEY, "team").agg(
        count("*").alias("laps"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    totals = entries.rollup("year", "team", "driver").agg(
        level.alias("level"),
        F.sum("laps").alias("laps"),
        count_distinct(*RACE_KEY).alias("races"),
        count_distinct("driver").alias("drivers"),
        *(F.sum(name).alias(name) for name in count_conditions),
    )
    return totals.select("level", *totals.drop("level").columns)


def teammate_pace_gaps(laps: DataFrame) -> DataFrame:
    """Summarize lap time gaps per season, team and driver pair, over race laps that were clean for both drivers.

    Drivers are paired once per bucket of laps rather than once per lap. Gaps are kept in one array per pair,
    bounded by a driver's lap count for the season, and are never materialized.
    """
    lap_time_entry = struct("lap_number", whole_milliseconds(col("lap_time_sec")))
    lap_buckets = (
        laps.where(is_clean() & has_team())
        .groupBy(
            *ENTRY_KEY, "team", floor(col("lap_number") / LAPS_PER_SPAN).alias("span")
        )
        .agg(map_from_entries(collect_list(lap_time_entry)).alias("times"))
    )
    gap_by_lap = map_zip_with(
        "a.times", "b.times", lambda lap, time_a, time_b: try_subtract(time_a, time_b)
    )
    gaps, gap_count = col("gaps"), size("gaps")
    middle_values = (
        get(gaps, shiftright(gap_count - offset, 1)).cast("double") for offset in (0, 1)
    )
    return (
        generate_pairs_within_groups(
            materialize(lap_buckets), [*RACE_KEY, "team", "span"], "driver"
        )
        .withColumn("gaps", explode(array(array_compact(map_values(gap_by_lap)))))
        .where(gap_count > 0)
        .groupBy(
            "year",
            "team",
            col("a.driver").alias("driver_a"),
            col("b.driver").alias("driver_b"),
        )
        .agg(
            size(collect_set("round_number")).cast("bigint").alias("races"),
            sort_array(flatten(collect_list(gaps))).alias("gaps"),
        )
        .withColumns(
            {
                "laps_compared": gap_count.cast("bigint"),
                "laps_a_faster": size(F.filter(gaps, lambda gap: gap < 0)).cast(
                    "bigint"
                ),
                "laps_b_faster": size(F.filter(gaps, lambda gap: gap > 0)).cast(
                    "bigint"
                ),
                "median_gap_ms": sum(middle_values) / 2,
            }
        )
        .drop("gaps")
    )


def _points_for_position(position: Column, scale: Sequence[int]) -> Column:
    return when(
        position.between(1, len(scale)), get(lit(list(scale)), position - 1)
    ).otherwise(0)
