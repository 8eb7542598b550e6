"""Running order analytics: starting grid, lap chart, final classification and position battles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    try_add,
    try_subtract,
    when,
)

from lapforge.functions.clock import (
    microseconds_to_seconds,
    rounded_milliseconds,
    bigint_difference,
)
from lapforge.functions.columns import null_as_false, all_not_null, as_bigint
from lapforge.functions.laps import (
    CLOSE_INTERVAL_MS,
    QUALIFYING_SESSION,
    has_clock,
    is_clean,
    is_green,
    previous_lap_value,
    visits_pit_lane,
)
from lapforge.operators.joins import join_lookup
from lapforge.operators.lineage import materialize
from lapforge.operators.ordered import (
    max_aggregate,
    min_aggregate,
    sum_aggregate,
    with_preceding_aggregates,
    with_rank,
)
from lapforge.schemas import ENTRY_KEY, LAP_KEY, RACE_KEY, RACE_LAP_KEY


def qualifying_results(feed: DataFrame) -> DataFrame:
    """Return each driver's best non-deleted qualifying lap with its rank and gap to pole. Ties share a rank.

    This is the actual starting grid; the race summary's start position is taken at the end of the first lap.
    """
    is_valid_attempt = (
        (col("session_type") == QUALIFYING_SESSION)
        & all_not_null("driver", "laptime")
        & ~null_as_false(col("deleted"))
    )
    best_laps = materialize(
        feed.where(is_valid_attempt)
        .groupBy(*ENTRY_KEY)
        .agg(F.min(struct("laptime", "team", "compound")).alias("best"))
    ).select(*ENTRY_KEY, "best.*")
    pole_times = best_laps.groupBy(*RACE_KEY).agg(F.min("laptime").alias("pole_time"))
    return join_lookup(
        with_rank(best_laps, RACE_KEY, "laptime", "grid_place"), pole_times, RACE_KEY
    ).select(
        *ENTRY_KEY,
        "team",
        "grid_place",
        "compound",
        microseconds_to_seconds(col("laptime")).alias("best_lap_sec"),
        microseconds_to_seconds(try_subtract("laptime", "pole_time")).alias(
            "gap_to_pole_sec"
        ),
    )


def lap_intervals(laps: DataFrame) -> DataFrame:
    """Compute the running order, car ahead, interval and gap to the leader at the end of every lap.

    The order is derived from the session times of all cars in the race, not from the position column.
    """
    session_time = col("clock_ms")
    lap_chart = with_preceding_aggregates(
        laps.where(has_clock()).select(*LAP_KEY, _session_time_ms()),
        RACE_LAP_KEY,
        [session_time, "driver"],
        cars_ahead=sum_aggregate(lit(1)),
        ahead=max_aggregate(struct(session_time, "driver")),
        leader_ms=min_aggregate(session_time),
    )
    return lap_chart.select(
        *LAP_KEY,
        (col("cars_ahead") + 1).cast("int").alias("running_order"),
        col("ahead.driver").alias("driver_ahead"),
        bigint_difference(session_time, col("ahead.clock_ms")).alias("interval_ms"),
        bigint_difference(session_time, coalesce("leader_ms", session_time)).alias(
            "gap_to_leader_ms"
        ),
    )


def get_final_laps(laps: DataFrame) -> DataFrame:
    """Materialize each driver's last lap per race. ``result`` is a sort key: most laps, then earliest finish."""
    last_lap = F.max(
        struct("lap_number", "team", "position", _session_time_ms())
    ).alias("last_lap")
    sort_key = struct(
        (-as_bigint("lap_number")).alias("shortfall"),
        isnull("clock_ms").alias("untimed"),
        "clock_ms",
    )
    return materialize(
        laps.groupBy(*ENTRY_KEY).agg(last_lap).select(*ENTRY_KEY, "last_lap.*")
    ).withColumn("result", sort_key)


def race_classification(laps: DataFrame) -> DataFrame:
    """Rank each race's drivers by most laps, then earliest finish, so retired cars rank below finishers."""
    result = col("result")
    ranked = with_preceding_aggregates(
        get_final_laps(laps),
        RACE_KEY,
        [result, "driver"],
        cars_ahead=sum_aggregate(lit(1)),
        best_ahead=min_aggregate(result),
    )
    winner_result = coalesce("best_ahead", result)
    laps_behind = result["shortfall"] - winner_result["shortfall"]
    return ranked.select(
        *ENTRY_KEY,
        "team",
        (col("cars_ahead") + 1).cast("int").alias("place"),
        col("lap_number").alias("laps_completed"),
        laps_behind.try_cast("int").alias("laps_behind"),
        when(
            laps_behind == 0,
            bigint_difference(col("clock_ms"), winner_result["clock_ms"]),
        ).alias("gap_to_winner_ms"),
        col("position").alias("last_position"),
    )


def position_changes(laps: DataFrame) -> DataFrame:
    """Count laps led and positions gained and lost per driver and race, separating on-track and pit lap changes."""
    gain, in_pits = col("gain"), visits_pit_lane()

    def sum_gains_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, gain)), lit(0))

    return (
        laps.withColumn(
            "gain", previous_lap_value(col("position")) - as_bigint("position")
        )
        .groupBy(*ENTRY_KEY)
        .agg(
            count_if(col("position") == 1).alias("laps_led"),
            F.min("position").alias("best_position"),
            F.max("position").alias("worst_position"),
            sum_gains_if(~in_pits & (gain > 0)).alias("gained_on_track"),
            (-sum_gains_if(~in_pits & (gain < 0))).alias("lost_on_track"),
            sum_gains_if(in_pits).alias("net_in_pits"),
        )
    )


def close_battles(laps: DataFrame, min_laps: int = 3) -> DataFrame:
    """Find consecutive laps within a second of the same car, and flag whether the driver was ahead one lap later."""
    intervals = materialize(lap_intervals(laps).drop("gap_to_leader_ms"))
    row_number = F.row_number().over(
        Window.partitionBy(*ENTRY_KEY, "rival").orderBy("lap_number")
    )
    battles = (
        intervals.where(col("interval_ms") <= CLOSE_INTERVAL_MS)
        .withColumnRenamed("driver_ahead", "rival")
        .withColumn("run", as_bigint("lap_number") - row_number)
        .groupBy(*ENTRY_KEY, "rival", "run")
        .agg(
            count("*").alias("laps"),
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            F.min("interval_ms").alias("closest_ms"),
            avg("interval_ms").alias("mean_interval_ms"),
        )
        .where(col("laps") >= min_laps)
    )
    passed = (col("of_driver") < col("of_rival")).alias("passed")
    outcomes = with_next_lap_standings(
        battles, intervals, "last_lap", "running_order", "left"
    )
    return outcomes.select(
        *ENTRY_KEY,
        "first_lap",
        "last_lap",
        "rival",
        "closest_ms",
        "mean_interval_ms",
        passed,
    )


def on_track_passes(laps: DataFrame) -> DataFrame:
    """Return laps where a driver started directly behind a rival and finished ahead, with tyre data for both.

    Both cars must have run the lap under green flag and stayed out of the pit lane.
    """
    racing_laps = laps.where(has_clock() & is_green() & ~visits_pit_lane())
    racing_laps = racing_laps.select(
        *LAP_KEY, _session_time_ms(), "tyre_compound", "tyre_life_laps"
    )
    rival_laps = racing_laps.toDF(
        *RACE_KEY,
        "rival",
        "lap_number",
        "rival_clock_ms",
        "rival_compound",
        "rival_tyre_life_laps",
    )
    return (
        racing_laps.join(get_gaps_at_lap_start(lap_intervals(laps)), list(LAP_KEY))
        .join(rival_laps, [*RACE_LAP_KEY, "rival"])
        .withColumn(
            "lead_after_ms", bigint_difference(col("rival_clock_ms"), col("clock_ms"))
        )
        .where(col("rival_clock_ms") > col("clock_ms"))
        .select(
            *LAP_KEY,
            "rival",
            "gap_before_ms",
            "lead_after_ms",
            "tyre_compound",
            "rival_compound",
            (as_bigint("rival_tyre_life_laps") - col("tyre_life_laps")).alias(
                "fresher_by_laps"
            ),
        )
    )


def with_next_lap_standings(
    battles: DataFrame, intervals: DataFrame, lap_col: str, metric_col: str, how: str
) -> DataFrame:
    """Join ``metric_col`` from ``intervals`` for the lap after ``lap_col``, as ``of_driver`` and ``of_rival``."""
    battles = battles.withColumn("deciding_lap", try_add(lap_col, lit(1)))
    for role in ("driver", "rival"):
        standings = intervals.select(*LAP_KEY, metric_col).toDF(
            *RACE_KEY, role, "deciding_lap", f"of_{role}"
        )
        battles = battles.join(standings, [*RACE_KEY, role, "deciding_lap"], how)
    return battles.drop("deciding_lap")


def get_gaps_at_lap_start(intervals: DataFrame) -> DataFrame:
    """Shift intervals forward one lap to get the car ahead (``rival``, if any) and ``gap_before_ms`` at lap start."""
    return intervals.select(
        *ENTRY_KEY,
        try_add("lap_number", lit(1)).alias("lap_number"),
        col("driver_ahead").alias("rival"),
        col("interval_ms").alias("gap_before_ms"),
    )


def traffic_pace_cost(laps: DataFrame) -> DataFrame:
    """Compare the mean time of clean laps started close behind another car and in free air, per driver and race."""
    in_traffic = null_as_false(col("gap_before_ms") <= CLOSE_INTERVAL_MS)
    lap_time = col("lap_time_sec")
    return (
        laps.where(is_clean())
        .select(*LAP_KEY, lap_time)
        .join(get_gaps_at_lap_start(lap_intervals(laps)), list(LAP_KEY))
        .groupBy(*ENTRY_KEY)
        .agg(
            count_if(in_traffic).alias("traffic_laps"),
            count_if(~in_traffic).alias("free_laps"),
            avg(when(in_traffic, lap_time)).alias("traffic_lap_sec"),
            avg(when(~in_traffic, lap_time)).alias("free_lap_sec"),
        )
        .withColumn("traffic_cost_sec", col("traffic_lap_sec") - col("free_lap_sec"))
    )


def _session_time_ms() -> Column:
    return rounded_milliseconds(col("session_time_sec")).alias("clock_ms")
