"""Pit stop analytics: time loss, team rankings and undercut attempts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    row_number,
    sequence,
    struct,
    try_subtract,
)

from lapforge.analytics.order import (
    get_gaps_at_lap_start,
    lap_intervals,
    with_next_lap_standings,
)
from lapforge.functions.clock import rounded_milliseconds, bigint_difference
from lapforge.functions.columns import null_as_false, all_not_null, as_bigint
from lapforge.functions.laps import (
    by_lap,
    has_team,
    is_flying,
    next_lap_value,
    under_caution,
    visits_pit_lane,
)
from lapforge.operators.joins import join_lookup
from lapforge.operators.lineage import materialize
from lapforge.operators.medians import aggregate_with_medians
from lapforge.operators.ordered import with_rank
from lapforge.schemas import LAP_KEY, RACE_KEY, RACE_LAP_KEY

# A rival's stop within this many laps counts as a response to the earlier stop.
RESPONSE_LAPS = 5


def pit_stops(laps: DataFrame) -> DataFrame:
    """Return each pit entry followed by an exit on the next lap, with pit lane time, compounds and places lost."""
    return _get_completed_stops(
        laps, "tyre_compound", "position", "track_status"
    ).select(
        *LAP_KEY,
        "team",
        row_number().over(by_lap()).alias("stop_number"),
        "pit_lane_ms",
        col("tyre_compound").alias("compound_before"),
        col("outlap.tyre_compound").alias("compound_after"),
        try_subtract("outlap.position", "position").alias("places_lost"),
        _is_green_flag_stop().alias("under_green"),
    )


def pit_loss_by_race(laps: DataFrame) -> DataFrame:
    """Compute in-lap plus out-lap time loss against the median of cars that stayed out, by race and flag status."""
    field_medians = aggregate_with_medians(
        laps.where(is_flying()), RACE_LAP_KEY, field_sec="lap_time_sec"
    )
    pit_lane_laps = join_lookup(
        laps.where(visits_pit_lane()), field_medians, RACE_LAP_KEY
    )
    pit_lane_laps = pit_lane_laps.withColumn(
        "lost_sec", col("lap_time_sec") - col("field_sec")
    )
    losses = (
        _get_completed_stops(pit_lane_laps, "lost_sec", "track_status")
        .withColumns(
            {
                "under_green": _is_green_flag_stop(),
                "loss_sec": col("lost_sec") + col("outlap.lost_sec"),
            }
        )
        .where(all_not_null("loss_sec"))
        .select(*RACE_KEY, "under_green", "loss_sec", "pit_lane_ms")
    )
    return aggregate_with_medians(
        materialize(losses),
        [*RACE_KEY, "under_green"],
        count("*").alias("stops"),
        F.min("loss_sec").alias("min_loss_sec"),
        median_loss_sec="loss_sec",
        median_pit_lane_ms="pit_lane_ms",
    ).select(
        *RACE_KEY,
        "under_green",
        "stops",
        "median_loss_sec",
        "min_loss_sec",
        "median_pit_lane_ms",
    )


def team_pit_ranking(laps: DataFrame) -> DataFrame:
    """Rank each season's teams by pit lane time under green flag, relative to each race's median stop."""
    green_stops = _get_completed_stops(laps, "track_status").where(
        _is_green_flag_stop()
    )
    stops = materialize(green_stops.select(*RACE_KEY, "team", "pit_lane_ms"))
    race_medians = aggregate_with_medians(stops, RACE_KEY, typical_ms="pit_lane_ms")
    excess = (col("pit_lane_ms") - col("typical_ms")).alias("excess_ms")
    team_stats = aggregate_with_medians(
        materialize(
            join_lookup(stops.where(has_team()), race_medians, RACE_KEY).select(
                *RACE_KEY, "team", excess
            )
        ),
        ["year", "team"],
        count("*").alias("stops"),
        count_distinct("round_number").alias("races"),
        F.max("excess_ms").alias("worst_excess_ms"),
        median_excess_ms="excess_ms",
    ).select("year", "team", "stops", "races", "median_excess_ms", "worst_excess_ms")
    return with_rank(materialize(team_stats), ["year"], "median_excess_ms", "team_rank")


def early_stop_duels(laps: DataFrame) -> DataFrame:
    """Find undercut attempts (pitting shortly before the car ahead) and whether the driver led once both had pitted."""
    intervals = materialize(lap_intervals(laps).drop("running_order"))
    stops = _get_completed_stops(laps).select(*LAP_KEY)
    # For each driver and lap, find the first stop on that lap or within the next RESPONSE_LAPS laps.
    rival_stop_lap = as_bigint("rival_lap_number")
    next_stops = (
        stops.toDF(*RACE_KEY, "rival", "rival_lap_number")
        .withColumn(
            "lap_number",
            explode(sequence(rival_stop_lap - RESPONSE_LAPS, rival_stop_lap)),
        )
        .groupBy(*RACE_KEY, "rival", "lap_number")
        .agg(F.min("rival_lap_number").alias("rival_lap_number"))
    )
    undercuts = (
        stops.join(get_gaps_at_lap_start(intervals), list(LAP_KEY))
        .join(next_stops, [*RACE_LAP_KEY, "rival"])
        .where(rival_stop_lap > col("lap_number"))
    )
    gap_after = col("of_driver") - col("of_rival")
    return with_next_lap_standings(
        undercuts, intervals, "rival_lap_number", "gap_to_leader_ms", "inner"
    ).select(
        *LAP_KEY,
        "rival",
        "rival_lap_number",
        "gap_before_ms",
        gap_after.alias("gap_after_ms"),
        (gap_after < 0).alias("got_ahead"),
    )


def _get_completed_stops(laps: DataFrame, *outlap_columns: str) -> DataFrame:
    """Return in-laps of completed stops, with ``pit_lane_ms`` and the next lap's ``outlap_columns`` as ``outlap``."""
    entry_ms, exit_ms = (
        rounded_milliseconds(col(name))
        for name in ("pit_in_time_sec", "outlap.pit_out_time_sec")
    )
    return (
        laps.where(visits_pit_lane())
        .withColumn(
            "outlap", next_lap_value(struct("pit_out_time_sec", *outlap_columns))
        )
        .where(exit_ms > entry_ms)
        .withColumn("pit_lane_ms", bigint_difference(exit_ms, entry_ms))
    )


def _is_green_flag_stop() -> Column:
    return null_as_false(~under_caution() & ~under_caution("outlap.track_status"))
