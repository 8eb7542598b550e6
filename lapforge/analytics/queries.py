"""Race analytics queries over a data directory. Each query casts only the raw columns it requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapforge.analytics import (
    flags,
    order,
    pace,
    pits,
    seasons,
    sketches,
    tyres,
    venues,
    weather,
)
from lapforge.functions.laps import (
    CLEAN_COLUMNS,
    PIT_COLUMNS,
    TYRE_COLUMNS,
    VALID_COLUMNS,
)
from lapforge.models.tables import (
    RACE_PACE,
    RACE_SUMMARY,
    SECTOR_TIMES,
    SPEEDS,
    TYRE_STRATEGY,
)
from lapforge.models.views import build_model_views, read_current_laps, read_staged_laps
from lapforge.sources.inputs import Inputs


def stint_degradation_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tyre degradation per stint, both from its actual first and last three clean laps and as a trend."""
    laps = read_current_laps(spark, data_dir, *CLEAN_COLUMNS, "stint", "tyre_compound")
    return tyres.stint_degradation_trend(laps)


def compound_race_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tyre compounds in each race by usage and pace."""
    return tyres.compound_race_performance(
        read_current_laps(spark, data_dir, *CLEAN_COLUMNS, "tyre_compound")
    )


def compound_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how lap time changes with tyre age, per venue and compound."""
    laps = read_current_laps(spark, data_dir, *CLEAN_COLUMNS, *TYRE_COLUMNS)
    return tyres.compound_age_curve(laps, _read_calendar(spark, data_dir))


def tyre_life_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a tyre set stays in use beyond each age, per compound."""
    return tyres.tyre_life_survival(read_current_laps(spark, data_dir, *TYRE_COLUMNS))


def strategy_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize race results by venue and compound sequence."""
    laps = read_current_laps(spark, data_dir, "stint", "tyre_compound", "position")
    return tyres.strategy_outcomes(laps, _read_calendar(spark, data_dir))


def pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every completed pit stop with its pit lane time, tyre change and places lost."""
    laps = read_current_laps(
        spark,
        data_dir,
        *PIT_COLUMNS,
        "track_status",
        "team",
        "position",
        "tyre_compound"
    )
    return pits.pit_stops(laps)


def pit_loss_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pit stop time loss per race, separately for green-flag and other stops."""
    return pits.pit_loss_by_race(
        read_current_laps(spark, data_dir, *PIT_COLUMNS, "track_status", "lap_time_sec")
    )


def team_pit_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each season's teams by pit lane time."""
    return pits.team_pit_ranking(
        read_current_laps(spark, data_dir, *PIT_COLUMNS, "track_status", "team")
    )


def early_stop_duels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find undercut attempts (pitting shortly before the car ahead) and whether they gained the position."""
    return pits.early_stop_duels(
        read_current_laps(spark, data_dir, *PIT_COLUMNS, "session_time_sec")
    )


def lap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lap chart: running order, interval and gap to the leader after every lap."""
    return order.lap_intervals(read_current_laps(spark, data_dir, "session_time_sec"))


def race_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each race's drivers by laps completed and finish time."""
    return order.race_classification(
        read_current_laps(spark, data_dir, "session_time_sec", "team", "position")
    )


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count laps led and positions gained and lost per driver and race."""
    return order.position_changes(
        read_current_laps(spark, data_dir, *PIT_COLUMNS, "position")
    )


def close_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive laps spent within a second of the same car, and whether they ended in a pass."""
    return order.close_battles(read_current_laps(spark, data_dir, "session_time_sec"))


def on_track_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pass on the car directly ahead, with tyre data for both cars."""
    columns = (
        *PIT_COLUMNS,
        "session_time_sec",
        "track_status",
        "tyre_compound",
        "tyre_life_laps",
    )
    return order.on_track_passes(read_current_laps(spark, data_dir, *columns))


def qualifying_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's best qualifying lap from the feed, with grid position and gap to pole."""
    return order.qualifying_results(Inputs(spark, data_dir).feed_laps())


def traffic_pace_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's pace in traffic with their pace in free air."""
    return order.traffic_pace_cost(
        read_current_laps(spark, data_dir, *CLEAN_COLUMNS, "session_time_sec")
    )


def caution_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yellow flag, safety car and red flag periods in each race."""
    return flags.caution_periods(
        read_current_laps(spark, data_dir, "track_status", "pit_in_time_sec")
    )


def track_status_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and lap time impact of each track status per season."""
    return flags.track_status_impact(read_current_laps(spark, data_dir, *CLEAN_COLUMNS))


def ideal_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's ideal lap from their best sectors, with its rank and gap to their best lap."""
    return pace.ideal_laps(
        read_current_laps(
            spark, data_dir, *VALID_COLUMNS, *SECTOR_TIMES, "lap_time_sec"
        )
    )


def rolling_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean lap with the driver's five-lap moving average, running best time and gap to the field."""
    return pace.rolling_pace(read_current_laps(spark, data_dir, *CLEAN_COLUMNS))


def lap_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean laps whose times are outliers within their stint."""
    return pace.lap_time_outliers(
        read_current_laps(spark, data_dir, *CLEAN_COLUMNS, "stint")
    )


def fastest_lap_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's successive fastest laps, with driver, session time and improvement."""
    laps = read_current_laps(
        spark, data_dir, *VALID_COLUMNS, "session_time_sec", "lap_time_sec"
    )
    return pace.fastest_lap_progression(laps)


def speed_trap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the teams in each race by top speed at each speed trap."""
    return pace.speed_trap_ranking(read_current_laps(spark, data_dir, *SPEEDS, "team"))


def venue_fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest valid laps per venue and season."""
    laps = read_current_laps(
        spark,
        data_dir,
        *VALID_COLUMNS,
        "lap_time_sec",
        "team",
        "tyre_compound",
        "tyre_life_laps"
    )
    return venues.fastest_laps(laps, _read_calendar(spark, data_dir))


def deleted_lap_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deleted laps by venue, offence and corner."""
    laps = read_current_laps(spark, data_dir, "is_deleted", "deleted_reason")
    return venues.deleted_lap_reasons(laps, _read_calendar(spark, data_dir))


def venue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-over-year change in dry-weather pace at each venue."""
    laps = read_current_laps(spark, data_dir, *CLEAN_COLUMNS, "tyre_compound")
    return venues.year_over_year(laps, _read_calendar(spark, data_dir))


def teammate_pace_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teammates' times on matching laps over a season."""
    return seasons.teammate_pace_gaps(
        read_current_laps(spark, data_dir, *CLEAN_COLUMNS, "team")
    )


def driver_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the race summary, race pace and tyre strategy marts into one row per driver and season."""
    models = build_model_views(
        spark,
        data_dir,
        {mart.name: mart.layout for mart in (RACE_SUMMARY, RACE_PACE, TYRE_STRATEGY)},
    )
    return seasons.driver_season_summary(
        *(models[mart.name] for mart in (RACE_SUMMARY, RACE_PACE, TYRE_STRATEGY))
    )


def season_standings(
    spark: SparkSession,
    data_dir: str,
    points_scale: Sequence[int] = seasons.POINTS_SCALE,
) -> DataFrame:
    """Compute each driver's points per race, running total and final season rank."""
    laps = read_current_laps(spark, data_dir, "position")
    return seasons.season_standings(laps, _read_calendar(spark, data_dir), points_scale)


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's team standings, merging spelling variants of team names."""
    return seasons.team_standings(
        read_current_laps(spark, data_dir, "team", "position")
    )


def team_season_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up lap, pit entry and deleted lap counts by season, team and driver, with a grand total."""
    laps = read_current_laps(
        spark,
        data_dir,
        "team",
        "track_status",
        "pit_in_time_sec",
        "is_deleted",
        "position",
    )
    return seasons.team_season_rollup(laps)


def approx_lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clean lap time quantiles per venue, season and compound."""
    return sketches.lap_time_quantiles(
        read_staged_laps(spark, data_dir), _read_calendar(spark, data_dir)
    )


def approx_lap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each clean lap's percentile rank among all clean laps at its venue."""
    return sketches.lap_percentiles(
        read_current_laps(spark, data_dir, *CLEAN_COLUMNS),
        _read_calendar(spark, data_dir),
    )


def approx_distinct_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct lap and driver counts across both raw data deliveries, by load date."""
    return sketches.distinct_laps_by_day(Inputs(spark, data_dir).all_raw_laps())


def drying_track_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find how many laps after rain dry tyres become faster, and when the field switches to them."""
    laps = read_current_laps(spark, data_dir, *CLEAN_COLUMNS, "tyre_compound")
    return weather.drying_track_crossover(laps, Inputs(spark, data_dir).race_weather())


def wear_by_track_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dry compound's degradation rate by track temperature."""
    laps = read_current_laps(spark, data_dir, *CLEAN_COLUMNS, "stint", "tyre_compound")
    return weather.wear_by_track_temperature(
        laps, Inputs(spark, data_dir).race_weather()
    )


def _read_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).race_calendar()
