"""Publish audits, analyses and models as tables in the ``report`` layer, computed from the warehouse tables."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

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
from lapforge.learning import advice, effects, forecasts, rosters, strength, wear
from lapforge.models.tables import (
    LATEST,
    MODELS,
    RACE_PACE,
    RACE_SUMMARY,
    RAW,
    STAGING,
    TYRE_STRATEGY,
)
from lapforge.quality import checks, laps, loads
from lapforge.quality.suite import standard_suite
from lapforge.sources.inputs import Inputs
from lapforge.sources.tables import Table, TableSpec
from lapforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_CALENDAR_INPUT = "race_calendar"
_FEED_INPUT = "feed_laps"
_WEATHER_INPUT = "race_weather"


class Report(NamedTuple):
    """A report's compute function and its sources: warehouse tables, or names of inputs in the data directory."""

    compute: Callable[..., DataFrame]
    sources: tuple[TableSpec | str, ...] = (LATEST,)


def _make_quality_report(
    report_fn: Callable[[checks.Tables, checks.Suite], DataFrame],
) -> Report:
    model_names = [model.name for model in MODELS]
    return Report(
        lambda *tables: report_fn(dict(zip(model_names, tables)), standard_suite()),
        MODELS,
    )


REPORTS = {
    "dq_report": _make_quality_report(checks.report),
    "dq_duplicate_keys": _make_quality_report(checks.duplicate_keys),
    "dq_null_failures": _make_quality_report(checks.null_failures),
    "dq_rejected_values": _make_quality_report(checks.rejected_values),
    "round_load_status": Report(
        loads.round_load_status, (STAGING, _CALENDAR_INPUT, _FEED_INPUT)
    ),
    "raw_cast_profile": Report(loads.cast_profile, (RAW,)),
    "load_effects": Report(loads.load_effects, (RAW,)),
    "feed_raw_reconciliation": Report(loads.feed_reconciliation, (LATEST, _FEED_INPUT)),
    "append_drift_audit": Report(loads.summary_drift, (RACE_SUMMARY, LATEST)),
    "lap_sequence_gaps": Report(laps.sequence_gaps),
    "lap_timing_audit": Report(laps.timing_audit),
    "stint_integrity_audit": Report(laps.stint_integrity),
    "team_spelling_map": Report(laps.team_spellings, (STAGING,)),
    "stint_degradation_trend": Report(tyres.stint_degradation_trend),
    "compound_race_performance": Report(tyres.compound_race_performance),
    "compound_age_curve": Report(tyres.compound_age_curve, (LATEST, _CALENDAR_INPUT)),
    "tyre_life_survival": Report(tyres.tyre_life_survival),
    "strategy_outcomes": Report(tyres.strategy_outcomes, (LATEST, _CALENDAR_INPUT)),
    "pit_stops": Report(pits.pit_stops),
    "pit_loss_by_race": Report(pits.pit_loss_by_race),
    "team_pit_ranking": Report(pits.team_pit_ranking),
    "early_stop_duels": Report(pits.early_stop_duels),
    "lap_intervals": Report(order.lap_intervals),
    "race_classification": Report(order.race_classification),
    "position_changes": Report(order.position_changes),
    "close_battles": Report(order.close_battles),
    "on_track_passes": Report(order.on_track_passes),
    "traffic_pace_cost": Report(order.traffic_pace_cost),
    "qualifying_results": Report(order.qualifying_results, (_FEED_INPUT,)),
    "caution_periods": Report(flags.caution_periods),
    "track_status_impact": Report(flags.track_status_impact),
    "ideal_laps": Report(pace.ideal_laps),
    "rolling_pace": Report(pace.rolling_pace),
    "lap_time_outliers": Report(pace.lap_time_outliers),
    "fastest_lap_progression": Report(pace.fastest_lap_progression),
    "speed_trap_ranking": Report(pace.speed_trap_ranking),
    "venue_fastest_laps": Report(venues.fastest_laps, (LATEST, _CALENDAR_INPUT)),
    "deleted_lap_reasons": Report(
        venues.deleted_lap_reasons, (LATEST, _CALENDAR_INPUT)
    ),
    "venue_year_over_year": Report(venues.year_over_year, (LATEST, _CALENDAR_INPUT)),
    "drying_track_crossover": Report(
        weather.drying_track_crossover, (LATEST, _WEATHER_INPUT)
    ),
    "wear_by_track_temperature": Report(
        weather.wear_by_track_temperature, (LATEST, _WEATHER_INPUT)
    ),
    "teammate_pace_gaps": Report(seasons.teammate_pace_gaps),
    "driver_season_summary": Report(
        seasons.driver_season_summary, (RACE_SUMMARY, RACE_PACE, TYRE_STRATEGY)
    ),
    "season_standings": Report(seasons.season_standings, (LATEST, _CALENDAR_INPUT)),
    "team_standings": Report(seasons.team_standings),
    "team_season_rollup": Report(seasons.team_season_rollup),
    "approx_lap_time_quantiles": Report(
        sketches.lap_time_quantiles, (STAGING, _CALENDAR_INPUT)
    ),
    "approx_lap_percentiles": Report(
        sketches.lap_percentiles, (LATEST, _CALENDAR_INPUT)
    ),
    "approx_distinct_laps": Report(sketches.distinct_laps_by_day, (RAW,)),
    "teammate_groups": Report(rosters.teammate_groups),
    "driver_strength_ratings": Report(strength.strength_ratings),
    "driver_pace_effects": Report(effects.pace_effects),
    "tyre_fuel_regression": Report(
        wear.tyre_fuel_regression, (LATEST, _CALENDAR_INPUT)
    ),
    "stint_clusters": Report(wear.stint_clusters),
    "lap_time_forecast": Report(forecasts.lap_time_forecast),
    "pit_stop_forecast": Report(forecasts.pit_stop_forecast),
    "compound_imputation": Report(forecasts.compound_imputation),
    "finish_position_forecast": Report(forecasts.finish_position_forecast),
    "pit_window_advice": Report(advice.pit_window_advice, (LATEST, _CALENDAR_INPUT)),
}


def publish_report(warehouse: Warehouse, inputs: Inputs, name: str) -> Table:
    """Compute the named report from ``REPORTS`` and overwrite its table."""

    def read_source(source: TableSpec | str) -> DataFrame:
        return (
            inputs.read(source)
            if isinstance(source, str)
            else warehouse.table(source).read()
        )

    df = REPORTS[name].compute(*map(read_source, REPORTS[name].sources))
    table = warehouse.table(
        TableSpec(
            "report", name, f"The report {name} as last published.", dict(df.dtypes)
        )
    )
    log.info("Published %d rows in %s.", table.replace(df).row_count, table.name)
    return table
