"""Test that every query with an exact result matches its reference SQL definition."""

import pytest

from lapforge.definitions import list_definitions
from lapforge.registry import discover_queries
from tests.comparing import assert_results_equal, defined, get_physical_plan

QUERIES = discover_queries()
DEFINED_QUERIES = [name for name in QUERIES if name in list_definitions()]

# Together, these queries cover every usage pattern of each operator with a separate plan for oversized groups.
OVERSIZED_GROUP_QUERIES = [
    "int_laps_enriched",
    "lap_intervals",
    "race_classification",
    "fastest_lap_progression",
    "speed_trap_ranking",
    "season_standings",
    "pit_loss_by_race",
    "venue_year_over_year",
]

# These queries compute statistics, fit models or branch while building their plan, so empty input could break them.
EAGER_QUERIES = [
    "ingest_new_rounds",
    "ingest_resume_rounds",
    "ingest_round_files",
    "ingest_landing_rounds",
    "reload_rounds",
    "mart_tyre_strategy_append",
    "race_pace_refresh",
    "stream_stg_laps",
    "approx_lap_percentiles",
    "teammate_groups",
    "driver_strength_ratings",
    "stint_clusters",
    "lap_time_forecast",
    "pit_stop_forecast",
    "compound_imputation",
    "finish_position_forecast",
    "pit_window_advice",
]


@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_matches_sql_definition(spark, rough_data, name):
    result = QUERIES[name](spark, rough_data)
    expected = defined(name, rough_data)
    plan = get_physical_plan(result)
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plan
    ]
    assert expected.num_rows > 0
    assert_results_equal(result, expected)


@pytest.mark.parametrize("name", OVERSIZED_GROUP_QUERIES)
def test_oversized_group_plan_matches_sql_definition(
    spark, rough_data, as_if_huge, name
):
    assert_results_equal(QUERIES[name](spark, rough_data), defined(name, rough_data))


@pytest.mark.parametrize("name", EAGER_QUERIES)
def test_empty_input_returns_no_rows(spark, empty_data, name):
    assert QUERIES[name](spark, empty_data).collect() == []


@pytest.mark.parametrize(
    "name", ["dq_report", "raw_cast_profile", "ingest_round_range", "deploy_to_catalog"]
)
def test_reports_retain_fixed_rows_on_empty_input(spark, empty_data, name):
    assert_results_equal(QUERIES[name](spark, empty_data), defined(name, empty_data))
