"""Test warehouse builds and refreshes, including reruns, restarts and failures."""

from dataclasses import replace

import pytest

from lapforge.models.tables import (
    CURRENT_RACE_PACE,
    ENRICHED,
    LATEST,
    LATEST_QUARANTINE,
    MODELS,
    RACE_PACE,
    RACE_SUMMARY,
    RAW,
    STAGING,
    STAGING_QUARANTINE,
    TYRE_STRATEGY,
)
from lapforge.plans.build import build, rebuild
from lapforge.plans.corrections import (
    merge_delivery,
    merge_latest_laps,
    refresh_current_pace,
)
from lapforge.plans.refresh import refresh
from lapforge.sources.inputs import Inputs
from tests.comparing import assert_results_equal, defined, collect_tuples
from tests.failures import reopen_warehouse, stopped_at
from tests.rows import make_calendar, feed_laps, raw_laps


def get_existing_models(warehouse) -> list:
    return [model for model in MODELS if warehouse.table(model).exists()]


def test_build_recovers_from_interruption_in_each_layer(spark, warehouse, rough_data):
    warehouse = replace(warehouse, seeds={RAW: Inputs(spark, rough_data).raw_laps()})
    for spec, after_writing in [
        (STAGING, True),
        (ENRICHED, False),
        (ENRICHED, True),
        (TYRE_STRATEGY, False),
    ]:
        with stopped_at(spec, after_writing):
            build(warehouse)
        warehouse = reopen_warehouse(warehouse)
    build(warehouse)
    build(warehouse)
    for model in MODELS:
        assert_results_equal(
            warehouse.table(model).read(), defined(model.name, rough_data)
        )
    quarantined_count = warehouse.table(STAGING_QUARANTINE).read().count()
    assert (
        0
        < quarantined_count
        == warehouse.table(RAW).read().count() - warehouse.table(STAGING).read().count()
    )


def test_incremental_build_appends_to_every_layer(spark, warehouse, rough_data):
    inputs = Inputs(spark, rough_data)
    for batch in (inputs.raw_laps(), inputs.raw_laps_next()):
        warehouse.table(RAW).append(batch)
        build(warehouse)
    for mart in (TYRE_STRATEGY, RACE_SUMMARY):
        assert_results_equal(
            warehouse.table(mart).read(numbered=True),
            defined(f"{mart.name}_append", rough_data),
        )


def test_failure_skips_downstream_models(warehouse):
    warehouse.table(RAW).append(raw_laps({"laptime": "DNF"}))
    with pytest.raises(Exception, match="Unreadable laptime"):
        build(warehouse, strict=True)
    assert get_existing_models(warehouse) == []


def test_strict_staging_applies_to_incremental_loads(warehouse):
    for lap in "12":
        warehouse.table(RAW).append(raw_laps({}, {"lapnumber": lap, "driver": "BBB"}))
        build(warehouse, ["stg"], strict=True)
    warehouse.table(RAW).append(raw_laps({"lapnumber": "3", "position": "DNF"}))
    with pytest.raises(Exception, match="Unreadable position"):
        build(warehouse, ["stg"], strict=True)
    assert collect_tuples(warehouse.table(STAGING).read(), "driver", "lap_number") == [
        ("AAA", 1),
        ("BBB", 1),
        ("BBB", 2),
    ]


def test_layers_and_tables_can_be_selected(warehouse):
    warehouse.table(RAW).append(raw_laps({}))
    with pytest.raises(LookupError, match=STAGING.name):
        build(warehouse, ["int"])
    with pytest.raises(ValueError, match="gold"):
        build(warehouse, ["gold"])
    build(warehouse, ["stg"])
    assert get_existing_models(warehouse) == [STAGING]
    build(warehouse, [RACE_SUMMARY.name, "int"])
    assert get_existing_models(warehouse) == [STAGING, ENRICHED, RACE_SUMMARY]


def test_incremental_loads_leave_existing_rows_unchanged(warehouse):
    batches = [
        raw_laps(
            {"lapnumber": "2"}, {"lapnumber": "3", "stint": "2", "pitouttime": "1.0"}
        ),
        raw_laps(
            {"lapnumber": "2", "laptime": "70.0"}, {"lapnumber": "1", "laptime": "85.0"}
        ),
        raw_laps(
            {"lapnumber": "4", "stint": "2"},
            {"lapnumber": "nan"},
            {"driver": "BBB"},
            {"driver": "BBB"},
        ),
    ]
    for batch in batches:
        warehouse.table(RAW).append(batch)
        build(warehouse)

    enriched = warehouse.table(ENRICHED).read(numbered=True)
    assert collect_tuples(
        enriched,
        "run_number",
        "driver",
        "lap_number",
        "stint_lap_number",
        "gap_to_fastest_lap_sec",
    ) == [
        (1, "AAA", 2, 1, 0),
        (1, "AAA", 3, 1, 0),
        (2, "AAA", 1, 1, 0),
        (3, "AAA", 4, 2, 5),
        (3, "BBB", 1, 1, 5),
        (3, "BBB", 1, 2, 5),
    ]
    stints = warehouse.table(TYRE_STRATEGY).read(numbered=True)
    assert collect_tuples(
        stints, "run_number", "driver", "stint", "stint_lap_count"
    ) == [
        (1, "AAA", 1, 1),
        (3, "AAA", 2, 1),
        (3, "BBB", 1, 2),
    ]
    assert collect_tuples(
        warehouse.table(RACE_SUMMARY).read(), "driver", "total_laps"
    ) == [("AAA", 2), ("BBB", 2)]
    assert collect_tuples(
        warehouse.table(RACE_PACE).read(), "driver", "total_green_flag_laps"
    ) == [("AAA", 3), ("BBB", 2)]


def test_resumed_rebuild_includes_late_arriving_laps(warehouse):
    for batch in (raw_laps({}), raw_laps({"lapnumber": "2"})):
        warehouse.table(RAW).append(batch)
        build(warehouse, ["stg", "int", RACE_SUMMARY.name])
    with stopped_at(ENRICHED):
        rebuild(warehouse)
    warehouse = reopen_warehouse(warehouse)
    build(warehouse)
    assert collect_tuples(
        warehouse.table(STAGING).read(numbered=True), "lap_number", "run_number"
    ) == [(1, 1), (2, 1)]
    assert collect_tuples(warehouse.table(RACE_SUMMARY).read(), "total_laps") == [(2,)]


def test_staging_stores_min_and_max_dates(warehouse):
    warehouse.table(RAW).append(
        raw_laps({"lapstartdate": "0001-01-01"}, {"lapstartdate": "9999-12-31"})
    )
    build(warehouse, ["stg"])
    assert [
        start.year
        for (start,) in collect_tuples(
            warehouse.table(STAGING).read(), "lap_start_date"
        )
    ] == [1, 9999]


def test_refresh_is_idempotent_and_does_not_roll_back_on_failed_data_tests(warehouse):
    feed = feed_laps({}, {})
    for _ in range(2):
        results = refresh(warehouse, feed, make_calendar(1))
        failed = [
            (result.model, result.check_name) for result in results if not result.passed
        ]
        assert (len(results), failed) == (
            40,
            [(ENRICHED.name, "unique"), (STAGING.name, "unique")],
        )
        assert collect_tuples(
            warehouse.table(RACE_SUMMARY).read(), "team", "green_flag_laps"
        ) == [("None", 2)]


def test_merge_delivery_is_idempotent(warehouse):
    batch = raw_laps({}, {"lapnumber": "2"}, {"driver": None})
    warehouse.table(RAW).append(batch)
    with stopped_at(LATEST):
        merge_latest_laps(warehouse)
    merge_latest_laps(warehouse)
    assert merge_delivery(warehouse, batch).row_count == 0
    assert collect_tuples(
        warehouse.table(LATEST).read(numbered=True), "lap_number", "run_number"
    ) == [(1, 1), (2, 1)]
    assert collect_tuples(warehouse.table(LATEST_QUARANTINE).read(), "driver") == [
        (None,)
    ]


def test_pace_refresh_updates_only_changed_races_and_removes_empty_ones(warehouse):
    warehouse.table(RAW).append(raw_laps(*({"round_number": race} for race in "123")))
    merge_latest_laps(warehouse)
    refresh_current_pace(warehouse)

    faster_rival_lap = {"round_number": "2", "driver": "BBB", "laptime": "88.0"}
    invalidated_lap = {
        "round_number": "3",
        "isaccurate": "False",
        "loaded_at": "2025-04-01",
    }
    warehouse.table(RAW).append(raw_laps({}, faster_rival_lap, invalidated_lap))
    merge_latest_laps(warehouse)
    with stopped_at(CURRENT_RACE_PACE):
        refresh_current_pace(warehouse)
    warehouse = reopen_warehouse(warehouse)
    refresh_current_pace(warehouse)
    refresh_current_pace(warehouse)

    pace = warehouse.table(CURRENT_RACE_PACE).read(numbered=True)
    assert collect_tuples(
        pace, "round_number", "driver", "avg_gap_to_fastest_lap_sec", "run_number"
    ) == [
        (1, "AAA", 0, 1),
        (2, "AAA", 2, 2),
        (2, "BBB", 0, 2),
    ]
