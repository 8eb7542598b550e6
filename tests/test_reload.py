"""Test that reloading races replaces them in every layer and leaves other races unchanged."""

import logging
from dataclasses import replace

import pytest

from lapforge.models.tables import (
    CURRENT_RACE_PACE,
    ENRICHED,
    LATEST,
    MODELS,
    RAW,
    STAGING,
)
from lapforge.plans.build import build
from lapforge.plans.corrections import merge_latest_laps, refresh_current_pace
from lapforge.plans.reload import reload_rounds
from tests.comparing import assert_results_equal, collect_tuples
from tests.failures import reopen_warehouse, stopped_at
from tests.rows import make_calendar, feed_laps, raw_laps


def make_existing_laps(*races: int):
    return raw_laps(
        *(
            {"round_number": str(race), "lapnumber": str(lap)}
            for race in races
            for lap in range(1, 11)
        )
    )


def make_incoming_laps(laps_by_race: dict[int, range]):
    fast_lap = {
        "laptime": 80_000_000,
        "trackstatus": "1",
        "isaccurate": True,
        "stint": 1.0,
        "compound": "HARD",
    }
    return feed_laps(
        *(
            fast_lap | {"round_number": race, "lapnumber": float(lap)}
            for race, laps in laps_by_race.items()
            for lap in laps
        )
    )


def get_lap_count_and_best_time_by_round(table) -> list[tuple]:
    return collect_tuples(
        table.read().groupBy("round_number").agg({"*": "count", "lap_time_sec": "min"}),
        "round_number",
        "count(1)",
        "min(lap_time_sec)",
    )


def test_reload_requires_90_percent_of_laps_and_does_not_rewrite_other_runs(
    warehouse, tmp_path, caplog
):
    for batch_df in (make_existing_laps(1, 2), make_existing_laps(3)):
        warehouse.table(RAW).append(batch_df)
        build(warehouse)
    merge_latest_laps(warehouse)
    refresh_current_pace(warehouse)
    second_run_dirs = set(tmp_path.rglob("run-2-*"))

    feed_df = make_incoming_laps(
        {1: range(1, 10), 2: range(1, 9), 3: range(1, 11), 4: range(1, 11)}
    )
    with caplog.at_level(logging.WARNING):
        report_df = reload_rounds(
            warehouse, feed_df, make_calendar(1, 2, 3, 4), season_range=(2025, 1, 2)
        )
    assert collect_tuples(report_df, "round_number", "status") == [
        (1, "reloaded"),
        (2, "refused"),
    ]
    assert "Round 2 of 2025 is not reloaded" in caplog.text
    for spec in (STAGING, ENRICHED, LATEST):
        assert get_lap_count_and_best_time_by_round(warehouse.table(spec)) == [
            (1, 9, 80),
            (2, 10, 90),
            (3, 10, 90),
        ]
    assert collect_tuples(
        warehouse.table(CURRENT_RACE_PACE).read(), "total_green_flag_laps"
    ) == [(9,), (10,), (10,)]
    assert all(
        len(list(run_dir.parent.glob("run-2-*"))) == 1 for run_dir in second_run_dirs
    )


@pytest.mark.parametrize(
    "spec, after_writing", [(RAW, True), (ENRICHED, False)], ids=["raw", "enriched"]
)
def test_restarted_reload_matches_fresh_build(warehouse, spec, after_writing):
    warehouse = replace(warehouse, seeds={RAW: make_existing_laps(1, 2)})
    build(warehouse)
    # If a restart counted both old and new laps as stored, the feed would fall below the reload threshold.
    feed_df = make_incoming_laps({1: range(6, 16)})
    with stopped_at(spec, after_writing):
        reload_rounds(warehouse, feed_df, make_calendar(1, 2))
    warehouse = reopen_warehouse(warehouse)
    assert collect_tuples(
        reload_rounds(warehouse, feed_df, make_calendar(1, 2)), "status"
    ) == [("reloaded",)]
    assert get_lap_count_and_best_time_by_round(warehouse.table(STAGING)) == [
        (1, 10, 80),
        (2, 10, 90),
    ]

    fresh_warehouse = replace(
        warehouse,
        prefix=f"fresh_{warehouse.prefix}",
        seeds={RAW: warehouse.table(RAW).read()},
    )
    build(fresh_warehouse)
    for model in MODELS:
        assert_results_equal(
            warehouse.table(model).read(), fresh_warehouse.table(model).read()
        )
