"""Test that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

import os
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest

from lapforge.models.tables import LATEST, RAW, STAGING, STAGING_QUARANTINE
from lapforge.sources.inputs import Inputs
from lapforge.streaming import layers, queries, timing
from lapforge.streaming.tables import (
    LAP_WINDOWS,
    LEADERBOARD,
    LIVE_ENTRY_TOTALS,
    LIVE_PIT_STOPS,
    LIVE_RACE_SUMMARY,
    LOAD_QUALITY,
    RUNNING_SPELLS,
)
from tests.comparing import assert_results_equal, defined, collect_tuples
from tests.failures import reopen_warehouse, stopped_at
from tests.rows import add_input_file, feed_laps, raw_laps

# Maps each query name to (start function, input names, output tables).
STREAMS = {
    "stream_latest_laps": (
        layers.start_latest_laps,
        ["raw_laps", "raw_laps_next"],
        [LATEST],
    ),
    "stream_race_summary": (
        layers.start_race_summary,
        ["raw_laps"],
        [LIVE_ENTRY_TOTALS, LIVE_RACE_SUMMARY],
    ),
    "stream_load_quality": (layers.start_load_quality, ["raw_laps"], [LOAD_QUALITY]),
    "stream_leaderboard": (timing.start_leaderboard, ["feed_laps"], [LEADERBOARD]),
    "stream_lap_windows": (timing.start_lap_windows, ["feed_laps"], [LAP_WINDOWS]),
    "stream_pit_stops": (timing.start_pit_stops, ["feed_laps"], [LIVE_PIT_STOPS]),
    "stream_running_spells": (
        timing.start_running_spells,
        ["feed_laps"],
        [RUNNING_SPELLS],
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_after_restart_is_idempotent(spark, warehouse, rough_data, name):
    start_stream, input_names, output_specs = STREAMS[name]
    source_df = Inputs(spark, rough_data).stream(*input_names, files_per_batch=1)
    with stopped_at(output_specs[0], after_writing=True):
        start_stream(warehouse, source_df).awaitTermination()
    warehouse = reopen_warehouse(warehouse)
    start_stream(warehouse, source_df).awaitTermination()
    output_table = warehouse.table(output_specs[-1])
    assert output_table.last_run() > 1
    assert_results_equal(output_table.read().drop("action"), defined(name, rough_data))


def test_round_is_fully_ingested_across_batches_and_restart(
    spark, warehouse, rough_data
):
    inputs = Inputs(spark, rough_data)
    warehouse = replace(warehouse, seeds={RAW: inputs.raw_laps()})
    feed_df = inputs.stream("feed_laps", files_per_batch=1)
    with stopped_at(RAW, after_writing=True):
        layers.start_feed_ingest(
            warehouse, feed_df, inputs.race_calendar()
        ).awaitTermination()
    warehouse = reopen_warehouse(warehouse)
    layers.start_feed_ingest(
        warehouse, feed_df, inputs.race_calendar()
    ).awaitTermination()
    assert_results_equal(
        warehouse.table(RAW).read(first_run=1).drop("loaded_at"),
        defined("new_round_rows", rough_data),
    )


def test_streaming_ingest_matches_batch_ingest(spark, rough_data):
    assert_results_equal(
        queries.stream_ingest_feed(spark, rough_data).drop("loaded_at"),
        defined("new_round_rows", rough_data),
    )


def test_staging_deduplicates_across_runs_but_not_within_a_run(
    spark, warehouse, tmp_path
):
    add_input_file(tmp_path, "raw_laps", raw_laps({}, {"year": "nan"}))
    add_input_file(tmp_path, "raw_laps", raw_laps({}, {"year": "nan"}))
    source_df = Inputs(spark, str(tmp_path)).stream("raw_laps", files_per_batch=1)
    with stopped_at(STAGING, nth_write=2):
        layers.run_staging(warehouse, source_df)
    warehouse = reopen_warehouse(warehouse)
    layers.run_staging(warehouse, source_df)

    add_input_file(tmp_path, "raw_laps", raw_laps({}, {"lapnumber": "2"}))
    layers.run_staging(warehouse, source_df)
    layers.run_staging(warehouse, source_df)
    assert collect_tuples(warehouse.table(STAGING).read(), "lap_number") == [
        (1,),
        (1,),
        (2,),
    ]
    assert warehouse.table(STAGING_QUARANTINE).read().count() == 2


def test_late_lap_in_old_file_merges_two_session_windows(spark, warehouse, tmp_path):
    def ingest_and_get_lap_counts(
        minutes: list[int], file_age: timedelta
    ) -> list[tuple]:
        laps_df = feed_laps(
            *(
                {"lapstartdate": datetime(2025, 3, 1, 12, minute, tzinfo=UTC)}
                for minute in minutes
            )
        )
        path = add_input_file(tmp_path, "feed_laps", laps_df)
        mtime = (datetime.now() - file_age).timestamp()
        os.utime(path, (mtime, mtime))
        timing.start_running_spells(
            warehouse, Inputs(spark, str(tmp_path)).stream("feed_laps")
        ).awaitTermination()
        return collect_tuples(warehouse.table(RUNNING_SPELLS).read(), "laps")

    assert ingest_and_get_lap_counts([0, 5, 15], timedelta(0)) == [(1,), (2,)]
    assert ingest_and_get_lap_counts([10], timedelta(days=400)) == [(4,)]


def test_pit_exit_joins_late_entry_after_restart(spark, warehouse, tmp_path):
    exit_lap = {"lapnumber": 2.0, "pitouttime": 30_000_000}
    entry_lap = {"pitintime": 8_000_000}
    for batch, expected in [
        ([exit_lap], []),
        ([entry_lap], [(1, 22.0)]),
        ([exit_lap, entry_lap], [(1, 22.0)]),
    ]:
        add_input_file(tmp_path, "feed_laps", feed_laps(*batch))
        timing.start_pit_stops(
            warehouse, Inputs(spark, str(tmp_path)).stream("feed_laps")
        ).awaitTermination()
        assert (
            collect_tuples(
                warehouse.table(LIVE_PIT_STOPS).read(), "lap_number", "pit_lane_sec"
            )
            == expected
        )


def test_pit_duration_overflow_returns_null():
    feed_df = feed_laps(
        {"pitintime": -(2**63)}, {"lapnumber": 2.0, "pitouttime": 2**63 - 1}
    )
    assert collect_tuples(
        timing.join_pit_entries_to_exits(feed_df), "pit_lane_sec"
    ) == [(None,)]


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, warehouse, tmp_path
):
    add_input_file(tmp_path, "feed_laps", feed_laps({"position": 3.0}))
    query = timing.start_leaderboard(
        warehouse, Inputs(spark, str(tmp_path)).stream("feed_laps"), every="1 second"
    )
    try:
        query.processAllAvailable()
        new_file = add_input_file(
            tmp_path / "upload", "feed_laps", feed_laps({"lapnumber": 2.0})
        )
        (tmp_path / "feed_laps.parquet" / "late.parquet").hardlink_to(new_file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(
        warehouse.table(LEADERBOARD).read(), "last_lap", "position"
    ) == [(2.0, None)]
