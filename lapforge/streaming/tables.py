"""Specs for the tables written only by streaming jobs."""

from lapforge.models.tables import RACE_SUMMARY
from lapforge.schemas import (
    ENTRY_KEY,
    FEED_LAPS,
    LABELLED_ENTRY_KEY,
    RACE_KEY,
    SESSION_KEY,
)
from lapforge.sources.tables import TableSpec

DRIVER_SESSION_KEY = (*SESSION_KEY, "driver")

_FEED_RACE_SCHEMA = {name: FEED_LAPS[name] for name in RACE_KEY}
_FEED_SESSION_SCHEMA = {name: FEED_LAPS[name] for name in SESSION_KEY}
_POSITION_COLUMNS = ("start_position", "finish_position", "positions_gained")

SKIPPED_ROUNDS = TableSpec(
    "raw",
    "feed_stream_skipped_rounds",
    "The rounds that were loaded when the feed stream first started.",
    _FEED_RACE_SCHEMA,
)

STAGING_RUNS = TableSpec(
    "stg",
    "stg_laps_stream_runs",
    "One row per finished run of the staging stream, with the last batch that belongs to it.",
    {"last_batch_id": "bigint"},
)

LIVE_ENTRY_TOTALS = TableSpec(
    "live",
    "live_entry_totals",
    "Running totals per driver, race and spelling of team and event, behind the live race summary.",
    {
        name: data_type
        for name, data_type in RACE_SUMMARY.layout.items()
        if name not in _POSITION_COLUMNS
    }
    | dict.fromkeys(
        ("first_lap", "last_lap"), "struct<priority: bigint, position: int>"
    ),
    upsert_key=LABELLED_ENTRY_KEY,
)

LIVE_RACE_SUMMARY = TableSpec(
    "live",
    "live_race_summary",
    "The race summary, revised as laps arrive.",
    RACE_SUMMARY.layout,
    upsert_key=ENTRY_KEY,
)

LEADERBOARD = TableSpec(
    "live",
    "live_leaderboard",
    "Each driver's latest lap, position, tyres and best time in every session.",
    {
        **_FEED_SESSION_SCHEMA,
        "driver": "string",
        "last_lap": "double",
        "position": "double",
        "compound": "string",
        "last_lap_sec": "double",
        "best_lap_sec": "double",
    },
    upsert_key=DRIVER_SESSION_KEY,
)

LAP_WINDOWS = TableSpec(
    "live",
    "live_lap_windows",
    "Activity and pace of each session in sliding windows of event time.",
    {
        **_FEED_SESSION_SCHEMA,
        "window_start": "timestamp",
        **dict.fromkeys(("laps", "caution_laps", "pit_entries"), "bigint"),
        **dict.fromkeys(("fastest_lap_sec", "mean_lap_sec"), "double"),
    },
    upsert_key=(*SESSION_KEY, "window_start"),
)

LIVE_PIT_STOPS = TableSpec(
    "live",
    "live_pit_stops",
    "Pit entries paired with their exits.",
    {
        **_FEED_RACE_SCHEMA,
        "driver": "string",
        "lap_number": "int",
        "pit_in_us": "bigint",
        "pit_out_us": "bigint",
        "pit_lane_sec": "double",
    },
)

RUNNING_SPELLS = TableSpec(
    "live",
    "live_running_spells",
    "Spells of continuous running per driver and session.",
    {
        **_FEED_SESSION_SCHEMA,
        "driver": "string",
        "first_lap_start": "timestamp",
        "last_lap_start": "timestamp",
        "laps": "bigint",
        "fastest_lap_sec": "double",
    },
    upsert_key=DRIVER_SESSION_KEY,
)

LOAD_QUALITY = TableSpec(
    "live",
    "live_load_quality",
    "Rows that pass and fail the staging tests, per load.",
    {"load_stamp": "string"}
    | dict.fromkeys(
        ("row_count", "rejected_rows", "null_rows", "bad_value_rows", "good_rows"),
        "bigint",
    ),
    upsert_key=("load_stamp",),
)

UPSERTED_BY_STREAMS = (
    LIVE_ENTRY_TOTALS,
    LIVE_RACE_SUMMARY,
    LEADERBOARD,
    LAP_WINDOWS,
    RUNNING_SPELLS,
    LOAD_QUALITY,
)
