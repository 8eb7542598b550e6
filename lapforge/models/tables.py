"""Table definitions for the batch warehouse."""

from lapforge.schemas import (
    LABELLED_ENTRY_KEY,
    LAP_KEY,
    RACE_KEY,
    RAW_LAPS,
    STAGED_LAPS,
    get_staged_schema,
)
from lapforge.sources.tables import TableSpec

SECTORS = (1, 2, 3)
SECTOR_TIMES = tuple(f"sector_{n}_time_sec" for n in SECTORS)
# Speed is measured at two intermediate points, on the finish line and on the longest straight.
SPEED_TRAPS = ("i1", "i2", "fl", "st")
SPEEDS = tuple(f"speed_trap_{trap}" for trap in SPEED_TRAPS)
# Columns whose changes are tracked in the lap revision history.
TRACKED_COLUMNS = (
    "lap_time_sec",
    "position",
    "tyre_compound",
    "is_deleted",
    "is_accurate",
)

RAW = TableSpec(
    "raw", "raw_laps", "Laps as loaded, all text; one row per lap and load.", RAW_LAPS
)

REJECTED_LINES = TableSpec(
    "raw",
    "rejected_file_lines",
    "Lines of delivered CSV files that could not be split into the columns of their header.",
    {"file_id": "bigint", "line_number": "int", "reason": "string", "line": "string"},
)

STAGING = TableSpec(
    "stg", "stg_laps", "Raw laps with types, clear names and real nulls.", STAGED_LAPS
)

STAGING_QUARANTINE = TableSpec(
    "stg",
    "stg_laps_quarantine",
    "Raw rows whose race or load time is unreadable.",
    RAW_LAPS | {"unreadable_columns": "string"},
)

ENRICHED = TableSpec(
    "int",
    "int_laps_enriched",
    "Staged laps with flags, their number within the stint and their gap to the fastest lap of the race.",
    {
        **get_staged_schema(
            *RACE_KEY, "event_name", "session_type", "driver", "driver_number", "team"
        ),
        **get_staged_schema("lap_number", "position", "lap_time_sec", *SECTOR_TIMES),
        **get_staged_schema("session_time_sec", "lap_start_time_sec", "lap_start_date"),
        **get_staged_schema("pit_in_time_sec", "pit_out_time_sec"),
        **get_staged_schema(
            "tyre_compound", "tyre_life_laps", "is_fresh_tyre", "stint"
        ),
        **get_staged_schema(*SPEEDS, "track_status"),
        **get_staged_schema(
            "is_personal_best",
            "is_deleted",
            "deleted_reason",
            "is_inferred",
            "is_accurate",
        ),
        "is_green_flag_lap": "boolean",
        "is_pit_lap": "boolean",
        "is_outlap": "boolean",
        "stint_lap_number": "int",
        "gap_to_fastest_lap_sec": "double",
        "loaded_at": "timestamp",
    },
)

RACE_PACE = TableSpec(
    "mart",
    "mart_driver_race_pace",
    "Pace and consistency per driver and race, on clean laps.",
    {
        **get_staged_schema(*LABELLED_ENTRY_KEY),
        "total_green_flag_laps": "bigint",
        **dict.fromkeys(
            (
                "fastest_lap_sec",
                "avg_lap_time_sec",
                "median_lap_time_sec",
                "lap_time_stddev",
            ),
            "double",
        ),
        **{f"avg_sector_{n}_sec": "double" for n in SECTORS},
        **{f"best_sector_{n}_sec": "double" for n in SECTORS},
        **{f"avg_speed_trap_{trap}": "double" for trap in SPEED_TRAPS},
        "avg_gap_to_fastest_lap_sec": "double",
        "loaded_at": "timestamp",
    },
)

TYRE_STRATEGY = TableSpec(
    "mart",
    "mart_tyre_strategy",
    "Length, pace and tyre degradation per stint.",
    {
        **get_staged_schema(*LABELLED_ENTRY_KEY, "stint", "tyre_compound"),
        "stint_start_lap": "int",
        "stint_end_lap": "int",
        "stint_lap_count": "bigint",
        "max_tyre_age": "int",
        "fastest_lap_sec": "double",
        "avg_lap_time_sec": "double",
        "avg_first_3_laps_sec": "double",
        "avg_last_3_laps_sec": "double",
        "deg_first_to_last_sec": "double",
        "avg_green_flag_lap_sec": "double",
        "loaded_at": "timestamp",
    },
)

RACE_SUMMARY = TableSpec(
    "mart",
    "mart_race_summary",
    "Positions, laps, pit stops and compounds per driver and race.",
    {
        **get_staged_schema(*LABELLED_ENTRY_KEY),
        **dict.fromkeys(
            ("start_position", "finish_position", "positions_gained"), "int"
        ),
        **dict.fromkeys(("total_laps", "green_flag_laps", "pit_stop_count"), "bigint"),
        "fastest_lap_sec": "double",
        "avg_green_flag_lap_sec": "double",
        "total_stints": "int",
        "compounds_used": "array<string>",
        "loaded_at": "timestamp",
    },
)

LATEST = TableSpec(
    "int",
    "latest_laps",
    "One current row per lap; action tells whether it was the first of its lap or replaced another.",
    STAGED_LAPS | {"action": "string"},
    upsert_key=LAP_KEY,
)

LATEST_QUARANTINE = TableSpec(
    "int",
    "latest_laps_quarantine",
    "Staged rows without driver or lap number.",
    STAGED_LAPS,
)

REVISION_HISTORY = TableSpec(
    "int",
    "lap_revision_history",
    "Every version of each lap, with the period in which it held.",
    {
        **get_staged_schema(*LAP_KEY),
        "version_number": "int",
        **get_staged_schema(*TRACKED_COLUMNS),
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
)

CURRENT_RACE_PACE = TableSpec(
    "mart",
    "mart_current_race_pace",
    "Race pace on current laps, so with corrections and without repeats.",
    RACE_PACE.layout,
    upsert_key=RACE_KEY,
)

# The five tables that a build produces, in dependency order.
MODELS = (STAGING, ENRICHED, RACE_PACE, TYRE_STRATEGY, RACE_SUMMARY)
