"""Keys and schemas shared by all layers.

Schemas are declared as dicts that map column names to Spark SQL types, in column order.
"""

from typing import NamedTuple

from pyspark.sql.types import StructType

ColumnTypes = dict[str, str]

RACE_KEY = ("year", "round_number")
ENTRY_KEY = (*RACE_KEY, "driver")
LAP_KEY = (*ENTRY_KEY, "lap_number")
STINT_KEY = (*ENTRY_KEY, "stint")
RACE_LAP_KEY = (*RACE_KEY, "lap_number")
SESSION_KEY = (*RACE_KEY, "session_type")
# Grouping key for the marts. Two spellings of a team or event name split one entry into two rows.
LABELLED_ENTRY_KEY = (*RACE_KEY, "event_name", "driver", "team")


class LapColumn(NamedTuple):
    """Mapping from a raw column to its staging name and type."""

    raw_name: str
    name: str
    type: str


LAP_COLUMNS = (
    LapColumn("time", "session_time_sec", "double"),
    LapColumn("laptime", "lap_time_sec", "double"),
    LapColumn("pitouttime", "pit_out_time_sec", "double"),
    LapColumn("pitintime", "pit_in_time_sec", "double"),
    LapColumn("sector1time", "sector_1_time_sec", "double"),
    LapColumn("sector2time", "sector_2_time_sec", "double"),
    LapColumn("sector3time", "sector_3_time_sec", "double"),
    LapColumn("sector1sessiontime", "sector_1_session_time_sec", "double"),
    LapColumn("sector2sessiontime", "sector_2_session_time_sec", "double"),
    LapColumn("sector3sessiontime", "sector_3_session_time_sec", "double"),
    LapColumn("lapstarttime", "lap_start_time_sec", "double"),
    LapColumn("lapstartdate", "lap_start_date", "timestamp"),
    LapColumn("driver", "driver", "string"),
    LapColumn("drivernumber", "driver_number", "string"),
    LapColumn("team", "team", "string"),
    LapColumn("lapnumber", "lap_number", "int"),
    LapColumn("stint", "stint", "int"),
    LapColumn("position", "position", "int"),
    LapColumn("speedi1", "speed_trap_i1", "double"),
    LapColumn("speedi2", "speed_trap_i2", "double"),
    LapColumn("speedfl", "speed_trap_fl", "double"),
    LapColumn("speedst", "speed_trap_st", "double"),
    LapColumn("compound", "tyre_compound", "string"),
    LapColumn("tyrelife", "tyre_life_laps", "int"),
    LapColumn("freshtyre", "is_fresh_tyre", "boolean"),
    LapColumn("trackstatus", "track_status", "string"),
    LapColumn("ispersonalbest", "is_personal_best", "boolean"),
    LapColumn("deleted", "is_deleted", "boolean"),
    LapColumn("deletedreason", "deleted_reason", "string"),
    LapColumn("inferred", "is_inferred", "boolean"),
    LapColumn("isaccurate", "is_accurate", "boolean"),
    LapColumn("year", "year", "int"),
    LapColumn("round_number", "round_number", "int"),
    LapColumn("event_name", "event_name", "string"),
    LapColumn("session_type", "session_type", "string"),
    LapColumn("loaded_at", "loaded_at", "timestamp"),
)

RAW_LAPS: ColumnTypes = {column.raw_name: "string" for column in LAP_COLUMNS}
STAGED_LAPS: ColumnTypes = {column.name: column.type for column in LAP_COLUMNS}

# The loader sets these raw columns; all others come from the timing service.
LOADER_COLUMNS = ("year", "round_number", "event_name", "session_type", "loaded_at")
TIMING_COLUMNS = tuple(name for name in RAW_LAPS if name not in LOADER_COLUMNS)

# Every bigint timing column in the feed is a duration in microseconds.
FEED_LAPS: ColumnTypes = {
    "year": "int",
    "round_number": "bigint",
    "session_type": "string",
    **dict.fromkeys(TIMING_COLUMNS[: TIMING_COLUMNS.index("lapstartdate")], "bigint"),
    "lapstartdate": "timestamp",
    **dict.fromkeys(("driver", "drivernumber", "team"), "string"),
    **dict.fromkeys(
        ("lapnumber", "stint", "position", "speedi1", "speedi2", "speedfl", "speedst"),
        "double",
    ),
    "compound": "string",
    "tyrelife": "double",
    "freshtyre": "boolean",
    "trackstatus": "string",
    "ispersonalbest": "boolean",
    "deleted": "boolean",
    "deletedreason": "string",
    "inferred": "boolean",
    "isaccurate": "boolean",
}

ROUND_FILES: ColumnTypes = {
    "file_id": "bigint",
    "year": "int",
    "round_number": "bigint",
    "received_at": "timestamp",
    "content": "string",
}

ROUND_EXPORTS: ColumnTypes = {
    "export_id": "bigint",
    "year": "int",
    "round_number": "bigint",
    "content": "binary",
}

RACE_WEATHER: ColumnTypes = {
    "year": "int",
    "round_number": "bigint",
    "lap_number": "int",
    "is_raining": "boolean",
    "track_temp_c": "double",
}

RACE_CALENDAR: ColumnTypes = {
    "year": "int",
    "round_number": "bigint",
    "event_name": "string",
    "venue": "string",
    "event_date": "date",
}


def to_ddl(column_types: ColumnTypes) -> str:
    """Format the column names and types as a DDL column list."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def to_struct_type(column_types: ColumnTypes) -> StructType:
    """Convert the column names and types to a ``StructType`` in which every field is nullable."""
    return StructType.fromDDL(to_ddl(column_types))


def get_staged_schema(*names: str) -> ColumnTypes:
    """Return the schema of the given staging columns."""
    return {name: STAGED_LAPS[name] for name in names}
