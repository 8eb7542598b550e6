"""Builders for small test inputs. All drivers, teams, races and times are synthetic."""

from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lapforge.schemas import (
    FEED_LAPS,
    RACE_CALENDAR,
    RAW_LAPS,
    STAGED_LAPS,
    ColumnTypes,
)
from lapforge.sources.inputs import INPUT_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_RAW_DEFAULTS = dict.fromkeys(RAW_LAPS, "nan") | {
    "time": "100.0",
    "laptime": "90.0",
    "driver": "AAA",
    "team": "Alder",
    "lapnumber": "1.0",
    "stint": "1.0",
    "position": "1.0",
    "compound": "SOFT",
    "trackstatus": "1",
    "isaccurate": "True",
    "year": "2025",
    "round_number": "1",
    "event_name": "Opening Race",
    "session_type": "R",
    "loaded_at": "2025-03-02 10:00:00.000000+00:00",
}

_STAGED_DEFAULTS = {
    "session_time_sec": 100.0,
    "lap_time_sec": 90.0,
    "driver": "AAA",
    "team": "Alder",
    "lap_number": 1,
    "stint": 1,
    "position": 1,
    "tyre_compound": "SOFT",
    "track_status": "1",
    "is_accurate": True,
    "year": 2025,
    "round_number": 1,
    "event_name": "Opening Race",
    "session_type": "R",
    "loaded_at": datetime(2025, 3, 2, 10, tzinfo=UTC),
}

_FEED_DEFAULTS = {
    "year": 2025,
    "round_number": 1,
    "session_type": "R",
    "driver": "AAA",
    "lapnumber": 1.0,
}


def make_arrow_table(schema: ColumnTypes, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with null."""
    rows = list(rows)
    assert all(row.keys() <= schema.keys() for row in rows)
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def make_df(schema: ColumnTypes, rows: Iterable[dict | tuple]) -> DataFrame:
    """Build a DataFrame in the active session from dicts or from tuples in column order."""
    row_dicts = (
        row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows
    )
    return SparkSession.active().createDataFrame(make_arrow_table(schema, row_dicts))


def raw_laps(*overrides: dict) -> DataFrame:
    """Build one raw lap per argument, overriding the defaults with the given values."""
    return make_df(RAW_LAPS, (_RAW_DEFAULTS | override for override in overrides))


def make_staged_laps(*overrides: dict) -> DataFrame:
    """Build one staged lap per argument, overriding the clean-lap defaults with the given values."""
    return make_df(STAGED_LAPS, (_STAGED_DEFAULTS | override for override in overrides))


def feed_laps(*overrides: dict) -> DataFrame:
    """Build one feed race lap per argument, with all columns null except the key and the given values."""
    return make_df(FEED_LAPS, (_FEED_DEFAULTS | override for override in overrides))


def make_calendar(*round_numbers: int, year: int = 2025) -> DataFrame:
    """Build a race calendar for the given rounds, all at the same venue."""
    return make_df(
        RACE_CALENDAR,
        ((year, n, f"Race {n}", "Hill Park", date(year, 3, 1)) for n in round_numbers),
    )


def add_input_file(data_dir: Path, input_name: str, rows: DataFrame | pa.Table) -> Path:
    """Append a Parquet part file to the named input in the data directory and return its path."""
    assert input_name in INPUT_SCHEMAS
    folder = data_dir / f"{input_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"part-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(rows.toArrow() if isinstance(rows, DataFrame) else rows, path)
    return path
