"""Tests for the load jobs. The malformed CSV lines and corrupt files are synthetic."""

import csv
import logging
import re
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from lapforge.ingest import queries
from lapforge.models.tables import RAW, REJECTED_LINES
from lapforge.plans import load
from lapforge.schemas import FEED_LAPS, RAW_LAPS, ROUND_FILES, TIMING_COLUMNS
from lapforge.sources.landing import read_landing
from tests.comparing import (
    assert_results_equal,
    defined,
    collect_dicts,
    run_sql,
    collect_tuples,
)
from tests.failures import stopped_at
from tests.rows import add_input_file, make_calendar, feed_laps, make_df, raw_laps


def files(*rows: tuple):
    """Build a round files DataFrame from (file ID, round number, day received, content) tuples."""
    records = (
        (file_id, 2025, round_number, datetime(2025, 3, day, tzinfo=UTC), text)
        for file_id, round_number, day, text in rows
    )
    return make_df(ROUND_FILES, records)


def test_ingests_new_rounds_as_strings_with_single_load_timestamp(spark, rough_data):
    started_at = datetime.now(UTC)
    appended_df = queries.ingest_new_rounds(spark, rough_data)
    assert appended_df.columns == list(RAW_LAPS)
    assert_results_equal(
        appended_df.drop("loaded_at"), defined("new_round_rows", rough_data)
    )
    ((loaded_at,),) = set(collect_tuples(appended_df, "loaded_at"))
    assert loaded_at.endswith("+00:00")
    assert started_at <= datetime.fromisoformat(loaded_at) <= datetime.now(UTC)


def test_load_creates_missing_raw_table_and_is_idempotent(warehouse, tmp_path):
    feed_df = feed_laps(
        {},
        {},
        {"session_type": "Q"},
        {"round_number": 2, "session_type": "S"},
        {"round_number": 9},
    )
    assert (
        collect_tuples(
            load.load_new_rounds(warehouse, feed_df, make_calendar(1, 2, 3)),
            "event_name",
        )
        == [("Race 1",)] * 2
    )
    written_paths = set(tmp_path.rglob("*"))
    assert load.load_new_rounds(warehouse, feed_df, make_calendar(1, 2, 3)).count() == 0
    assert set(tmp_path.rglob("*")) == written_paths


def test_only_canonical_integer_strings_mark_round_as_loaded(warehouse):
    warehouse = replace(
        warehouse,
        seeds={RAW: raw_laps({}, {"round_number": "2.0"}, {"round_number": "03"})},
    )
    feed_df = feed_laps(*({"round_number": number} for number in (1, 2, 3)))
    assert collect_tuples(
        load.load_new_rounds(warehouse, feed_df, make_calendar(1, 2, 3)), "round_number"
    ) == [("2",), ("3",)]


def test_load_fails_on_corrupt_raw_table(warehouse, tmp_path):
    warehouse.table(RAW).append(raw_laps({}))
    for path in tmp_path.rglob("part-*.parquet"):
        path.write_bytes(b"not parquet at all")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load.load_new_rounds(warehouse, feed_laps({}), make_calendar(1))
    assert warehouse.table(RAW).last_run() == 1


def test_range_load_reports_each_requested_round_and_ignores_others(warehouse, caplog):
    warehouse = replace(warehouse, seeds={RAW: raw_laps({})})
    feed_df = feed_laps({}, *({"round_number": number} for number in (2, 2, 4, 5)))
    with caplog.at_level(logging.WARNING):
        report_df, appended_df = load.load_round_range(
            warehouse, feed_df, make_calendar(1, 2, 3, 5), 2025, 1, 4
        )
    assert collect_tuples(report_df) == [
        (2025, 1, "Race 1", "skipped", 0, 1),
        (2025, 2, "Race 2", "loaded", 2, 2),
        (2025, 3, "Race 3", "unavailable", 0, 0),
        (2025, 4, None, "unavailable", 0, 0),
    ]
    assert appended_df.count() == 2
    assert sorted(re.findall(r"Round (\d) of 2025 is not available", caplog.text)) == [
        "3",
        "4",
    ]


def test_resume_appends_only_missing_laps_of_partially_loaded_rounds(warehouse):
    warehouse = replace(warehouse, seeds={RAW: raw_laps({}, {"lapnumber": "7.0"})})
    second_lap = {"lapnumber": 2.0}
    feed_df = feed_laps(
        {"laptime": 1},
        second_lap,
        second_lap,
        {"driver": "BBB"},
        {"driver": None},
        {"round_number": 2},
    )
    assert collect_tuples(
        load.resume_rounds(warehouse, feed_df, make_calendar(1, 2))
    ) == [(2025, 1, 2, 4, 3, 2)]
    assert collect_tuples(
        load.resume_rounds(warehouse, feed_df, make_calendar(1, 2))
    ) == [(2025, 1, 4, 4, 0, 0)]
    assert (warehouse.table(RAW).last_run(), warehouse.table(RAW).read().count()) == (
        1,
        5,
    )


def test_parses_each_file_with_its_own_header(warehouse):
    files_df = files(
        (1, 1, 1, "driver\nOLD"),
        (2, 1, 2, "driver\nTIED"),
        (
            3,
            1,
            2,
            '\r\nLapTime,extra,"DRIVER",driver\r\n91.2,x,"A,""B""",second\r\n\r\n,x,C,second',
        ),
        (4, 7, 1, "driver,lapstartdate\nD,2025-03-01\nD,2025-03-01\n"),
        (5, 8, 1, None),
        (6, 9, 1, "driver,laptime"),
    )
    appended_df = load.load_round_files(warehouse, files_df, make_calendar(1))
    assert collect_tuples(
        appended_df,
        "driver",
        "laptime",
        "lapstartdate",
        "team",
        "round_number",
        "event_name",
    ) == [
        ('A,"B"', "91.2", "NaT", "nan", "1", "Race 1"),
        ("C", "", "NaT", "nan", "1", "Race 1"),
        *[("D", "nan", "2025-03-01", "nan", "7", "None")] * 2,
    ]


def test_quarantines_malformed_lines_exactly_once_across_restart(warehouse):
    files_df = files(
        (1, 1, 1, 'driver,laptime\nA,1\nB\nC,1,2\n"D,1'), (2, 2, 1, 'dri"ver\nE')
    )
    with stopped_at(RAW):
        load.load_round_files(warehouse, files_df, make_calendar(1))
    assert collect_tuples(
        load.load_round_files(warehouse, files_df, make_calendar(1)), "driver"
    ) == [("A",)]
    assert load.load_round_files(warehouse, files_df, make_calendar(1)).count() == 0
    assert collect_tuples(warehouse.table(REJECTED_LINES).read()) == [
        (1, 3, "field_count", "B"),
        (1, 4, "field_count", "C,1,2"),
        (1, 5, "broken_quoting", '"D,1'),
        (2, 2, "broken_header", "E"),
    ]


def read_with_csv_module(content: str) -> tuple[list[tuple], list[str]]:
    """Parse one file with the csv module and return its accepted rows and rejected lines."""
    header, *lines = filter(None, re.split(r"\r?\n", content))
    column_names = [name.lower() for name in next(csv.reader([header]))]
    defaults = dict.fromkeys(TIMING_COLUMNS, "nan") | {"lapstartdate": "NaT"}
    accepted, rejected = [], []
    for line in lines:
        try:
            values = next(csv.reader([line], strict=True))
        except csv.Error:
            values = []
        if len(values) == len(column_names):
            row = defaults | dict(reversed(list(zip(column_names, values))))
            accepted.append(tuple(row[name] for name in TIMING_COLUMNS))
        else:
            rejected.append(line)
    return accepted, rejected


def test_round_file_ingestion_matches_csv_module(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    latest_pending_files_sql = """
        SELECT * FROM round_files AS f
        ANTI JOIN raw_laps AS r ON r.year = f.year::VARCHAR AND r.round_number = f.round_number::VARCHAR
        QUALIFY row_number() OVER (PARTITION BY f.year, f.round_number ORDER BY received_at DESC, file_id DESC) = 1
    """
    expected_rows = Counter()
    expected_rejects = Counter()
    for file in collect_dicts(run_sql(latest_pending_files_sql, data_dir)):
        accepted, rejected = (
            read_with_csv_module(file["content"]) if file["content"] else ([], [])
        )
        expected_rows.update(
            (str(file["year"]), str(file["round_number"]), *row) for row in accepted
        )
        expected_rejects.update((file["file_id"], line) for line in rejected)
    assert expected_rows and expected_rejects
    assert (
        Counter(
            collect_tuples(
                queries.ingest_round_files(spark, data_dir),
                "year",
                "round_number",
                *TIMING_COLUMNS,
            )
        )
        == expected_rows
    )
    assert (
        Counter(
            collect_tuples(
                queries.rejected_file_lines(spark, data_dir), "file_id", "line"
            )
        )
        == expected_rejects
    )


def test_archive_import_is_idempotent(warehouse, tmp_path):
    archive_path = add_input_file(tmp_path, "raw_laps", raw_laps({}, {"driver": "BBB"}))
    assert_results_equal(
        load.import_raw_laps(warehouse, str(archive_path)), pq.read_table(archive_path)
    )
    assert load.import_raw_laps(warehouse, f"file:{archive_path}").count() == 0


def test_aligns_landing_columns_by_name_and_converts_types(spark, warehouse, tmp_path):
    exports = {
        1: (
            "Driver string, LapTime interval day to second, Weather string",
            ("AAA", timedelta(1, 91, 234000), "dry"),
        ),
        2: (
            "LapStartDate timestamp_ntz, Driver string",
            (datetime(2025, 3, 9, 2, 30), "BBB"),
        ),
    }
    for round_number, (schema, row) in exports.items():
        spark.createDataFrame([row], schema).write.parquet(
            f"{tmp_path}/landing/year=2025/round_number={round_number}"
        )
    feed_df = read_landing(spark, f"{tmp_path}/landing")
    assert feed_df.dtypes == list(FEED_LAPS.items())
    assert collect_tuples(
        load.load_new_rounds(warehouse, feed_df, make_calendar(1, 2)),
        "driver",
        "laptime",
        "lapstartdate",
    ) == [
        ("AAA", "86491.234", "NaT"),
        ("BBB", "nan", "2025-03-09 02:30:00.000"),
    ]
