"""Tests for loading Parquet exports from a landing folder. Both the valid and corrupt exports are synthetic."""

import io
import logging
import re
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from lapforge.ingest.queries import ingest_landing_rounds
from lapforge.models.tables import RAW
from lapforge.plans.load import load_landing
from lapforge.schemas import RAW_LAPS, ROUND_EXPORTS
from lapforge.sources.landing import write_exports
from tests.comparing import collect_dicts, run_sql, collect_tuples
from tests.rows import make_calendar, make_df, raw_laps


def make_export(**columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def write_landing_files(folder, *files: tuple) -> str:
    """Write (export ID, round number, content) tuples as landing files and return the folder path."""
    write_exports(
        make_df(
            ROUND_EXPORTS,
            (
                (export_id, 2025, round_number, content)
                for export_id, round_number, content in files
            ),
        ),
        str(folder),
    )
    return str(folder)


def test_reads_each_file_with_its_own_schema(warehouse, tmp_path):
    durations = [timedelta(1, 91, 234001), timedelta(microseconds=-5), None]
    first = make_export(
        Weather=["dry"] * 3,
        LAPTIME=durations,
        Team=["Ash", None, "Ash"],
        Deleted=[None, True, False],
    )
    second = make_export(driver=["BBB"])
    folder = write_landing_files(
        tmp_path / "the team's exports",
        (1, 1, first),
        (2, 1, second),
        (3, 7, second),
        (4, 7, second),
    )
    assert (
        tmp_path / "the team's exports/year=2025/round_number=1/1.parquet"
    ).read_bytes() == first

    appended_df = load_landing(warehouse, folder, make_calendar(1))
    assert appended_df.dtypes == list(RAW_LAPS.items())
    assert collect_tuples(
        appended_df,
        "round_number",
        "laptime",
        "driver",
        "team",
        "deleted",
        "lapstartdate",
        "event_name",
    ) == [
        ("1", "-0.000005", "nan", "None", "True", "NaT", "Race 1"),
        ("1", "86491.234001", "nan", "Ash", "None", "NaT", "Race 1"),
        ("1", "nan", "BBB", "nan", "nan", "NaT", "Race 1"),
        ("1", "nan", "nan", "Ash", "False", "NaT", "Race 1"),
        *[("7", "nan", "BBB", "nan", "nan", "NaT", "None")] * 2,
    ]
    assert load_landing(warehouse, folder, make_calendar(1)).isEmpty()
    assert warehouse.table(RAW).last_run() == 1


def test_skips_round_with_corrupt_file_until_repaired(warehouse, tmp_path, caplog):
    warehouse = replace(warehouse, seeds={RAW: raw_laps({})})
    valid = make_export(driver=["AAA"])
    empty = make_export(driver=pa.array([], pa.string()))
    files = [
        (1, valid[:-9]),
        (2, valid),
        (2, valid[:-9]),
        (3, valid),
        (3, None),
        (4, None),
        (5, valid),
        (5, empty),
    ]
    folder = write_landing_files(
        tmp_path / "landing",
        *((export_id, *file) for export_id, file in enumerate(files))
    )
    with caplog.at_level(logging.WARNING):
        assert collect_tuples(
            load_landing(warehouse, folder, make_calendar(1)), "round_number"
        ) == [("5",)]
    assert sorted(re.findall(r"Round (\d) of 2025 is unreadable", caplog.text)) == [
        "2",
        "3",
        "4",
    ]

    write_landing_files(folder, (2, 2, valid))
    assert (
        collect_tuples(
            load_landing(warehouse, folder, make_calendar(1)), "round_number"
        )
        == [("2",)] * 2
    )


def test_landing_ingestion_matches_per_file_pyarrow_reads(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    pending_exports_sql = """
        SELECT * FROM round_exports AS e
        ANTI JOIN raw_laps AS r ON r.year = e.year::VARCHAR AND r.round_number = e.round_number::VARCHAR
    """
    laps_by_race = defaultdict(list)
    unreadable_races = set()
    for file in collect_dicts(run_sql(pending_exports_sql, data_dir)):
        race_key = str(file["year"]), str(file["round_number"])
        try:
            table = pq.read_table(io.BytesIO(file["content"] or b""))
        except pa.ArrowException:
            unreadable_races.add(race_key)
        else:
            laps_by_race[race_key] += table.rename_columns(
                [name.lower() for name in table.column_names]
            ).to_pylist()
    expected = Counter(
        (
            *race_key,
            str(lap.get("team", "nan")),
            str(lap.get("deleted", "nan")),
            lap.get("laptime"),
        )
        for race_key in laps_by_race.keys() - unreadable_races
        for lap in laps_by_race[race_key]
    )
    appended_rows = collect_tuples(
        ingest_landing_rounds(spark, data_dir),
        "year",
        "round_number",
        "team",
        "deleted",
        "laptime",
    )
    assert unreadable_races
    assert (
        Counter(
            (*row, None if lap_time == "nan" else timedelta(seconds=float(lap_time)))
            for *row, lap_time in appended_rows
        )
        == expected
    )
