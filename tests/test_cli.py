"""End-to-end CLI tests, from an empty warehouse to published reports."""

import inspect

import pytest

from lapforge import cli
from lapforge.models.tables import LATEST, RACE_SUMMARY, RAW, REVISION_HISTORY, STAGING
from lapforge.plans.reports import REPORTS
from lapforge.registry import discover_queries
from lapforge.streaming.tables import LEADERBOARD
from tests.comparing import assert_results_equal, defined, collect_tuples
from tests.rows import add_input_file, make_calendar, feed_laps, raw_laps


@pytest.fixture
def lapforge(warehouse, monkeypatch):
    """Return a CLI runner that uses the test's warehouse and Spark session."""
    monkeypatch.setattr(cli, "create_session", lambda: warehouse.spark)

    def run_cli(*args) -> int:
        return cli.main(
            [
                *map(str, args),
                "--warehouse",
                warehouse.location,
                "--prefix",
                warehouse.prefix,
            ]
        )

    return run_cli


@pytest.fixture
def small_data(tmp_path):
    add_input_file(
        tmp_path,
        "feed_laps",
        feed_laps(
            *({"lapnumber": float(lap)} for lap in range(1, 8)), {"round_number": 3}
        ),
    )
    add_input_file(tmp_path, "race_calendar", make_calendar(1, 2, 3))
    return tmp_path


def test_load_range_prints_round_statuses_and_five_row_preview(
    lapforge, warehouse, small_data, capsys
):
    command = (
        "load",
        "--data",
        small_data,
        "--year",
        2025,
        "--rounds",
        1,
        2,
        "--schema",
        "raw=landed",
    )
    assert lapforge(*command, "--catalog", "spark_catalog") == 0
    output = capsys.readouterr().out
    assert "loaded" in output and "unavailable" in output and "7 new rows" in output
    assert output.count("AAA") == 5
    assert warehouse.spark.table(f"{warehouse.prefix}landed.raw_laps").count() == 7

    assert lapforge(*command) == 0
    assert "0 new rows" in capsys.readouterr().out


def test_write_failure_returns_job_failed_exit_code(lapforge, small_data):
    (small_data / "warehouse").write_text("a file where the warehouse should be")
    assert lapforge("load", "--data", small_data) == cli.EXIT_JOB_FAILED


def test_year_option_requires_rounds(lapforge, small_data):
    with pytest.raises(SystemExit):
        lapforge("load", "--data", small_data, "--year", 2025)


def test_exit_code_reflects_data_test_results(lapforge, warehouse, small_data):
    assert lapforge("refresh", "--data", small_data) == 0
    assert lapforge("test", "--seasons", 2030) == cli.EXIT_DATA_TEST_FAILED
    assert collect_tuples(
        warehouse.table(RACE_SUMMARY).read(), "round_number", "total_laps"
    ) == [(1, 7), (3, 1)]


def test_malformed_value_fails_build_only_in_strict_mode(lapforge, warehouse):
    warehouse.table(RAW).append(raw_laps({"laptime": "DNF"}))
    assert lapforge("build", "--select", "stg", "--strict") == cli.EXIT_JOB_FAILED
    assert lapforge("build", "--select", "stg") == 0
    assert warehouse.table(STAGING).read().count() == 1


def test_published_reports_match_sql_definitions(lapforge, warehouse, rough_data):
    names = [
        "pit_stops",
        "season_standings",
        "dq_null_failures",
        "driver_season_summary",
        "feed_raw_reconciliation",
    ]
    assert lapforge("import-raw", f"{rough_data}/raw_laps.parquet") == 0
    for command in (
        ["build"],
        ["merge", "--history"],
        ["compact"],
        ["report", *names, "--data", rough_data],
    ):
        assert lapforge(*command) == 0
    for name in names:
        published = warehouse.spark.table(f"{warehouse.prefix}report.{name}").drop(
            "run_number", "run_input"
        )
        assert_results_equal(published, defined(name, rough_data))
    assert (
        warehouse.table(REVISION_HISTORY).read().count()
        > warehouse.table(LATEST).read().count()
    )


def test_loaded_races_can_be_reloaded(lapforge, warehouse, small_data, capsys):
    warehouse.table(RAW).append(
        raw_laps({}, {"round_number": "3"}, {"round_number": "3", "lapnumber": "2"})
    )
    assert (
        lapforge(
            "reload",
            "--data",
            small_data,
            "--year",
            2025,
            "--rounds",
            1,
            3,
            "--min-share",
            0.6,
        )
        == 0
    )
    assert "refused" in capsys.readouterr().out
    assert collect_tuples(
        warehouse.table(RACE_SUMMARY).read(), "round_number", "total_laps"
    ) == [(1, 7), (3, 2)]


def test_landing_directory_can_be_loaded(lapforge, warehouse, small_data):
    feed_laps({}, {"round_number": 9}).write.partitionBy(
        "year", "round_number"
    ).parquet(f"{small_data}/landing")
    assert lapforge("load-landing", small_data / "landing", "--data", small_data) == 0
    assert collect_tuples(warehouse.table(RAW).read(), "event_name") == [
        ("None",),
        ("Race 1",),
    ]


def test_deploy_accepts_only_supported_formats(lapforge, warehouse, tmp_path):
    raw_path = add_input_file(tmp_path, "raw_laps", raw_laps({}))
    assert (
        lapforge("deploy", "--format", "papyrus", "--raw", raw_path)
        == cli.EXIT_JOB_FAILED
    )
    assert lapforge("deploy", "--format", "orc", "--raw", raw_path) == 0
    assert (
        warehouse.spark.table(f"{warehouse.prefix}mart.mart_race_summary").count() == 1
    )


def test_stream_processes_available_data_and_terminates(
    lapforge, warehouse, small_data
):
    assert lapforge("stream", "leaderboard", "--data", small_data) == 0
    assert collect_tuples(
        warehouse.table(LEADERBOARD).read(), "round_number", "last_lap"
    ) == [(1, 7.0), (3, 1.0)]


def test_every_quality_analytics_and_ml_query_has_a_report():
    packages = ("lapforge.quality", "lapforge.analytics", "lapforge.learning")
    assert set(REPORTS) == {
        name
        for name, query in discover_queries().items()
        if query.__module__.startswith(packages)
    }
    for report in REPORTS.values():
        inspect.signature(report.compute).bind(*report.sources)
