"""Tests for each model layer's transformation rules on small lap datasets. The malformed values are synthetic."""

import re

import pytest

from lapforge.models import marts
from lapforge.models.current import (
    detect_lap_changes,
    latest_laps,
    get_latest_lap_values,
    build_revision_history,
)
from lapforge.models.enriched import enrich_laps, with_flags
from lapforge.models.staging import stage_laps, get_quarantined_rows
from lapforge.models.tables import (
    ENRICHED,
    RACE_PACE,
    RACE_SUMMARY,
    REVISION_HISTORY,
    STAGING,
    TYRE_STRATEGY,
)
from lapforge.schemas import LAP_KEY
from lapforge.sources.inputs import Inputs
from tests.comparing import (
    assert_results_equal,
    collect_single_row,
    get_physical_plan,
    collect_tuples,
)
from tests.rows import raw_laps, make_staged_laps


def make_stint(length: int) -> list[dict]:
    """Build a stint from out-lap to in-lap in which lap n takes 90 + n seconds."""
    laps = [{"lap_number": n, "lap_time_sec": 90.0 + n} for n in range(1, length + 1)]
    laps[0]["pit_out_time_sec"] = laps[-1]["pit_in_time_sec"] = 1.0
    return laps


def test_every_model_matches_its_table_schema():
    staged_df = stage_laps(raw_laps({}))
    enriched_df = enrich_laps(staged_df)
    model_dfs = {
        STAGING: staged_df,
        ENRICHED: enriched_df,
        RACE_PACE: marts.compute_race_pace(enriched_df),
        TYRE_STRATEGY: marts.tyre_strategy(enriched_df),
        RACE_SUMMARY: marts.race_summary(enriched_df),
        REVISION_HISTORY: build_revision_history(staged_df),
    }
    for spec, df in model_dfs.items():
        assert df.dtypes == list(spec.layout.items()), spec.name


def test_null_placeholders_are_column_specific():
    placeholders = ["", "None", "nan"]
    staged_df = stage_laps(
        raw_laps(
            *(
                {"team": text, "compound": text, "deletedreason": text}
                for text in placeholders
            )
        )
    )
    assert collect_tuples(staged_df, "team", "tyre_compound", "deleted_reason") == [
        ("", "", None),
        ("None", None, "None"),
        ("nan", None, None),
    ]


def test_quarantines_rows_with_invalid_race_key_or_load_timestamp():
    raw_df = raw_laps(
        {"laptime": "DNF"},
        {"year": "2025.0"},
        {"round_number": "", "loaded_at": "yesterday"},
    )
    assert collect_tuples(stage_laps(raw_df), "lap_time_sec") == [(None,)]
    assert collect_tuples(get_quarantined_rows(raw_df), "unreadable_columns") == [
        ("round_number,loaded_at",),
        ("year",),
    ]


@pytest.mark.parametrize(
    "column, text",
    [("laptime", "1:31.204"), ("tyrelife", "4294967295.0"), ("loaded_at", "NaT")],
)
def test_strict_staging_fails_on_unparseable_value(column, text):
    with pytest.raises(Exception, match=re.escape(f"Unreadable {column}: {text}")):
        stage_laps(raw_laps({}, {column: text}), strict=True).count()


def test_strict_staging_accepts_missing_values():
    raw_df = raw_laps(
        {
            "laptime": "None",
            "stint": None,
            "speedst": "",
            "time": "nan",
            "freshtyre": "1.0",
        }
    )
    assert_results_equal(stage_laps(raw_df, strict=True), stage_laps(raw_df))


def test_green_flag_excludes_track_status_codes_2_to_7():
    expected_by_status = {
        None: None,
        "": True,
        "1": True,
        "12": False,
        "671": False,
        "nan": True,
    }
    flagged_df = with_flags(
        make_staged_laps(*({"track_status": status} for status in expected_by_status))
    )
    assert (
        dict(collect_tuples(flagged_df, "track_status", "is_green_flag_lap"))
        == expected_by_status
    )


def test_stint_lap_numbering_sorts_nulls_first_and_groups_null_stints():
    laps = [(1, 2), (1, None), (1, 1), (2, 3), (None, 5), (None, 4)]
    enriched_df = enrich_laps(
        make_staged_laps(*({"stint": stint, "lap_number": lap} for stint, lap in laps))
    )
    assert dict(collect_tuples(enriched_df, "lap_number", "stint_lap_number")) == {
        None: 1,
        1: 2,
        2: 3,
        3: 1,
        4: 1,
        5: 2,
    }


def test_gap_to_fastest_lap_considers_all_laps_in_race():
    laps_df = make_staged_laps(
        {"driver": "A"},
        {"driver": "B", "lap_time_sec": 80.0, "is_accurate": False, "is_deleted": True},
        {"driver": "C", "lap_time_sec": None},
        {"driver": "D", "round_number": 2},
    )
    assert dict(
        collect_tuples(enrich_laps(laps_df), "driver", "gap_to_fastest_lap_sec")
    ) == {"A": 10, "B": 0, "C": None, "D": 0}


def test_race_pace_counts_only_clean_laps():
    excluded_laps = [
        {"track_status": "4"},
        {"track_status": None},
        {"is_accurate": None},
        {"pit_in_time_sec": 1.0},
    ]
    laps_df = make_staged_laps(
        {"lap_time_sec": 95.0},
        {"pit_out_time_sec": 1.0},
        {"lap_time_sec": None},
        *excluded_laps,
    )
    pace = collect_single_row(marts.compute_race_pace_from_staged(laps_df))
    assert (
        pace["total_green_flag_laps"],
        pace["median_lap_time_sec"],
        pace["lap_time_stddev"],
    ) == (1, 95, None)
    assert pace["avg_gap_to_fastest_lap_sec"] == 5


@pytest.mark.parametrize(
    "length, opening, closing", [(4, (2, 3), (2, 3)), (20, (2, 3), (16, 17, 18, 19))]
)
def test_stint_laps_are_numbered_before_filtering_out_pit_laps(
    length, opening, closing
):
    stint = collect_single_row(
        marts.tyre_strategy(enrich_laps(make_staged_laps(*make_stint(length))))
    )
    assert stint["stint_lap_count"] == length - 2
    assert stint["avg_first_3_laps_sec"] == 90 + sum(opening) / len(opening)
    assert stint["avg_last_3_laps_sec"] == 90 + sum(closing) / len(closing)


def test_null_stint_has_null_lap_count_and_degradation():
    stint = collect_single_row(
        marts.tyre_strategy(
            enrich_laps(
                make_staged_laps({"stint": None}, {"stint": None, "lap_number": 2})
            )
        )
    )
    assert (
        stint["stint_lap_count"],
        stint["avg_first_3_laps_sec"],
        stint["deg_first_to_last_sec"],
    ) == (None, 90, None)


def test_summary_positions_ignore_team_spelling_and_preserve_nulls():
    laps_df = make_staged_laps(
        {"lap_number": 1, "position": 9},
        {"lap_number": 2, "position": 4, "team": "alder"},
        {"lap_number": None, "position": 1},
        {"driver": "BBB", "position": 2},
        {"driver": "BBB", "lap_number": 2, "position": None},
        {"driver": None},
    )
    summary_df = marts.race_summary(with_flags(laps_df))
    assert collect_tuples(
        summary_df,
        "driver",
        "team",
        "start_position",
        "finish_position",
        "positions_gained",
    ) == [
        (None, "Alder", None, None, None),
        ("AAA", "Alder", 9, 4, 5),
        ("AAA", "alder", 9, 4, 5),
        ("BBB", "Alder", 2, None, None),
    ]


def test_compounds_used_is_empty_when_compound_is_null():
    assert (
        collect_single_row(
            marts.race_summary(with_flags(make_staged_laps({"tyre_compound": None})))
        )["compounds_used"]
        == []
    )


def test_race_summary_prunes_unused_raw_columns(spark, rough_data):
    plan = get_physical_plan(
        marts.race_summary(with_flags(stage_laps(Inputs(spark, rough_data).raw_laps())))
    )
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "laptime" in read_schema
    assert not re.search("speed|sector|deletedreason", read_schema)


def test_staging_codegen_stays_below_jit_method_size_limit(
    spark, rough_data, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    staged_df = stage_laps(Inputs(spark, rough_data).raw_laps())
    pace_df = marts.compute_race_pace_from_staged(staged_df)
    summary_df = marts.race_summary(with_flags(staged_df))
    for df in (staged_df, latest_laps(staged_df), pace_df, summary_df):
        assert (
            max(
                map(
                    int,
                    re.findall(
                        r"maxMethodCodeSize:(\d+)", get_physical_plan(df, "codegen")
                    ),
                )
            )
            < 8000
        )


def test_deduplication_keeps_entire_latest_row_and_breaks_ties_by_greatest_values():
    raw_df = raw_laps(
        {"laptime": "99.0"},
        {"laptime": "nan", "loaded_at": "2025-03-05"},
        {"lapnumber": "2", "time": "nan", "laptime": "80.0"},
        {"lapnumber": "2.0", "time": "999.0"},
        {"lapnumber": "2.0", "time": None},
        {"lapnumber": "nan"},
        {"driver": None},
    )
    assert collect_tuples(
        latest_laps(stage_laps(raw_df)), "lap_number", "lap_time_sec"
    ) == [(1, None), (2, 80)]


def test_deduplication_breaks_ties_on_unselected_columns():
    raw_df = raw_laps(
        {"sector1time": "30.0", "position": "9.0"},
        {"sector1time": "31.0", "position": "2.0"},
        {"lapnumber": "2.0", "time": "nan", "position": "3.0"},
        {"lapnumber": "2.0", "position": "4.0"},
        {"lapnumber": "2.0", "time": "nan", "position": "5.0", "loaded_at": "never"},
        {"lapnumber": "3.0", "loaded_at": "never"},
    )
    positions_df = get_latest_lap_values(raw_df, "position")
    assert collect_tuples(positions_df, "lap_number", "position") == [(1, 2), (2, 3)]
    assert_results_equal(
        positions_df, latest_laps(stage_laps(raw_df)).select(*LAP_KEY, "position")
    )


def test_change_detection_returns_only_new_or_more_recently_loaded_laps():
    current_df = latest_laps(
        stage_laps(raw_laps(*({"lapnumber": lap} for lap in "123")))
    )
    incoming_df = raw_laps(
        {"lapnumber": "1"},
        {"lapnumber": "2", "loaded_at": "2025-01-01", "laptime": "99.0"},
        {"lapnumber": "3", "loaded_at": "2025-04-01"},
        {"lapnumber": "4"},
    )
    changes_df = detect_lap_changes(stage_laps(incoming_df), current_df)
    assert collect_tuples(changes_df, "lap_number", "action") == [
        (3, "updated"),
        (4, "inserted"),
    ]


def test_reverting_to_earlier_values_creates_new_version():
    lap_times_by_day = {1: "90.0", 2: "90.0", 3: "91.0", 4: "90.0"}
    raw_df = raw_laps(
        *(
            {"loaded_at": f"2025-03-0{day}", "laptime": time}
            for day, time in lap_times_by_day.items()
        )
    )
    versions = collect_tuples(
        build_revision_history(stage_laps(raw_df)),
        "version_number",
        "lap_time_sec",
        "valid_from",
        "valid_to",
    )
    assert [
        (n, time, start.day, end and end.day) for n, time, start, end in versions
    ] == [
        (1, 90, 1, 3),
        (2, 91, 3, 4),
        (3, 90, 4, None),
    ]
