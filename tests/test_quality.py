"""Tests for declarative data quality checks and audits on small datasets. The invalid values are synthetic."""

import unicodedata
from collections import Counter

from lapforge.models.tables import MODELS
from lapforge.quality import checks, laps, loads
from lapforge.quality.checks import AcceptedValues, TableChecks
from lapforge.quality.suite import standard_suite
from tests.comparing import collect_tuples
from tests.rows import raw_laps, make_staged_laps


def test_standard_suite_has_forty_checks_on_existing_columns():
    schemas = {model.name: model.layout for model in MODELS}
    check_counts = Counter()
    for table in standard_suite():
        check_counts.update(
            unique=1,
            not_null=len(table.not_null),
            accepted_values=len(table.accepted_values),
        )
        checked_columns = {
            *table.unique_key,
            *table.not_null,
            *(check.column for check in table.accepted_values),
        }
        assert checked_columns <= schemas[table.model].keys()
    assert check_counts == {"unique": 5, "not_null": 31, "accepted_values": 4}


def test_nulls_count_as_duplicates_and_pass_accepted_values():
    compounds = [None, None, "soft", "soft", "", "SOFT"]
    tables = {
        "laps": make_staged_laps(
            *({"tyre_compound": compound} for compound in compounds)
        )
    }
    compound_check = AcceptedValues("tyre_compound", ["SOFT"])
    suite = [
        TableChecks(
            "laps",
            ["tyre_compound"],
            not_null=["tyre_compound", "team"],
            accepted_values=[compound_check],
        )
    ]
    assert collect_tuples(
        checks.report(tables, suite), "check_name", "column_name", "failures", "passed"
    ) == [
        ("accepted_values", "tyre_compound", 2, False),
        ("not_null", "team", 0, True),
        ("not_null", "tyre_compound", 2, False),
        ("unique", "*", 2, False),
    ]


def test_accepted_values_check_applies_where_filter():
    rows = [
        {"position": 30},
        {"position": 30, "round_number": 2},
        {"position": 40, "is_accurate": None},
        {},
    ]
    suite = [
        TableChecks(
            "laps",
            ["driver"],
            accepted_values=[AcceptedValues("position", [1, 2], where="is_accurate")],
        )
    ]
    assert collect_tuples(
        checks.rejected_values({"laps": make_staged_laps(*rows)}, suite)
    ) == [("laps", "position", "30", 2, 2)]


def test_cast_profile_assigns_each_value_to_exactly_one_category():
    values = [None, "nan", " NaT ", "", " 91.2 ", "1:31.204"]
    profile = {
        name: counts
        for name, *counts in collect_tuples(
            loads.cast_profile(raw_laps(*({"time": t} for t in values)))
        )
    }
    assert profile["time"] == [1, 3, 1, 1]
    assert [sum(counts) for counts in profile.values()] == [len(values)] * 28


def test_sequence_gaps_end_at_last_recorded_lap():
    laps_df = make_staged_laps(*({"lap_number": number} for number in (-1, 3, 4, 4, 8)))
    assert collect_tuples(
        laps.sequence_gaps(laps_df), "first_missing_lap", "last_missing_lap"
    ) == [(1, 2), (5, 7)]


def test_team_spellings_normalise_case_whitespace_and_unicode_but_preserve_accents():
    canonical = "Équipe Une"
    teams = [
        canonical,
        canonical,
        unicodedata.normalize("NFD", canonical),
        " équipe  UNE ",
        "Equipe Une",
        "nan",
        None,
    ]
    spellings_df = laps.team_spellings(
        make_staged_laps(*({"team": team} for team in teams))
    )
    assert Counter(collect_tuples(spellings_df, "canonical_team", "spellings")) == {
        (canonical, 3): 3,
        ("Equipe Une", 1): 1,
    }
