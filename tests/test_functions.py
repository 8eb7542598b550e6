"""Value-level tests for parsing, formatting and CSV splitting. The malformed strings are synthetic."""

import csv
import io
import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from lapforge.functions import clock, csv_lines, formatting, parsing
from tests.comparing import to_arrow
from tests.rows import make_df

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


def apply_to_values(column_fn, data_type: str, values) -> list:
    df = make_df({"value": data_type}, ((value,) for value in values))
    return to_arrow(df.select(column_fn(col("value")))).column(0).to_pylist()


def assert_maps(column_fn, data_type: str, cases: dict) -> None:
    assert dict(zip(cases, apply_to_values(column_fn, data_type, cases))) == cases


def test_parses_only_finite_well_formed_decimals():
    valid_cases = {
        "91.234": 91.234,
        " 91.2 ": 91.2,
        "-1.5e2": -150.0,
        "+.5": 0.5,
        "7.": 7.0,
        "12": 12.0,
    }
    invalid_inputs = [
        "nan",
        "NaN",
        "None",
        "",
        " ",
        "1:31.204",
        "91,204",
        "301.0 km/h",
        "1d",
        "1f",
        "0x1p3",
        "1 2",
        "--1",
    ]
    assert_maps(
        parsing.decimal,
        "string",
        valid_cases
        | dict.fromkeys([*invalid_inputs, "inf", "Infinity", "1e999", None]),
    )


def test_parses_only_nan_literal_as_nan():
    values = apply_to_values(
        parsing.decimal_or_nan, "string", ["nan", " NaN ", "NaT", "", "inf", "5"]
    )
    assert [math.isnan(value) for value in values[:2]] == [True, True]
    assert values[2:] == [None, None, None, 5.0]


def test_truncates_decimals_toward_zero_within_int32_range():
    cases = {"12.0": 12, "3.7": 3, "-3.7": -3, "1e2": 100, "2147483647.9": 2147483647}
    assert_maps(
        parsing.truncated_decimal,
        "string",
        cases | dict.fromkeys(["4294967295.0", "NaN", "1e999", ""]),
    )


def test_integer_parsing_rejects_decimals_and_overflow():
    assert_maps(
        parsing.integer,
        "string",
        {"2025": 2025, " 7 ": 7, "2025.0": None, "nan": None, "3000000000": None},
    )


def test_parses_booleans():
    cases = dict.fromkeys(["True", "t", " YES ", "y", "1"], True) | dict.fromkeys(
        ["False", "F", "no", "n", "0"], False
    )
    assert_maps(
        parsing.boolean,
        "string",
        cases | dict.fromkeys(["1.0", "nan", "None", "", None]),
    )


def test_parses_iso_timestamps_as_utc_unless_offset_is_given():
    cases = {
        "2025-04-11 08:33:02.003": datetime(2025, 4, 11, 8, 33, 2, 3000),
        "2025-04-16 19:42:57.450268+00:00": datetime(2025, 4, 16, 19, 42, 57, 450268),
        " 2025-04-11T08:33:02Z ": datetime(2025, 4, 11, 8, 33, 2),
        "2025-04-11 08:33:02-02:30": datetime(2025, 4, 11, 11, 3, 2),
        "2025-04-11 08:33+02": datetime(2025, 4, 11, 6, 33),
        "2025-04-11": datetime(2025, 4, 11),
        # This time falls in a daylight saving gap in the session time zone.
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid_inputs = [
        "NaT",
        "",
        "2025",
        "2025-02-30 10:00:00",
        "2025-04-11 25:00:00",
        "11/04/2025",
        "08:33:02",
        None,
    ]
    assert_maps(parsing.timestamp, "string", cases | dict.fromkeys(invalid_inputs))


def test_formats_durations_as_exact_seconds():
    cases = {
        91_200_000: "91.2",
        12_000_000: "12.0",
        100_000_000: "100.0",
        0: "0.0",
        1: "0.000001",
        -500: "-0.0005",
    }
    assert_maps(
        formatting.seconds,
        "bigint",
        cases | {2**63 - 1: "9223372036854.775807", None: "nan"},
    )


def test_formats_null_and_non_finite_doubles_as_nan_or_inf():
    values = [None, math.nan, math.inf, -math.inf]
    assert apply_to_values(formatting.decimal, "double", values) == [
        "nan",
        "nan",
        "inf",
        "-inf",
    ]


def test_formats_doubles_in_shortest_positional_notation():
    values = [
        0.0,
        12.0,
        301.5,
        -3.7,
        1e-5,
        1.5e-9,
        1e7,
        4294967295.0,
        123456789.125,
        1e16,
        2e23,
        -1.25e30,
        1e300,
    ]
    assert apply_to_values(formatting.decimal, "double", values) == [
        np.format_float_positional(v, trim="0") for v in values
    ]


@few_examples
@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False), min_size=50, max_size=100
    )
)
def test_doubles_round_trip_through_formatting_and_parsing(values):
    assert (
        apply_to_values(
            lambda value: parsing.decimal(formatting.decimal(value)), "double", values
        )
        == values
    )


def test_formats_timestamps_booleans_and_strings_with_null_placeholders():
    timestamps = [
        datetime(2025, 4, 11, 8, 33, 2, micros, tzinfo=UTC)
        for micros in (0, 500_000, 3999)
    ]
    assert apply_to_values(formatting.timestamp, "timestamp", [*timestamps, None]) == [
        "2025-04-11 08:33:02.000",
        "2025-04-11 08:33:02.500",
        "2025-04-11 08:33:02.003",
        "NaT",
    ]
    assert_maps(
        formatting.boolean, "boolean", {True: "True", False: "False", None: "None"}
    )
    assert_maps(formatting.text, "string", {"": "", " x ": " x ", None: "None"})


def test_milliseconds_round_half_away_from_zero():
    values = [91.2344, 0.0625, -0.0625, math.nan, 1e300, None]
    assert apply_to_values(clock.whole_milliseconds, "double", values) == [
        91234,
        63,
        -63,
        None,
        None,
        None,
    ]


def test_extracts_dates_in_utc():
    timestamps = [
        datetime(2025, 1, 1, 0, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=UTC),
    ]
    assert apply_to_values(clock.utc_date, "timestamp", timestamps) == [
        date(2025, 1, 1),
        date(1969, 12, 31),
    ]


def csv_values(line):
    return transform(csv_lines.split_fields(line), csv_lines.unquoted)


@few_examples
@given(
    st.lists(
        st.lists(st.text('aé ,"', max_size=5), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_lines_round_trip(rows, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    assert apply_to_values(csv_values, "string", buffer.getvalue().splitlines()) == rows


@pytest.mark.parametrize("line", ['a,"b', 'a,b"c', '"a"b,c', '"a"",b'])
def test_malformed_csv_quoting_returns_null(line):
    assert apply_to_values(csv_values, "string", [line]) == [None]


def test_parses_long_quoted_field_without_truncation():
    long_field = 'said "no", ' * 20_000
    assert apply_to_values(
        csv_values, "string", ['x,"' + long_field.replace('"', '""') + '"']
    ) == [["x", long_field]]
