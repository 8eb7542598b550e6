"""Test that approximate queries match exact results within their documented error bounds."""

import numpy as np
import pandas as pd

from lapforge.analytics import queries
from lapforge.definitions import render_definition
from lapforge.schemas import LAP_KEY
from tests.comparing import defined, collect_dicts, run_sql


def clean_laps_with_venue(definition_name: str, data_dir: str) -> pd.DataFrame:
    query = f"""
        SELECT {", ".join(LAP_KEY)}, venue, tyre_compound, lap_time_sec
        FROM ({render_definition(definition_name)}) JOIN race_calendar USING (year, round_number)
        WHERE venue IS NOT NULL AND lap_time_sec IS NOT NULL AND is_accurate
            AND NOT regexp_matches(track_status, '[2-7]') AND pit_in_time_sec IS NULL AND pit_out_time_sec IS NULL
    """
    return run_sql(query, data_dir).to_pandas()


def test_approx_quantiles_are_within_rank_error_bound(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    laps = clean_laps_with_venue("stg_laps", data_dir).fillna(
        {"tyre_compound": "unknown compound"}
    )
    groups = {
        key: group.to_numpy()
        for key, group in laps.groupby(["venue", "year", "tyre_compound"])[
            "lap_time_sec"
        ]
    }
    for row in collect_dicts(
        queries.approx_lap_time_quantiles(spark, data_dir).fillna("unknown compound")
    ):
        times = groups.pop((row["venue"], row["year"], row["tyre_compound"]))
        assert row["clean_laps"] == len(times)
        for percentile in (10, 50, 90, 99):
            estimate = row[f"p{percentile}_sec"]
            assert estimate in times
            assert (
                (times < estimate).mean() - 0.002
                <= percentile / 100
                <= (times <= estimate).mean() + 0.002
            )
    assert not groups


def test_approx_percentiles_are_within_tolerance_and_monotonic(spark, rough_data):
    exact = clean_laps_with_venue("latest_laps", rough_data)
    exact["share"] = exact.groupby("venue")["lap_time_sec"].rank(method="max", pct=True)
    approx = queries.approx_lap_percentiles(spark, rough_data).toArrow().to_pandas()
    joined = approx.merge(exact, validate="one_to_one").sort_values("lap_time_sec")
    assert len(joined) == len(approx) == len(exact)
    assert np.abs(joined["percentile"] - joined["share"]).max() <= 0.005
    assert joined.groupby("venue")["percentile"].is_monotonic_increasing.all()


def test_approx_distinct_counts_are_within_three_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    laps = (
        defined("staged_deliveries", data_dir)
        .select([*LAP_KEY, "loaded_at"])
        .to_pandas()
        .dropna()
    )
    laps["day"] = laps["loaded_at"].dt.date
    sorted_laps = laps.sort_values("day")
    lap_first_seen, driver_first_seen = (
        sorted_laps.drop_duplicates(key)["day"] for key in (list(LAP_KEY), "driver")
    )
    laps_by_day = dict(iter(laps.groupby("day")))
    for row in collect_dicts(queries.approx_distinct_laps(spark, data_dir)):
        daily_laps = laps_by_day.pop(row["load_date"])
        assert row["row_count"] == len(daily_laps)
        exact_counts = {
            "laps_loaded": len(daily_laps.drop_duplicates(list(LAP_KEY))),
            "laps_so_far": (lap_first_seen <= row["load_date"]).sum(),
            "drivers_so_far": (driver_first_seen <= row["load_date"]).sum(),
        }
        for name, count in exact_counts.items():
            assert abs(row[name] - count) <= 0.03 * count
    assert not laps_by_day
