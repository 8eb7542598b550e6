"""Tests for the fitted models: accuracy on held-out seasons, data leakage, and results on synthetic data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from lapforge.functions.laps import CLEAN_COLUMNS, COMPOUNDS, TYRE_COLUMNS, is_clean
from lapforge.learning import advice, forecasts, queries
from lapforge.learning.features import with_tyre_state
from lapforge.learning.wear import STINT_FEATURES, fit_tyre_model, stint_clusters
from lapforge.models.tables import SPEEDS
from lapforge.models.views import read_current_laps
from lapforge.schemas import ENTRY_KEY, LAP_KEY, STINT_KEY
from tests.comparing import assert_results_equal, defined, collect_dicts
from tests.rows import make_calendar, make_staged_laps

# Synthetic race parameters: seconds per lap of tyre age, per race lap, and per pit stop.
WEAR_SEC = 0.2
FUEL_SEC = -0.05
PIT_LOSS_SEC = 20.0
RACE_LAPS = 40


@pytest.fixture(scope="module")
def data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def truth(data) -> pd.DataFrame:
    """Return the latest laps from the reference SQL, sorted by lap key."""
    return (
        defined("latest_laps", data)
        .to_pandas()
        .sort_values(list(LAP_KEY), ignore_index=True)
    )


@pytest.fixture(scope="module")
def laps(spark, rough_data):
    return read_current_laps(
        spark, rough_data, *CLEAN_COLUMNS, *TYRE_COLUMNS, *SPEEDS, "position"
    )


def to_sorted_pandas(df, sort_columns) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def assert_has_cases(result: pd.DataFrame, expected: pd.DataFrame) -> None:
    pd.testing.assert_frame_equal(
        result[expected.columns], expected.reset_index(drop=True), check_dtype=False
    )


def in_test_seasons_after(lap_number: int):
    return (col("year") >= forecasts.FIRST_TEST_YEAR) & (col("lap_number") > lap_number)


def test_lap_time_forecast_beats_previous_lap_baseline(spark, data):
    clean_laps = (
        defined("clean_laps", data)
        .to_pandas()
        .sort_values(list(LAP_KEY))[[*LAP_KEY, "lap_time_sec"]]
    )
    clean_laps["baseline_sec"] = clean_laps.groupby(list(ENTRY_KEY))[
        "lap_time_sec"
    ].shift()
    result = to_sorted_pandas(queries.lap_time_forecast(spark, data), LAP_KEY)
    assert_has_cases(result, clean_laps[clean_laps["year"] >= 2026].dropna())
    mae = (
        result[["predicted_sec", "baseline_sec"]]
        .sub(result["lap_time_sec"], axis=0)
        .abs()
        .mean(skipna=False)
    )
    assert mae["predicted_sec"] <= 0.9 * mae["baseline_sec"]


def test_lap_time_forecast_does_not_leak_target_or_future_lap_times(laps):
    perturbed_time = col("lap_time_sec") + in_test_seasons_after(11).cast("int") * 7
    original_df, perturbed_df = (
        forecasts.lap_time_forecast(df).where("lap_number <= 12").drop("lap_time_sec")
        for df in (laps, laps.withColumn("lap_time_sec", perturbed_time))
    )
    assert_results_equal(perturbed_df, original_df)


def test_pit_stop_forecast_has_high_auc_and_calibrated_probabilities(
    spark, data, truth
):
    is_in_lap = truth["pit_in_time_sec"].notna()
    next_lap_labels = truth[list(LAP_KEY)].assign(
        lap_number=truth["lap_number"] - 1, pits_next_lap=is_in_lap
    )
    result = to_sorted_pandas(queries.pit_stop_forecast(spark, data), LAP_KEY)
    assert_has_cases(
        result, truth.loc[truth["year"] >= 2026, list(LAP_KEY)].merge(next_lap_labels)
    )
    labels = result["pits_next_lap"]
    probabilities = result["probability"]
    roc_auc = (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()
    assert probabilities.between(0, 1).all()
    assert roc_auc >= 0.8
    assert probabilities.mean() == pytest.approx(labels.mean(), rel=0.15)


def test_pit_stop_forecast_does_not_leak_future_laps(laps):
    full_df, truncated_df = (
        forecasts.pit_stop_forecast(df)
        for df in (laps, laps.where(~in_test_seasons_after(12)))
    )
    assert_results_equal(truncated_df, full_df.where("lap_number < 12"))


def test_compound_imputation_beats_majority_class_baseline(spark, data, truth):
    labelled = truth.assign(
        known_compound=truth["tyre_compound"].where(
            truth["tyre_compound"].isin(COMPOUNDS), None
        )
    )
    stints = labelled.groupby(list(STINT_KEY), as_index=False)["known_compound"].first()
    is_train = stints["known_compound"].notna() & (stints["year"] < 2026)
    result = to_sorted_pandas(queries.compound_imputation(spark, data), STINT_KEY)
    assert_has_cases(result, stints[~is_train])
    assert result["predicted_compound"].isin(COMPOUNDS).all()
    test_set = result.dropna()
    majority_class = stints.loc[is_train, "known_compound"].mode()[0]
    accuracy = (test_set["predicted_compound"] == test_set["known_compound"]).mean()
    assert accuracy >= (test_set["known_compound"] == majority_class).mean() + 0.15


def test_compound_imputation_does_not_leak_test_labels(laps):
    masked_df = laps.withColumn(
        "tyre_compound", when(col("year") < 2026, col("tyre_compound"))
    )
    assert_results_equal(
        *(
            forecasts.compound_imputation(df).drop("known_compound")
            for df in (masked_df, laps)
        )
    )


def test_finish_position_forecast_beats_lap_ten_baseline(spark, data, truth):
    tenth_laps = truth.loc[truth["lap_number"] == 10, [*ENTRY_KEY, "position"]].rename(
        columns={"position": "lap_10_position"}
    )
    last_laps = (
        truth.groupby(list(ENTRY_KEY))
        .tail(1)[[*ENTRY_KEY, "position"]]
        .rename(columns={"position": "finish_position"})
    )
    result = to_sorted_pandas(queries.finish_position_forecast(spark, data), ENTRY_KEY)
    assert_has_cases(
        result, tenth_laps[tenth_laps["year"] >= 2026].merge(last_laps).dropna()
    )
    errors = result[["predicted_position", "lap_10_position"]].sub(
        result["finish_position"], axis=0
    )
    rmse = np.sqrt((errors**2).mean())
    assert (result["predicted_position"] >= 1).all()
    assert rmse["predicted_position"] <= 0.95 * rmse["lap_10_position"]


def test_finish_position_forecast_uses_only_first_ten_laps(laps):
    filled_df = laps.fillna({"position": 1})
    full_df = filled_df
    truncated_df = filled_df.where(~in_test_seasons_after(10))
    assert_results_equal(
        *(
            forecasts.finish_position_forecast(df).drop("finish_position")
            for df in (truncated_df, full_df)
        )
    )


def test_stint_clusters_are_compact_and_converged(spark, data):
    trends = (
        defined("stint_degradation_trend", data)
        .to_pandas()
        .sort_values(list(STINT_KEY))
    )
    result = to_sorted_pandas(queries.stint_clusters(spark, data), STINT_KEY)
    assert_has_cases(
        result, trends.loc[trends["clean_laps"] >= 6, [*STINT_KEY, *STINT_FEATURES]]
    )
    features = result[list(STINT_FEATURES)]
    cluster_ids = result["cluster_id"]
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(cluster_ids).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), cluster_ids].sum()
        <= 0.6 * (points.to_numpy() ** 2).sum()
    )


def test_stint_clustering_tolerates_extreme_lap_time_outlier():
    time_with_outlier = when(
        (col("driver") == "20") & (col("lap_number") == 3), 1e308
    ).otherwise(col("lap_time_sec"))
    assert (
        stint_clusters(
            make_one_stop_race().withColumn("lap_time_sec", time_with_outlier)
        )
        .where("cluster_id >= 0")
        .count()
        == 26
    )


def make_one_stop_race():
    """Build staged laps for a traffic-free one-stop race, with each driver named after their pit stop lap."""
    laps = []
    for stop_lap in range(8, 33, 2):
        session_time = 1000.0 * stop_lap
        for lap in range(1, RACE_LAPS + 1):
            tyre_age = lap if lap <= stop_lap else lap - stop_lap
            lap_time = (
                90
                + WEAR_SEC * tyre_age
                + FUEL_SEC * lap
                + PIT_LOSS_SEC * (lap == stop_lap + 1)
            )
            laps.append(
                {
                    "driver": str(stop_lap),
                    "lap_number": lap,
                    "stint": 1 + (lap > stop_lap),
                    "tyre_life_laps": tyre_age,
                    "lap_time_sec": lap_time,
                    "session_time_sec": session_time + lap_time,
                    "pit_in_time_sec": (
                        session_time + lap_time if lap == stop_lap else None
                    ),
                    "pit_out_time_sec": (
                        session_time + PIT_LOSS_SEC if lap == stop_lap + 1 else None
                    ),
                }
            )
            session_time += lap_time
    return make_staged_laps(*laps)


def test_tyre_model_recovers_wear_and_fuel_coefficients():
    model = fit_tyre_model(with_tyre_state(make_one_stop_race()).where(is_clean()))
    assert (model.wear["SOFT"], model.per_race_lap) == pytest.approx(
        (WEAR_SEC, FUEL_SEC), abs=1e-3
    )


def test_pit_advice_recommends_halfway_stop_for_identical_compounds():
    stints = collect_dicts(
        advice.pit_window_advice(make_one_stop_race(), make_calendar(1)).where(
            "stint = 1"
        )
    )
    assert len(stints) == 13
    for stint in stints:
        assert stint["advised_stop_lap"] == RACE_LAPS / 2
        assert (stint["window_first_lap"], stint["window_last_lap"]) == (18, 22)
        lap_offset = stint["actual_stop_lap"] - RACE_LAPS / 2
        assert stint["expected_gain_sec"] == pytest.approx(
            WEAR_SEC * lap_offset**2, abs=0.1
        )


def test_pit_advice_covers_every_stint_with_non_negative_gain(spark, rough_data):
    stints = (
        defined("latest_laps", rough_data)
        .to_pandas()[list(STINT_KEY)]
        .dropna()
        .drop_duplicates()
    )
    result = to_sorted_pandas(queries.pit_window_advice(spark, rough_data), STINT_KEY)
    assert_has_cases(result, stints.sort_values(list(STINT_KEY)))
    assert (result["expected_gain_sec"] >= 0).all()
    stops = result.dropna(subset="advised_stop_lap")
    assert stops["advised_compound"].isin(COMPOUNDS).all()
    assert (
        stops["advised_stop_lap"]
        .between(stops["window_first_lap"], stops["window_last_lap"])
        .all()
    )
    assert (stops["advised_stop_lap"] >= stops["first_lap"]).all()
