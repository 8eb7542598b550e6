"""Test driver ratings and teammate groups against dense, single-machine reference solutions."""

import random
from collections import defaultdict
from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, format_string, lit, sequence

from lapforge.analytics.order import race_classification
from lapforge.learning import effects, queries, rosters, strength
from lapforge.schemas import ENTRY_KEY, LAP_KEY, RACE_KEY
from tests.comparing import defined, collect_dicts, collect_tuples
from tests.rows import make_staged_laps


def get_teammate_matchups(classification: list[dict]) -> list[tuple[str, str]]:
    """Return a (winner, loser) tuple for every pair of teammates in each race."""
    rows_by_roster = defaultdict(list)
    for row in classification:
        if row["team"] not in (None, "", "nan", "None"):
            rows_by_roster[row["year"], row["round_number"], row["team"]].append(row)
    pairs = (
        pair for roster in rows_by_roster.values() for pair in permutations(roster, 2)
    )
    return [
        (first["driver"], second["driver"])
        for first, second in pairs
        if first["place"] < second["place"]
    ]


def assert_strengths_match_newton(result_df, matchups: list[tuple[str, str]]) -> None:
    """Assert that the strength ratings match those from Newton's method with the full Hessian."""
    drivers = sorted({driver for matchup in matchups for driver in matchup})
    design = np.array(
        [
            [(driver == winner) - (driver == loser) for driver in drivers]
            for winner, loser in matchups
        ]
    )
    ratings = np.zeros(len(drivers))
    for _ in range(50):
        upset_prob = 1 / (1 + np.exp(design @ ratings))
        hessian = design.T @ (
            design * (upset_prob * (1 - upset_prob))[:, None]
        ) + np.eye(len(drivers))
        ratings -= np.linalg.solve(hessian, ratings - design.T @ upset_prob)
    rows = collect_tuples(result_df, "driver", "contests", "wins", "strength")
    assert [row[:3] for row in rows] == list(
        zip(drivers, (design != 0).sum(axis=0), (design > 0).sum(axis=0))
    )
    assert np.allclose([row[3] for row in rows], np.exp(ratings), rtol=1e-7)


def assert_pace_factors_match_least_squares(
    result_df, clean_laps: pd.DataFrame
) -> None:
    """Assert that the pace factors match a regularised least-squares fit on one-hot encoded drivers and races."""
    times = (
        clean_laps[clean_laps["lap_time_sec"] > 0]
        .groupby(list(ENTRY_KEY))["lap_time_sec"]
        .agg(["median", "size"])
    )
    entries = times[times["size"] >= 5].reset_index()
    drivers = pd.get_dummies(entries["driver"])
    races = pd.get_dummies(entries.groupby(list(RACE_KEY)).ngroup())
    num_drivers = drivers.shape[1]
    design = np.block(
        [
            [drivers.to_numpy(float), races.to_numpy(float)],
            [np.eye(num_drivers, num_drivers + races.shape[1])],
        ]
    )
    driver_effects = np.linalg.lstsq(
        design, np.append(np.log(entries["median"]), np.zeros(num_drivers))
    )[0][:num_drivers]
    rows = collect_tuples(result_df, "driver", "races", "pace_factor")
    assert [row[:2] for row in rows] == list(drivers.sum().items())
    assert np.allclose([row[2] for row in rows], np.exp(driver_effects), rtol=1e-8)


@pytest.fixture(scope="module")
def crowded_laps():
    """Return laps for races in which most drivers share one team name, producing a large roster."""
    rng = random.Random(3)
    laps = [{"driver": "alone", "team": "nan"}]
    for race in (1, 2, 3):
        for i, driver in enumerate(rng.sample(range(50), rosters.MAX_SMALL_ROSTER + 8)):
            entry = {
                "round_number": race,
                "driver": f"D{driver}",
                "session_time_sec": rng.random(),
            }
            laps.append(entry | {"team": f"Team {i // 2}" if i < 6 else "Privateer"})
    return make_staged_laps(*laps)


def test_strengths_minimise_regularised_loss(spark, rough_data):
    matchups = get_teammate_matchups(
        collect_dicts(defined("race_classification", rough_data))
    )
    assert_strengths_match_newton(
        queries.driver_strength_ratings(spark, rough_data), matchups
    )


def test_large_roster_ratings_match_full_pairwise_solution(crowded_laps):
    matchups = get_teammate_matchups(collect_dicts(race_classification(crowded_laps)))
    assert_strengths_match_newton(strength.strength_ratings(crowded_laps), matchups)


def test_ratings_converge_for_very_large_rosters():
    roster_sizes = {1: 20_000, 2: 50_000}
    races_df = make_staged_laps(
        *(
            {"round_number": race, "position": size}
            for race, size in roster_sizes.items()
        )
    )
    entries_df = races_df.withColumn(
        "place", explode(sequence(lit(1), "position"))
    ).repartition(8)
    laps_df = entries_df.withColumns(
        {
            "driver": format_string("%d-%05d", "round_number", "place"),
            "session_time_sec": col("place") * 1.0,
        }
    )
    result = strength.strength_ratings(laps_df).orderBy("driver").toPandas()
    for race, size in roster_sizes.items():
        ratings = np.log(
            result[result["driver"].str.startswith(f"{race}-")]["strength"].to_numpy()
        )
        assert len(ratings) == size
        assert ratings.mean() == pytest.approx(0, abs=1e-8)
        for place in range(0, size, 499):
            expected_wins = (1 / (1 + np.exp(ratings - ratings[place]))).sum() - 0.5
            assert expected_wins + ratings[place] == pytest.approx(
                size - 1 - place, abs=1e-5
            )


def test_counts_teammates_across_varying_large_rosters():
    rng = random.Random(5)
    race_rosters = [rng.sample(range(1200), 300) for _ in range(12)]
    laps_df = make_staged_laps(
        *(
            {"round_number": race, "driver": str(driver)}
            for race, roster in enumerate(race_rosters)
            for driver in roster
        )
    )
    teammates = defaultdict(set)
    for roster in race_rosters:
        for driver in roster:
            teammates[str(driver)].update(roster)
    teammate_counts = dict(
        collect_tuples(rosters.teammate_groups(laps_df), "driver", "teammates")
    )
    assert teammate_counts == {
        driver: len(members) - 1 for driver, members in teammates.items()
    }


def test_deduplicates_teammates_across_overlapping_large_rosters(crowded_laps):
    teammates = defaultdict(set, alone=set())
    for winner, loser in get_teammate_matchups(
        collect_dicts(race_classification(crowded_laps))
    ):
        teammates[winner].add(loser)
        teammates[loser].add(winner)
    groups = rosters.teammate_groups(crowded_laps).toArrow()
    assert dict(collect_tuples(groups, "driver", "teammates")) == {
        driver: len(others) for driver, others in teammates.items()
    }
    assert set(collect_tuples(groups, "group_driver", "group_size")) == {
        (min(teammates), len(teammates) - 1),
        ("alone", 1),
    }


def test_pace_factors_minimise_regularised_loss(spark, rough_data):
    clean_laps = defined("clean_laps", rough_data).to_pandas()
    assert_pace_factors_match_least_squares(
        queries.driver_pace_effects(spark, rough_data), clean_laps
    )


def test_pace_factors_handle_disconnected_driver_groups():
    rng = random.Random(4)
    entries = [
        (race, f"D{driver}") for race in range(4) for driver in rng.sample(range(9), 6)
    ]
    laps = [
        dict(zip(LAP_KEY, (2025, race, driver, lap)), lap_time_sec=rng.uniform(80, 99))
        for race, driver in [*entries, (9, "X"), (9, "Y")]
        for lap in range(5)
    ]
    assert_pace_factors_match_least_squares(
        effects.pace_effects(make_staged_laps(*laps)), pd.DataFrame(laps)
    )
