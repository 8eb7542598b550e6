"""Tests for the tyre model and pit advice, using synthetic races whose optimal strategy can be computed by hand."""

import pytest
from pyspark.sql.functions import col

from lapforge.functions.laps import is_clean
from lapforge.learning.advice import pit_window_advice
from lapforge.learning.features import with_tyre_state
from lapforge.learning.wear import fit_tyre_model
from tests.comparing import collect_dicts, collect_tuples
from tests.rows import make_calendar, make_staged_laps

# Per compound: (offset from base pace in seconds, wear in seconds per lap of tyre age).
TYRES = {"SOFT": (0.0, 0.2), "HARD": (0.3, 0.1)}
FUEL_SEC = -0.05
PIT_LOSS_SEC = 20.0
CAUTION_PIT_LOSS_SEC = 8.0
TRAFFIC_SEC = 2.0
CAUTION_RACE, CAUTION_LAPS = 2, (17, 18)


def make_driver_laps(driver, start_time, *stints, race=1, delay=lambda lap: 0.0):
    """Generate a driver's laps from a starting session time and stints given as (compound, lap count)."""
    laps = []
    session_time = float(start_time)
    total_laps = sum(length for _, length in stints)
    for stint, (compound, length) in enumerate(stints, 1):
        offset, wear = TYRES.get(compound, (0, 0))
        for age in range(1, length + 1):
            lap = len(laps) + 1
            is_outlap = stint > 1 and age == 1
            under_caution = race == CAUTION_RACE and lap in CAUTION_LAPS
            pit_loss = is_outlap * (
                CAUTION_PIT_LOSS_SEC if under_caution else PIT_LOSS_SEC
            )
            lap_time = 90 + offset + wear * age + FUEL_SEC * lap + pit_loss + delay(lap)
            laps.append(
                {
                    "round_number": race,
                    "driver": driver,
                    "lap_number": lap,
                    "stint": stint,
                    "tyre_compound": compound,
                    "tyre_life_laps": age,
                    "track_status": "4" if under_caution else "1",
                    "lap_time_sec": lap_time,
                    "session_time_sec": session_time + lap_time,
                    "pit_in_time_sec": (
                        session_time + lap_time
                        if age == length and lap < total_laps
                        else None
                    ),
                    "pit_out_time_sec": session_time + pit_loss if is_outlap else None,
                }
            )
            session_time += lap_time
    return laps


def make_field_laps(first_compound="SOFT", second_compound="SOFT", race=1):
    """Generate training data for wear, tyre life and pit loss: widely spaced drivers who each stop once in 40 laps."""
    start_times = {
        stop_lap: 1000 * stop_lap + 500 * (first_compound == "HARD")
        for stop_lap in range(7, 34, 2)
    }
    return [
        lap
        for stop_lap, start_time in start_times.items()
        for lap in make_driver_laps(
            f"{first_compound} {stop_lap}",
            start_time,
            (first_compound, stop_lap),
            (second_compound, 40 - stop_lap),
            race=race,
        )
    ]


def get_driver_advice(driver, laps):
    advice = pit_window_advice(make_staged_laps(*laps), make_calendar(1, 2))
    return collect_dicts(
        advice.where((col("driver") == driver) & (col("stint") == 1)).orderBy(
            "round_number"
        )
    )


def test_advises_hard_tyres_when_lower_wear_saves_time():
    # Stopping on lap s costs 0.1 s (s + 1) + 0.3 n + 0.05 n (n + 1) with n = 40 - s. The minimum is 63.9 at s = 14.
    (advice,) = get_driver_advice(
        "X",
        [
            *make_field_laps("SOFT", "HARD"),
            *make_field_laps("HARD", "SOFT"),
            *make_driver_laps("X", 0, ("SOFT", 20), ("SOFT", 20)),
        ],
    )
    assert (advice["advised_compound"], advice["advised_stop_lap"]) == ("HARD", 14)
    assert advice["expected_gain_sec"] == pytest.approx(84 - 63.9, abs=0.2)


def test_advises_stop_in_final_stint_and_earlier_stop_under_caution():
    # Wear over 40 laps costs 164 s with no stop, 84 s with a stop on lap 20, and 84.8 s with a stop on lap 18.
    laps = [
        lap
        for race in (1, CAUTION_RACE)
        for lap in (
            *make_field_laps(race=race),
            *make_driver_laps("X", 0, ("SOFT", 40), race=race),
        )
    ]
    green_flag_advice, caution_advice = get_driver_advice("X", laps)
    assert (
        green_flag_advice["actual_stop_lap"],
        green_flag_advice["advised_stop_lap"],
        caution_advice["advised_stop_lap"],
    ) == (None, 20, 18)
    assert green_flag_advice["expected_gain_sec"] == pytest.approx(
        164 - 84 - PIT_LOSS_SEC, abs=2
    )
    assert caution_advice["expected_gain_sec"] == pytest.approx(
        164 - 84.8 - CAUTION_PIT_LOSS_SEC, abs=4
    )


def test_advised_stop_avoids_rejoining_in_traffic():
    driver_laps = make_driver_laps("X", 0, ("SOFT", 30), ("SOFT", 10))
    # Training data for the traffic penalty: on alternate laps, the follower starts close behind the leader and is slower.
    follower_laps = make_driver_laps(
        "follower", 90_000, (None, 41), delay=lambda lap: TRAFFIC_SEC * (lap % 2)
    )
    leader_laps = [
        lap
        | {
            "driver": "leader",
            "lap_time_sec": None,
            "session_time_sec": lap["session_time_sec"] - 0.5,
        }
        for lap in follower_laps[1::2]
    ]
    # A train of cars passes the pit exit just when a stop on lap 20 would end.
    traffic_laps = [
        {
            "driver": f"train {car}",
            "lap_number": 20,
            "lap_time_sec": None,
            "session_time_sec": driver_laps[19]["session_time_sec"] + car,
        }
        for car in range(12, 28)
    ]
    (clear_track_advice,), (traffic_advice,) = (
        get_driver_advice(
            "X",
            [
                *make_field_laps(),
                *driver_laps,
                *follower_laps,
                *leader_laps,
                *extra_laps,
            ],
        )
        for extra_laps in ([], traffic_laps)
    )
    assert clear_track_advice["advised_stop_lap"] == 20
    assert traffic_advice["advised_stop_lap"] in (19, 21)
    assert not traffic_advice["rejoins_in_traffic"]


@pytest.mark.parametrize("absurd", [900.0, 1e300, float("inf")])
def test_outlier_lap_does_not_bias_model_or_exclude_stint(absurd):
    only_hard_stint = make_driver_laps(
        "X", 0, ("HARD", 20), delay=lambda lap: absurd if lap == 3 else 0
    )
    model = fit_tyre_model(
        with_tyre_state(make_staged_laps(*make_field_laps(), *only_hard_stint)).where(
            is_clean()
        )
    )
    assert (
        model.wear["SOFT"],
        model.wear["HARD"],
        model.per_race_lap,
    ) == pytest.approx((0.2, 0.1, FUEL_SEC), abs=1e-3)


def test_imputes_invalid_tyre_age_and_preserves_high_valid_age():
    ages = {1: 4, 2: 2**31 - 1, 3: -1, 150: 153, 151: None}
    laps = make_staged_laps(
        *({"lap_number": lap, "tyre_life_laps": age} for lap, age in ages.items())
    )
    assert dict(collect_tuples(with_tyre_state(laps), "lap_number", "tyre_age")) == {
        1: 4,
        2: 5,
        3: 6,
        150: 153,
        151: 154,
    }
