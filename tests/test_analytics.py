"""Test each analysis on small synthetic lap datasets against hand-calculated results."""

import math
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import broadcast

from lapforge.analytics import flags, order, pace, pits, seasons, tyres, venues, weather
from lapforge.learning.wear import tyre_fuel_regression
from lapforge.models import marts
from lapforge.models.enriched import enrich_laps
from lapforge.schemas import RACE_CALENDAR, RACE_WEATHER
from tests.comparing import collect_tuples
from tests.rows import make_calendar, feed_laps, make_df, make_staged_laps

COLUMN_ALIASES = {
    "race": "round_number",
    "lap": "lap_number",
    "time": "lap_time_sec",
    "clock": "session_time_sec",
    "status": "track_status",
    "in": "pit_in_time_sec",
    "out": "pit_out_time_sec",
    "compound": "tyre_compound",
    "age": "tyre_life_laps",
}


@pytest.fixture(autouse=True)
def several_partitions(configure):
    """Use multiple shuffle partitions to check floating-point aggregates when partial results are merged."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.shuffle.partitions": 4,
        }
    )


def make_laps(header: str, *rows: tuple):
    """Build staged laps that default to clean laps for one driver and race, overriding the columns in `header`."""
    columns = [COLUMN_ALIASES.get(name, name) for name in header.split()]
    return make_staged_laps(*(dict(zip(columns, row)) for row in rows)).repartition(4)


def assert_rows(result, header: str, *expected_rows: tuple) -> None:
    assert collect_tuples(result, *header.split()) == [
        pytest.approx(row, abs=1e-7) for row in expected_rows
    ]


def test_missing_lap_ends_caution_period():
    laps = make_laps(
        "driver lap status in",
        ("A", 1, "12"),
        ("A", 2, "67"),
        ("B", 2, "1", 9),
        ("A", 4, "45"),
        ("B", 4, "2"),
        ("A", 5, None),
    )
    assert_rows(
        flags.caution_periods(laps),
        "first_lap last_lap kind drivers_affected pit_entries",
        (1, 2, "virtual_safety_car", 1, 1),
        (4, 4, "red", 2, 0),
    )


def test_lap_counts_once_per_distinct_status_code():
    laps = make_laps(
        "lap status time in",
        (1, "1", 78),
        (2, "1", 82),
        (3, "414", 120),
        (4, "45", 200, 9),
        (5, None, 1),
    )
    assert_rows(
        flags.track_status_impact(laps),
        "status_code laps pit_entries mean_time_ratio",
        (1, 3, 0, 3.5 / 3),
        (4, 2, 1, 1.5),
        (5, 1, 1, None),
    )


def test_rounded_session_time_ties_are_broken_by_driver():
    laps = make_laps(
        "driver clock",
        ("a", 100.0001),
        ("B", 100.0004),
        ("C", 101.5),
        ("D", math.nan),
        ("E", None),
    )
    assert_rows(
        order.lap_intervals(laps),
        "running_order driver driver_ahead interval_ms gap_to_leader_ms",
        (1, "B", None, None, 0),
        (2, "a", "B", 0, 0),
        (3, "C", "a", 1500, 1500),
    )


def test_extreme_session_times_sort_last():
    laps = make_laps(
        "driver clock", ("A", math.inf), ("B", 1e300), ("C", 2e15), ("D", 100)
    )
    intervals = order.lap_intervals(laps)
    assert collect_tuples(intervals, "running_order", "driver", "gap_to_leader_ms") == [
        (1, "D", 0),
        (2, "C", 2 * 10**18 - 100_000),
        (3, "B", None),
        (4, "A", None),
    ]
    assert_rows(
        order.race_classification(laps),
        "place driver",
        (1, "D"),
        (2, "C"),
        (3, "B"),
        (4, "A"),
    )


def test_classification_orders_by_laps_then_time_with_missing_times_last():
    laps = make_laps(
        "driver lap clock",
        ("A", 1, 5),
        ("A", 3, math.nan),
        ("B", 3, 300.25),
        ("C", 3, 300),
        ("D", 1, 90),
    )
    assert_rows(
        order.race_classification(laps),
        "place driver laps_behind gap_to_winner_ms",
        (1, "C", 0, 0),
        (2, "B", 0, 250),
        (3, "A", 0, None),
        (4, "D", 2, None),
    )


def test_position_changes_require_consecutive_laps():
    laps = make_laps(
        "lap position in", (1, 5), (2, 3), (3, 4), (4, 9, 1), (6, 1), (7, None), (8, 2)
    )
    assert_rows(
        order.position_changes(laps),
        "laps_led best_position worst_position gained_on_track lost_on_track net_in_pits",
        (1, 1, 9, 2, 1, -5),
    )


def test_battle_requires_three_consecutive_laps_within_one_second_inclusive():
    gaps = {
        1: 1.001,
        2: 1,
        3: 0.2,
        4: 0.6,
        5: -0.1,
        6: 0.5,
        7: 0.5,
        9: 0.5,
        10: 0.5,
        11: 0.5,
    }
    rows = [
        row
        for lap, gap in gaps.items()
        for row in (("A", lap, 100 * lap), ("B", lap, 100 * lap + gap))
    ]
    assert_rows(
        order.close_battles(make_laps("driver lap clock", *rows)),
        "first_lap last_lap driver rival closest_ms mean_interval_ms passed",
        (2, 4, "B", "A", 200, 600, True),
        (9, 11, "B", "A", 500, 500, None),
    )


def test_traffic_is_based_on_interval_at_lap_start():
    leader_rows = [("A", lap, 100 * lap, 90) for lap in (1, 2, 3)]
    laps = make_laps(
        "driver lap clock time",
        *leader_rows,
        ("B", 1, 101, 1),
        ("B", 2, 201.001, 93),
        ("B", 3, 305, 91),
        ("B", 5, 500, 1),
    )
    assert_rows(
        order.traffic_pace_cost(laps),
        "driver traffic_laps free_laps traffic_cost_sec",
        ("A", 0, 2, None),
        ("B", 1, 1, 2),
    )


def test_on_track_passes_exclude_pitting_rivals():
    laps = make_laps(
        "driver lap clock age in",
        ("A", 1, 100),
        ("B", 1, 100.4),
        ("A", 2, 200.3, 12),
        ("B", 2, 200, 2),
        ("A", 3, 300),
        ("B", 3, 305, 3, 303),
    )
    assert_rows(
        order.on_track_passes(laps),
        "driver lap_number rival gap_before_ms lead_after_ms fresher_by_laps",
        ("B", 2, "A", 400, 300, 10),
    )


def test_qualifying_ranks_ties_equally_and_excludes_deleted_laps():
    attempts = [
        ("A", 80_000_000, None),
        ("B", 80_000_000, False),
        ("C", 79_000_000, True),
        ("C", 80_500_000, False),
    ]
    feed = feed_laps(
        {"laptime": 1},
        *(
            dict(zip(("driver", "laptime", "deleted"), row), session_type="Q")
            for row in attempts
        ),
    )
    assert_rows(
        order.qualifying_results(feed),
        "driver grid_place gap_to_pole_sec",
        ("A", 1, 0),
        ("B", 1, 0),
        ("C", 3, 0.5),
    )


def test_ideal_lap_combines_best_sectors_across_laps():
    laps = make_laps(
        "driver lap time sector_1_time_sec sector_2_time_sec sector_3_time_sec is_deleted",
        ("A", 1, 90, 29, 31, 30),
        ("A", 2, 91, 31, 29.5, None),
        ("A", 3, 3, 1, 1, 1, True),
        ("B", 1, None, 30, 30, 28.5),
        ("C", 1, 88, 30, 30, 30),
        ("D", 1, 80, 1, 1),
    )
    assert_rows(
        pace.ideal_laps(laps),
        "driver ideal_lap_ms unused_ms ideal_rank",
        ("A", 88500, 1500, 1),
        ("B", 88500, None, 1),
        ("C", 90000, -2000, 3),
    )


def test_rolling_window_spans_lap_numbers_not_rows():
    laps = make_laps(
        "driver lap time status",
        ("A", 1, 80),
        ("A", 2, 90),
        ("A", 3, 10, "4"),
        ("A", 5, 94),
        ("A", 6, 98),
        ("B", 6, 90),
    )
    assert_rows(
        pace.rolling_pace(laps).where("driver = 'A'"),
        "lap_number window_laps rolling_mean_sec best_so_far_sec gap_to_field_sec",
        (1, 1, 80, 80, 0),
        (2, 2, 85, 80, 0),
        (5, 3, 88, 80, 0),
        (6, 3, 94, 80, 4),
    )


def test_outlier_requires_over_five_mads_and_at_least_five_stint_laps():
    stints = {
        1: [85, 89, 90, 91, 95.001],
        2: [89, 90, 91, 200],
        3: [90, 90, 90, 90, 200],
    }
    rows = [
        (stint, 10 * stint + lap, time)
        for stint, times in stints.items()
        for lap, time in enumerate(times)
    ]
    assert_rows(
        pace.lap_time_outliers(make_laps("stint lap time", *rows)),
        "lap_number median_ms mad_ms score",
        (14, 90000, 1000, 5.001),
    )


def test_fastest_lap_progression_excludes_ties():
    laps = make_laps(
        "driver clock time is_deleted",
        ("B", 100, 92),
        ("A", 100, 92),
        ("C", 150, 80, True),
        ("D", 200, 90.5),
        ("E", 300, 90.5),
        ("F", math.nan, 70),
    )
    assert_rows(
        pace.fastest_lap_progression(laps),
        "record_number driver improvement_sec",
        (1, "A", None),
        (2, "D", 1.5),
    )


def test_teams_with_equal_top_speed_share_a_rank():
    laps = make_laps(
        "team speed_trap_st",
        ("Ash", 300),
        ("Ash", 320),
        ("Elm", 320),
        ("Oak", 315),
        ("Oak", None),
        ("nan", 400),
    )
    assert_rows(
        pace.speed_trap_ranking(laps),
        "trap team readings mean_speed deficit speed_rank",
        ("st", "Ash", 2, 310, 0, 1),
        ("st", "Elm", 1, 320, 0, 1),
        ("st", "Oak", 1, 315, 5, 3),
    )


def test_pit_stop_requires_later_exit_time_on_next_lap():
    laps = make_laps(
        "lap in out position status",
        (1, 100, None, 2),
        (2, 200, 121.5, 7),
        (3, 300, 200.0004),
        (5, 500, 320, 3),
        (6, 600, 520, None, None),
    )
    assert_rows(
        pits.pit_stops(laps),
        "stop_number lap_number pit_lane_ms places_lost under_green",
        (1, 1, 21500, 5, True),
        (2, 5, 20000, None, False),
    )


def test_pit_loss_uses_non_pitting_cars_as_baseline():
    baseline_rows = [("X", 1, 89), ("Y", 1, 91), ("X", 2, 92)]
    pit_rows = [
        ("A", 1, 95, 100),
        ("A", 2, 107, None, 120),
        ("B", 1, 96, 100),
        ("B", 2, 110, 200, 123),
        ("B", 3, 99, None, 220),
    ]
    assert_rows(
        pits.pit_loss_by_race(
            make_laps("driver lap time in out", *baseline_rows, *pit_rows)
        ),
        "under_green stops median_loss_sec min_loss_sec median_pit_lane_ms",
        (True, 2, 22, 20, 21500),
    )


def test_stops_without_team_count_towards_median_but_are_not_ranked():
    stops = enumerate([("Ash", 20), ("Ash", 24), ("Elm", 22), ("Oak", 26), ("nan", 40)])
    rows = [
        row
        for i, (team, lane_sec) in stops
        for row in ((str(i), team, 1, 100), (str(i), team, 2, None, 100 + lane_sec))
    ]
    assert_rows(
        pits.team_pit_ranking(make_laps("driver team lap in out", *rows)),
        "team stops median_excess_ms worst_excess_ms team_rank",
        ("Ash", 2, -2000, 0, 1),
        ("Elm", 1, -2000, -2000, 1),
        ("Oak", 1, 2000, 2000, 3),
    )


def test_duel_requires_rival_to_pit_one_to_five_laps_later():
    rows = []
    for delay in (0, 1, 5, 6):
        for driver, pit_lap, initial_gap, final_gap in (
            ("A", 2 + delay, 0, 0),
            ("B", 2, 2, delay - 3),
        ):
            for lap in range(1, 10):
                session_time = 100 * lap + (initial_gap if lap == 1 else final_gap)
                rows.append(
                    (
                        delay,
                        driver,
                        lap,
                        session_time,
                        1 if lap == pit_lap else None,
                        2 if lap == pit_lap + 1 else None,
                    )
                )
    assert_rows(
        pits.early_stop_duels(make_laps("race driver lap clock in out", *rows)),
        "round_number driver rival_lap_number gap_before_ms gap_after_ms got_ahead",
        (1, "B", 3, 2000, -2000, True),
        (5, "B", 7, 2000, 2000, False),
    )


def test_season_summary_counts_race_once_across_team_name_variants():
    enriched = enrich_laps(
        make_laps(
            "race lap team position time in",
            (1, 1, "Ash", 2, 90),
            (1, 2, "Ash", 2, 92),
            (1, 3, "ASH", 1, 96),
            (2, 1, "Ash", 4, 80),
            (2, 2, "Ash", 4, 99, 5),
        )
    )
    summary = seasons.driver_season_summary(
        marts.race_summary(enriched),
        marts.compute_race_pace(enriched),
        marts.tyre_strategy(enriched),
    )
    assert_rows(
        summary,
        "races wins podiums best_finish total_laps pit_stops mean_gap_sec mean_stddev_sec",
        (2, 1, 1, 1, 5, 1, 2, math.sqrt(2)),
    )


def test_points_accumulate_in_date_order_with_null_dates_last():
    schedule = make_df(
        RACE_CALENDAR,
        [
            (2025, 2, "Late", None, date(2025, 9, 1)),
            (2025, 3, "Early", None, date(2025, 3, 1)),
        ],
    )
    laps = make_laps(
        "driver race lap position",
        ("A", 1, 1, 10),
        ("A", 2, 1, 1),
        ("A", 2, 2, 2),
        ("A", 3, 1, 7),
        ("B", 1, 1, 1),
        ("C", 1, 1, 11),
    )
    assert_rows(
        seasons.season_standings(laps, schedule),
        "driver round_number points points_so_far season_rank",
        ("A", 1, 1, 25, 1),
        ("A", 2, 18, 24, 1),
        ("A", 3, 6, 6, 1),
        ("B", 1, 25, 25, 1),
        ("C", 1, 0, 0, 3),
    )


def test_team_standings_combine_team_name_variants():
    laps = make_laps(
        "driver lap team position",
        ("A", 1, "Ash", 9),
        ("A", 2, "Ash", 2),
        ("B", 1, "ASH", 3),
        ("C", 1, "Elm", 5),
        ("C", 2, "nan", 1),
    )
    assert_rows(
        seasons.team_standings(laps),
        "team entries wins points team_rank",
        ("Ash", 2, 0, 33, 1),
        ("Elm", 1, 1, 25, 2),
    )


def test_rollup_distinguishes_null_team_from_subtotal():
    laps = make_laps(
        "team driver race status",
        ("Ash", "A", 1),
        ("Ash", "A", 2, "4"),
        (None, "A", 2, None),
    )
    assert_rows(
        seasons.team_season_rollup(laps),
        "level team laps races drivers green_laps",
        ("all", None, 3, 2, 1, 1),
        ("driver", None, 1, 1, 1, 0),
        ("driver", "Ash", 2, 2, 1, 1),
        ("team", None, 1, 1, 1, 0),
        ("team", "Ash", 2, 2, 1, 1),
        ("year", None, 3, 2, 1, 1),
    )


def test_teammates_are_compared_on_shared_clean_laps():
    shared_laps = [(1, 1, 90.1), (1, 2, 90.0004), (1, 150, 89.7), (2, 1, 90.4)]
    rows = [
        row
        for race, lap, time in shared_laps
        for row in (("A", race, lap, 90), ("B", race, lap, time))
    ]
    laps = make_laps(
        "driver race lap time status",
        *rows,
        ("A", 3, 1, 90),
        ("B", 3, 1, 90, "4"),
        ("C", 1, 3, 90),
    )
    assert_rows(
        seasons.teammate_pace_gaps(laps),
        "driver_a driver_b races laps_compared laps_a_faster laps_b_faster median_gap_ms",
        ("A", "B", 2, 4, 2, 1, -50),
    )


def test_team_of_300_drivers_yields_each_pair_once():
    laps = make_laps(
        "driver lap time",
        *(
            (f"{driver:03}", lap, 90 + driver * lap / 1000)
            for driver in range(300)
            for lap in (1, 2, 3)
        ),
    )
    expected = [
        (f"{a:03}", f"{b:03}", 3, 2 * (a - b)) for a, b in combinations(range(300), 2)
    ]
    assert (
        collect_tuples(
            seasons.teammate_pace_gaps(laps),
            "driver_a",
            "driver_b",
            "laps_a_faster",
            "median_gap_ms",
        )
        == expected
    )


def test_degradation_requires_six_clean_laps():
    rows = [
        (stint, 10 * stint + lap, 90 + lap / 2)
        for stint, length in enumerate([6, 5, 1])
        for lap in range(length)
    ]
    assert_rows(
        tyres.stint_degradation_trend(make_laps("stint lap time", *rows)),
        "clean_laps first_3_sec degradation_sec slope_sec_per_lap lap_time_stddev",
        (1, None, None, None, None),
        (5, None, None, 0.5, math.sqrt(2.5) / 2),
        (6, 90.5, 1.5, 0.5, math.sqrt(3.5) / 2),
    )


def test_compound_grouping_is_case_sensitive():
    laps = make_laps(
        "driver compound time",
        ("A", "SOFT", 90),
        ("A", "SOFT", 91),
        ("B", "SOFT", 99),
        ("C", "soft", 89),
        ("D", None, 1),
    )
    assert_rows(
        tyres.compound_race_performance(laps),
        "tyre_compound drivers lap_share median_lap_sec gap_to_best_sec",
        ("SOFT", 2, 0.75, 91, 2),
        ("soft", 1, 0.25, 89, 0),
    )


def test_age_curve_uses_first_clean_lap_of_each_tyre_set_as_baseline():
    laps = make_laps(
        "stint lap age time race",
        (1, 1, 1, 90),
        (1, 2, 2, 91),
        (2, 3, 1, 95),
        (2, 4, 2, 100),
        (3, 5, 2, 80),
        (1, 1, 1, 1, 9),
    )
    assert_rows(
        tyres.compound_age_curve(laps, make_calendar(1)),
        "tyre_life_laps clean_laps mean_loss_sec median_loss_sec",
        (1, 2, 0, 0),
        (2, 3, 2, 1),
    )


def test_tyre_survival_treats_final_stint_as_censored():
    laps = make_laps(
        "driver stint age",
        ("A", 1, 10),
        ("A", 2, 20),
        ("A", 3, 10),
        ("B", 1, 30),
        ("B", 2, None),
    )
    assert_rows(
        tyres.tyre_life_survival(laps),
        "end_age at_risk changed censored survival",
        (10, 4, 1, 1, 0.75),
        (20, 2, 1, 0, 0.375),
        (30, 1, 1, 0, 0),
    )


def test_strategy_lists_every_stint_and_uses_positions_from_all_laps():
    laps = make_laps(
        "driver lap stint compound position",
        ("A", 1, None, "WET", 6),
        ("A", 2, 1, None, 3),
        ("A", 3, 1, "HARD", 3),
        ("A", 4, 2, None, 1),
        ("B", 1, 1, "HARD", 2),
        ("B", 2, 2, None, None),
        ("C", 1, None),
    )
    assert_rows(
        tyres.strategy_outcomes(laps, make_calendar(1)),
        "strategy entries wins mean_finish_position mean_positions_gained",
        ("HARD>?", 2, 1, 1, 5),
    )


def test_venue_fastest_lap_ties_are_broken_by_round_then_driver():
    laps = make_laps(
        "race driver time is_accurate",
        (2, "A", 88),
        (1, "C", 88),
        (1, "B", 88),
        (1, "D", 70, False),
        (2, "E", 89),
        (9, "F", 60),
    )
    assert_rows(
        venues.fastest_laps(laps, make_calendar(1, 2), places=3),
        "place driver",
        (1, "B"),
        (2, "C"),
        (3, "A"),
    )


def test_deleted_reason_parsing_ignores_trailing_note():
    reasons = [
        "Off track at corner 4 lap 2",
        "OFF TRACK AT CORNER 4; AT CORNER 9",
        " SLOW LAP 3 AT CORNER 1234",
        None,
        "; x",
    ]
    laps = make_laps(
        "is_deleted deleted_reason",
        *((True, reason) for reason in reasons),
        (False, "KEPT"),
    )
    assert_rows(
        venues.deleted_lap_reasons(laps, make_calendar(1)),
        "offence corner deleted_laps",
        ("OFF TRACK", 4, 2),
        ("SLOW", None, 1),
        ("UNKNOWN", None, 2),
    )


def test_year_over_year_compares_only_consecutive_seasons():
    schedule = (
        make_calendar(1, year=2022)
        .union(make_calendar(1, year=2024))
        .union(make_calendar(1, 2))
    )
    laps = make_laps(
        "year race time compound",
        (2022, 1, 99),
        (2024, 1, 92),
        (2025, 1, 90),
        (2025, 2, 91),
        (2025, 2, 120, "WET"),
    )
    assert_rows(
        venues.year_over_year(laps, schedule),
        "year races median_lap_sec change_sec",
        (2022, 1, 99, None),
        (2024, 1, 92, None),
        (2025, 2, 90.5, -1.5),
    )


def test_regression_recovers_wear_and_fuel_coefficients_from_thirty_laps():
    samples = [
        (compound, lap, lap % 10)
        for compound, count in (("SOFT", 30), ("HARD", 29))
        for lap in range(count)
    ]
    laps = make_laps(
        "driver compound lap age time",
        *(
            (compound, compound, lap, age, 90 + 0.2 * age - 0.1 * lap)
            for compound, lap, age in samples
        ),
    )
    assert_rows(
        tyre_fuel_regression(laps, make_calendar(1)),
        "clean_laps intercept_sec sec_per_tyre_lap sec_per_race_lap rmse_sec",
        (29, None, None, None, None),
        (30, 0.1 * 14.5 - 0.2 * 4.5, 0.2, -0.1, 0),
    )


@pytest.mark.parametrize(
    "header",
    ["race driver age lap time", "race driver lap age time"],
    ids=["age", "lap"],
)
def test_regression_returns_nulls_for_constant_predictor(header):
    schedule = make_df(
        RACE_CALENDAR, [(2025, race, "Race", f"Venue {race}") for race in range(120)]
    )
    rows = [
        (race, f"D{i}", race + 3, i % 17, 90 + math.sin(i * race))
        for race in range(120)
        for i in range(31 + race % 9)
    ]
    fits = tyre_fuel_regression(make_laps(header, *rows), broadcast(schedule))
    assert_rows(
        fits,
        "intercept_sec sec_per_tyre_lap sec_per_race_lap rmse_sec",
        *[(None,) * 4] * 120,
    )


def test_crossover_compares_dry_and_wet_tyres_on_same_race_lap():
    readings = make_df(
        RACE_WEATHER,
        [
            (2025, 1, *row)
            for row in [(1, False), (2, True), (2, None), (3, None), (5, False)]
        ],
    )
    laps = make_laps(
        "lap compound time",
        (1, "SOFT", 80),
        (2, "WET", 100),
        (2, "SOFT", 110),
        (3, "WET", 99),
        (5, "INTERMEDIATE", 95),
        (5, "SOFT", 90),
        (5, "HARD", 94),
        (5, "UNKNOWN", 1),
    )
    assert_rows(
        weather.drying_track_crossover(laps, readings),
        "laps_since_rain clean_laps dry_tyre_share dry_tyre_gain_sec",
        (0, 2, 0.5, -10),
        (1, 1, 0, None),
        (3, 3, 2 / 3, 3),
    )


def test_wear_is_pooled_by_temperature_band_excluding_invalid_and_rainy_readings():
    temperatures = [
        (1, False, 29.9),
        (2, False, 30.1),
        (2, False, 30.1),
        (3, False, 33),
        (4, False, -999),
        (5, True, 30),
    ]
    readings = make_df(RACE_WEATHER, [(2025, 1, *row) for row in temperatures])
    laps = make_laps(
        "driver lap time",
        ("A", 1, 90),
        ("A", 2, 91),
        *(("B", lap, 90 + lap**2 / 8) for lap in range(1, 6)),
        ("C", 1, 90),
    )
    assert_rows(
        weather.wear_by_track_temperature(laps, readings, min_laps=2),
        "from_c stints clean_laps slope_sec_per_lap",
        (30, 2, 5, (0.5 * 1 + 2 * 0.5) / 2.5),
    )
