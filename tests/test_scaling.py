"""Test query plan properties that only matter at scale: code generation, broadcasts, shuffles and task counts."""

import re
from contextlib import contextmanager
from functools import partial

from pyspark.sql.functions import col, lit

from lapforge.learning import advice, effects, strength
from lapforge.models.current import detect_lap_changes
from lapforge.models.tables import LATEST
from lapforge.operators.increments import filter_to_incoming_races, filter_new_rows
from lapforge.operators.joins import MAX_BROADCAST_BYTES
from lapforge.operators.lineage import store
from lapforge.operators.partitions import ROWS_PER_TASK
from lapforge.operators.solver import minimise
from lapforge.plans.corrections import merge_delivery
from lapforge.plans.load import get_stored_laps
from lapforge.schemas import STINT_KEY
from tests.comparing import get_physical_plan, collect_tuples
from tests.rows import make_calendar, raw_laps, make_staged_laps


@contextmanager
def plans_run(spark):
    """Yield a list that is populated on exit with the formatted physical plan of each query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    plans, start_id = [], run_marker_query()
    yield plans
    plans += [
        status_store.execution(i).get().physicalPlanDescription()
        for i in range(start_id + 1, run_marker_query())
    ]


def rounds(spark, *range_args: int):
    return spark.range(*range_args).select(
        lit(2025).alias("year"), col("id").cast("int").alias("round_number")
    )


def test_non_consecutive_race_filter_stays_within_codegen_size_limit(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    incoming_df = rounds(spark, 0, 1800, 3)
    filtered_df = filter_to_incoming_races(store(rounds(spark, 1800)), incoming_df)
    assert (
        max(
            map(
                int,
                re.findall(
                    r"maxMethodCodeSize:(\d+)",
                    get_physical_plan(filtered_df, "codegen"),
                ),
            )
        )
        < 4000
    )
    assert collect_tuples(filtered_df) == collect_tuples(incoming_df)


def test_solver_iterations_avoid_broadcast_joins(spark):
    entries_df = make_staged_laps(
        {}, {"driver": "BBB", "position": 0}
    ).withColumnRenamed("position", "wins")
    entries_df = store(entries_df.withColumn("log_time", col("wins") * 0.1))
    for loss_terms_fn in (
        strength._loss_terms(entries_df),
        partial(effects._build_pace_loss_terms, entries_df),
    ):
        with plans_run(spark) as plans:
            coefficients = dict(
                collect_tuples(minimise(entries_df.select("driver"), loss_terms_fn))
            )
        assert coefficients["AAA"] > 0 > coefficients["BBB"]
        assert set(re.findall(r"\w+Join", "".join(plans))) == {"SortMergeJoin"}


def test_partition_count_scales_with_pit_options(spark, configure):
    num_laps = spark.sparkContext.defaultParallelism + 4
    configure({ROWS_PER_TASK: 6})
    laps_df = store(
        make_staged_laps(
            *(
                {"lap_number": lap, "stint": 1 + (lap > 2)}
                for lap in range(1, num_laps + 1)
            )
        )
    )
    advice_rdd = advice.pit_window_advice(laps_df, make_calendar(1)).rdd
    assert advice_rdd.getNumPartitions() >= num_laps
    assert {row.stint: row.actual_stop_lap for row in advice_rdd.collect()} == {
        1: 2,
        2: None,
    }


def test_stored_laps_are_cast_only_after_filtering_by_round():
    raw_df = store(
        raw_laps(
            {},
            {"round_number": " 1"},
            {"round_number": "2"},
            {"lapnumber": "2", "loaded_at": "never"},
        )
    )
    laps_df = get_stored_laps(raw_df, make_calendar(1))
    after_join, before_join = get_physical_plan(laps_df, "simple").split("LeftSemi")
    assert "RLIKE" in after_join and "RLIKE" not in before_join
    assert collect_tuples(laps_df) == [(2025, 1, "AAA", 1)]


def test_large_delivery_with_few_updates_does_not_shuffle_unchanged_laps(
    spark, warehouse, configure
):
    configure({MAX_BROADCAST_BYTES: 100, "spark.sql.autoBroadcastJoinThreshold": -1})
    merge_delivery(warehouse, raw_laps({}, {"driver": "BBB"}))
    delivery_df = raw_laps(
        *({"lapnumber": str(lap), "loaded_at": "2025-04-01"} for lap in range(1, 31))
    )
    with plans_run(spark) as plans:
        merge_delivery(warehouse, delivery_df)
        action_counts = collect_tuples(
            warehouse.table(LATEST).read().groupBy("action").count()
        )
    assert action_counts == [("inserted", 30), ("updated", 1)]
    full_row_plans = "".join(plan for plan in plans if "WriteFiles" in plan) + plans[-1]
    joins = set(
        re.findall(
            r"\) (\w+Join).*\n.*\n.*\nJoin type: (LeftSemi|LeftAnti)", full_row_plans
        )
    )
    assert joins == {
        ("BroadcastHashJoin", "LeftSemi"),
        ("BroadcastHashJoin", "LeftAnti"),
    }


def test_consecutive_races_use_single_range_filter(spark):
    incoming_df = rounds(spark, 100, 700)
    filtered_df = filter_to_incoming_races(store(rounds(spark, 800)), incoming_df)
    assert set(
        re.findall(r"round_number#\d+ [<>]= (\d+)\)", get_physical_plan(filtered_df))
    ) == {"100", "699"}
    assert collect_tuples(filtered_df) == collect_tuples(incoming_df)


def test_change_detection_sorts_once_with_bounded_partition_size(spark, configure):
    num_tasks = spark.sparkContext.defaultParallelism + 4
    configure({ROWS_PER_TASK: 2})
    laps = (
        {"driver": str(i), "lap_time_sec": lap_time}
        for i in range(num_tasks)
        for lap_time in (90.0, 91.0)
    )
    changes_df = detect_lap_changes(store(make_staged_laps(*laps)), None)
    plan = get_physical_plan(changes_df, "simple")
    assert (
        plan.count("Sort ["),
        plan.count("Exchange"),
        changes_df.rdd.getNumPartitions(),
    ) == (1, 1, num_tasks)
    assert collect_tuples(changes_df, "lap_time_sec") == [(91.0,)] * num_tasks


def test_change_detection_handles_heavily_duplicated_lap(as_if_huge):
    delivery_df = make_staged_laps(
        *({"lap_time_sec": 80.0 + i} for i in range(20)), {"driver": "BBB"}
    )
    changes = collect_tuples(
        detect_lap_changes(delivery_df, make_staged_laps({})),
        "driver",
        "lap_time_sec",
        "action",
    )
    assert changes == [("AAA", 99.0, "updated"), ("BBB", 90.0, "inserted")]


def test_filter_new_rows_does_not_broadcast_stored_keys(spark):
    stored_df = store(make_staged_laps({}, {"driver": "BBB", "stint": None}))
    incoming_df = store(
        make_staged_laps(
            {}, {"stint": 2}, {"stint": None}, {"driver": "BBB", "stint": 3}
        )
    )
    with plans_run(spark) as plans:
        new_df = filter_new_rows(incoming_df, stored_df, STINT_KEY)
    assert set(re.findall(r"\w+Join", "".join(plans))) == {"SortMergeJoin"}
    assert collect_tuples(new_df, "driver", "stint") == [("AAA", 2)]
