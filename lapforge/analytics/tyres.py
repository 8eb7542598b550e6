"""Tyre analytics: degradation, tyre life and strategy outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    first,
    lit,
    product,
    regr_slope,
    row_number,
    size,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from lapforge.analytics.venues import with_venue
from lapforge.functions.columns import all_not_null, as_bigint
from lapforge.functions.laps import first_non_null, is_clean
from lapforge.models.marts import STINT_END_LAPS
from lapforge.operators.lineage import materialize
from lapforge.operators.medians import aggregate_with_medians
from lapforge.schemas import ENTRY_KEY, RACE_KEY, STINT_KEY


def stint_degradation_trend(laps: DataFrame) -> DataFrame:
    """Compare each stint's first and last three clean laps and compute its slope in seconds per lap.

    The comparison requires at least six clean laps so that the two groups never overlap.
    """
    stint_window = Window.partitionBy(*STINT_KEY)
    lap_time = col("lap_time_sec")
    lap_index = col("nth")
    lap_count = col("total")
    has_enough_laps = lap_count >= 2 * STINT_END_LAPS
    first_laps_avg = avg(
        when(has_enough_laps & (lap_index <= STINT_END_LAPS), lap_time)
    )
    last_laps_avg = avg(
        when(has_enough_laps & (lap_index > lap_count - STINT_END_LAPS), lap_time)
    )
    return (
        laps.where(is_clean() & all_not_null("stint"))
        .withColumns(
            {
                "nth": row_number().over(stint_window.orderBy("lap_number")),
                "total": count("*").over(stint_window),
            }
        )
        .groupBy(*STINT_KEY)
        .agg(
            first_non_null(col("tyre_compound")).alias("tyre_compound"),
            count("*").alias("clean_laps"),
            first_laps_avg.alias("first_3_sec"),
            last_laps_avg.alias("last_3_sec"),
            (last_laps_avg - first_laps_avg).alias("degradation_sec"),
            regr_slope(lap_time, "lap_number").alias("slope_sec_per_lap"),
            stddev_samp(lap_time).alias("lap_time_stddev"),
        )
    )


def compound_race_performance(laps: DataFrame) -> DataFrame:
    """Aggregate clean-lap usage and pace per race and compound."""
    compound_stats = aggregate_with_medians(
        laps.where(is_clean() & all_not_null("tyre_compound")),
        [*RACE_KEY, "tyre_compound"],
        count("*").alias("clean_laps"),
        count_distinct("driver").alias("drivers"),
        F.min("lap_time_sec").alias("fastest_lap_sec"),
        median_lap_sec="lap_time_sec",
    )
    # Each window partition holds only one row per compound.
    race_window = Window.partitionBy(*RACE_KEY)
    return compound_stats.select(
        *RACE_KEY,
        "tyre_compound",
        "clean_laps",
        "drivers",
        (col("clean_laps") / F.sum("clean_laps").over(race_window)).alias("lap_share"),
        "fastest_lap_sec",
        "median_lap_sec",
        (col("median_lap_sec") - F.min("median_lap_sec").over(race_window)).alias(
            "gap_to_best_sec"
        ),
    )


def compound_age_curve(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute time loss per venue, compound and tyre age, relative to the first clean lap on the same tyre set."""
    tyre_set_window = Window.partitionBy(*STINT_KEY, "tyre_compound").orderBy(
        "lap_number"
    )
    clean_laps = laps.where(
        is_clean() & all_not_null("stint", "tyre_compound", "tyre_life_laps")
    )
    losses = clean_laps.withColumn(
        "loss_sec", col("lap_time_sec") - first("lap_time_sec").over(tyre_set_window)
    )
    group_keys = ["venue", "tyre_compound", "tyre_life_laps"]
    return aggregate_with_medians(
        materialize(with_venue(losses, calendar).select(*group_keys, "loss_sec")),
        group_keys,
        count("*").alias("clean_laps"),
        avg("loss_sec").alias("mean_loss_sec"),
        median_loss_sec="loss_sec",
    )


def tyre_life_survival(laps: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of tyre life for each compound.

    A driver's last stint is censored because it ends with a finish or retirement, not a tyre change.
    """
    event_counts = (
        laps.where(all_not_null("stint"))
        .groupBy(*STINT_KEY)
        .agg(
            first_non_null(col("tyre_compound")).alias("tyre_compound"),
            F.max("tyre_life_laps").alias("end_age"),
        )
        .withColumn(
            "was_changed",
            col("stint") < F.max("stint").over(Window.partitionBy(*ENTRY_KEY)),
        )
        .where(all_not_null("tyre_compound", "end_age"))
        .groupBy("tyre_compound", "end_age")
        .agg(
            count_if("was_changed").alias("changed"),
            count_if(~col("was_changed")).alias("censored"),
        )
    )
    # From here on, the grain is one row per compound and age.
    compound_window = Window.partitionBy("tyre_compound")
    at_risk = F.sum(col("changed") + col("censored")).over(
        compound_window.orderBy(desc("end_age"))
    )
    survival = product(1 - col("changed") / col("at_risk")).over(
        compound_window.orderBy("end_age")
    )
    risk_table = event_counts.select(
        "tyre_compound", "end_age", at_risk.alias("at_risk"), "changed", "censored"
    )
    return risk_table.withColumn("survival", survival)


def strategy_outcomes(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate usage and race results per venue and compound sequence, such as "SOFT>HARD"."""
    lap_position = struct("lap_number", "position")
    stints = laps.groupBy(*STINT_KEY).agg(
        coalesce(first_non_null(col("tyre_compound")), lit("?")).alias("compound"),
        F.min(lap_position).alias("first_lap"),
        F.max(lap_position).alias("last_lap"),
    )
    entries = stints.groupBy(*ENTRY_KEY).agg(
        sort_array(
            collect_list(when(all_not_null("stint"), struct("stint", "compound")))
        ).alias("stints"),
        F.min("first_lap")["position"].alias("start"),
        F.max("last_lap")["position"].alias("finish"),
    )
    return (
        with_venue(entries.where(size("stints") > 0), calendar)
        .groupBy("venue", array_join("stints.compound", ">").alias("strategy"))
        .agg(
            count("*").alias("entries"),
            count_if(col("finish") == 1).alias("wins"),
            avg("finish").alias("mean_finish_position"),
            avg(as_bigint("start") - col("finish")).alias("mean_positions_gained"),
        )
    )
