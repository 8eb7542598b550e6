"""Race pace analytics: rolling averages, outliers, fastest laps and top speeds."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    median,
    struct,
    try_add,
    try_subtract,
)

from lapforge.functions.clock import whole_milliseconds
from lapforge.functions.columns import all_not_null, as_bigint
from lapforge.functions.laps import has_clock, has_team, is_clean, is_valid
from lapforge.models.tables import SECTOR_TIMES, SPEED_TRAPS, SPEEDS
from lapforge.operators.joins import join_lookup
from lapforge.operators.lineage import materialize
from lapforge.operators.medians import aggregate_with_medians
from lapforge.operators.ordered import (
    min_aggregate,
    with_preceding_aggregates,
    with_rank,
    with_row_number,
)
from lapforge.schemas import ENTRY_KEY, LAP_KEY, RACE_KEY, RACE_LAP_KEY, STINT_KEY


def ideal_laps(laps: DataFrame) -> DataFrame:
    """Sum each driver's best sector times into an ideal lap, with its rank in the race and gap to their best lap."""
    entries = (
        laps.where(is_valid())
        .groupBy(*ENTRY_KEY)
        .agg(
            reduce(
                try_add, (whole_milliseconds(F.min(sector)) for sector in SECTOR_TIMES)
            ).alias("ideal_lap_ms"),
            whole_milliseconds(F.min("lap_time_sec")).alias("best_lap_ms"),
        )
        .where(all_not_null("ideal_lap_ms"))
        .withColumn("unused_ms", try_subtract("best_lap_ms", "ideal_lap_ms"))
    )
    return with_rank(materialize(entries), RACE_KEY, "ideal_lap_ms", "ideal_rank")


def rolling_pace(laps: DataFrame, window_laps: int = 5) -> DataFrame:
    """Return each clean lap with the driver's moving average, running best time and gap to the field median."""
    clean_laps = laps.where(is_clean()).select(*LAP_KEY, "lap_time_sec")
    field_medians = aggregate_with_medians(
        clean_laps, RACE_LAP_KEY, field_sec="lap_time_sec"
    )
    cumulative_window = Window.partitionBy(*ENTRY_KEY).orderBy("lap_order")
    rolling_window = cumulative_window.rangeBetween(1 - window_laps, Window.currentRow)
    return (
        join_lookup(clean_laps, field_medians, RACE_LAP_KEY)
        .withColumn("lap_order", as_bigint("lap_number"))
        .select(
            *clean_laps.columns,
            count("*").over(rolling_window).alias("window_laps"),
            avg("lap_time_sec").over(rolling_window).alias("rolling_mean_sec"),
            F.min("lap_time_sec").over(cumulative_window).alias("best_so_far_sec"),
            (col("lap_time_sec") - col("field_sec")).alias("gap_to_field_sec"),
        )
    )


def lap_time_outliers(
    laps: DataFrame, min_laps: int = 5, max_deviations: float = 5
) -> DataFrame:
    """Return clean laps more than ``max_deviations`` median absolute deviations (MAD) from their stint's median."""
    stint_window = Window.partitionBy(*STINT_KEY)
    deviation = col("lap_time_ms") - col("median_ms")
    mad = col("mad_ms")
    return (
        laps.where(is_clean() & all_not_null("stint"))
        .select(
            *LAP_KEY,
            "stint",
            whole_milliseconds(col("lap_time_sec")).alias("lap_time_ms"),
        )
        .withColumns(
            {
                "median_ms": median("lap_time_ms").over(stint_window),
                "stint_laps": count("*").over(stint_window),
            }
        )
        .withColumn("mad_ms", median(F.abs(deviation)).over(stint_window))
        .where(
            (col("stint_laps") >= min_laps)
            & (mad > 0)
            & (F.abs(deviation) > max_deviations * mad)
        )
        .withColumn("score", deviation / mad)
        .drop("stint_laps")
    )


def fastest_lap_progression(laps: DataFrame) -> DataFrame:
    """Return each valid lap that set a new fastest time in its race, with the improvement over the previous record."""
    detail_cols = ("driver", "lap_number", "session_time_sec", "lap_time_sec")
    order_by = ("session_time_sec", "lap_time_sec", "driver", "lap_number")
    lap_time = col("lap_time_sec")
    previous_best = col("record_sec")
    valid_laps = laps.where(lap_time.isNotNull() & is_valid() & has_clock()).select(
        *RACE_KEY, *detail_cols
    )
    laps_with_best = with_preceding_aggregates(
        valid_laps, RACE_KEY, order_by, record_sec=min_aggregate(lap_time)
    )
    record_laps = materialize(
        laps_with_best.where(previous_best.isNull() | (lap_time < previous_best))
    )
    numbered_laps = with_row_number(record_laps, RACE_KEY, order_by, "record_number")
    return numbered_laps.select(
        *RACE_KEY,
        "record_number",
        *detail_cols,
        (previous_best - lap_time).alias("improvement_sec"),
    )


def speed_trap_ranking(laps: DataFrame) -> DataFrame:
    """Rank the teams in each race by their top speed at each speed trap."""
    trap_stats = (
        struct(
            lit(trap).alias("trap"),
            "team",
            count(speed_col).alias("readings"),
            F.max(speed_col).alias("top_speed"),
            avg(speed_col).alias("mean_speed"),
        )
        for trap, speed_col in zip(SPEED_TRAPS, SPEEDS)
    )
    team_speeds = materialize(
        laps.where(has_team())
        .groupBy(*RACE_KEY, "team")
        .agg(array(*trap_stats).alias("traps"))
        .select(*RACE_KEY, inline("traps"))
        .where(col("readings") > 0)
    )
    race_trap_key = [*RACE_KEY, "trap"]
    ranked = with_rank(
        team_speeds, race_trap_key, "top_speed", "speed_rank", descending=True
    )
    best_speeds = team_speeds.groupBy(*race_trap_key).agg(
        F.max("top_speed").alias("best_speed")
    )
    deficit = (col("best_speed") - col("top_speed")).alias("deficit")
    return join_lookup(ranked, best_speeds, race_trap_key).select(
        *team_speeds.columns, deficit, "speed_rank"
    )
