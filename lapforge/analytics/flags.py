"""Track status analytics: yellow flags, safety cars and red flags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    contains,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from lapforge.functions.columns import all_not_null, as_bigint
from lapforge.functions.laps import is_clean, is_flying, is_pit_lap, under_caution
from lapforge.operators.joins import join_lookup
from lapforge.operators.medians import aggregate_with_medians
from lapforge.schemas import RACE_KEY, RACE_LAP_KEY

# All track status codes; 1 means a clear track.
STATUS_CODES = range(1, 8)
# Track status codes for each caution type, in descending order of severity.
CAUTION_STATUS_CODES = {
    "red": "5",
    "safety_car": "34",
    "virtual_safety_car": "67",
    "yellow": "2",
}


def caution_periods(laps: DataFrame) -> DataFrame:
    """Group consecutive laps with any car under caution, reporting the most severe type and driver and pit counts."""
    # The window input has one row per lap number, regardless of the number of drivers.
    row_number = F.row_number().over(
        Window.partitionBy(*RACE_KEY).orderBy("lap_number")
    )
    periods = (
        laps.where(under_caution())
        .select(*RACE_LAP_KEY)
        .distinct()
        .withColumn("period", as_bigint("lap_number") - row_number)
    )
    caution_types = (
        when(bool_or(col("track_status").rlike(f"[{codes}]")), name)
        for name, codes in CAUTION_STATUS_CODES.items()
    )
    return (
        join_lookup(
            laps.where(under_caution() | is_pit_lap()), periods, RACE_LAP_KEY, "inner"
        )
        .groupBy(*RACE_KEY, "period")
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            coalesce(*caution_types).alias("kind"),
            count_distinct(when(under_caution(), col("driver"))).alias(
                "drivers_affected"
            ),
            count_if(is_pit_lap()).alias("pit_entries"),
        )
        .drop("period")
    )


def track_status_impact(laps: DataFrame) -> DataFrame:
    """Compute each status code's frequency and mean ratio of lap time to the race's clean-lap median, per season."""
    race_medians = aggregate_with_medians(
        laps.where(is_clean()), RACE_KEY, typical_sec="lap_time_sec"
    )
    flying_time = when(is_flying(), col("lap_time_sec"))
    status_totals = laps.groupBy(*RACE_KEY, "track_status").agg(
        count("*").alias("laps"),
        count_if(is_pit_lap()).alias("pit_entries"),
        count(flying_time).alias("flying_laps"),
        F.sum(flying_time).alias("flying_sec"),
    )
    codes = F.filter(
        lit(list(STATUS_CODES)),
        lambda code: contains("track_status", code.cast("string")),
    )
    ratio_sum = F.sum(col("flying_sec") / col("typical_sec"))
    compared_lap_count = F.sum(when(all_not_null("typical_sec"), col("flying_laps")))
    return (
        join_lookup(status_totals, race_medians.where(col("typical_sec") > 0), RACE_KEY)
        .withColumn("status_code", explode(codes))
        .groupBy("year", "status_code")
        .agg(
            F.sum("laps").alias("laps"),
            count_distinct("round_number").alias("races"),
            F.sum("pit_entries").alias("pit_entries"),
            try_divide(ratio_sum, compared_lap_count).alias("mean_time_ratio"),
        )
    )
