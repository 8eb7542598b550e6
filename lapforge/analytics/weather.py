"""Weather analytics: tyre performance by rainfall and track temperature."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    floor,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from lapforge.functions.columns import all_not_null, as_bigint
from lapforge.functions.laps import WET_COMPOUNDS, is_clean, on_dry_tyres
from lapforge.operators.joins import join_lookup
from lapforge.schemas import RACE_KEY, RACE_LAP_KEY, STINT_KEY

# Valid track temperature range in degrees Celsius. Out-of-range readings indicate a faulty sensor.
POSSIBLE_TRACK_TEMP_C = (-50, 100)


def aggregate_lap_weather(weather: DataFrame) -> DataFrame:
    """Aggregate readings per race and lap: whether any reported rain, and the mean valid track temperature."""
    valid_temp = when(
        col("track_temp_c").between(*POSSIBLE_TRACK_TEMP_C), col("track_temp_c")
    )
    readings = weather.distinct().groupBy(*RACE_LAP_KEY)
    return readings.agg(
        bool_or("is_raining").alias("is_raining"), avg(valid_temp).alias("track_temp_c")
    )


def drying_track_crossover(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the dry-tyre share and time gain by laps since the last rain (0 while raining).

    Only clean laps are included. The gain is the mean wet-tyre lap time minus the mean dry-tyre lap time,
    averaged over race laps where both were used, to control for circuit and conditions.
    """
    # Each window partition holds only one row per lap number.
    running_window = Window.partitionBy(*RACE_KEY).orderBy("lap_number")
    last_rain_lap = F.max(when(col("is_raining"), col("lap_number"))).over(
        running_window
    )
    lap_weather = aggregate_lap_weather(weather).select(
        *RACE_LAP_KEY,
        (as_bigint("lap_number") - last_rain_lap).alias("laps_since_rain")
    )
    on_wet_tyres = col("tyre_compound").isin(*WET_COMPOUNDS)
    lap_time = col("lap_time_sec")
    race_laps = (
        laps.where(is_clean() & (on_wet_tyres | on_dry_tyres()))
        .groupBy(*RACE_LAP_KEY)
        .agg(
            count("*").alias("clean_laps"),
            count_if(~on_wet_tyres).alias("dry_laps"),
            (
                avg(when(on_wet_tyres, lap_time)) - avg(when(~on_wet_tyres, lap_time))
            ).alias("gain_sec"),
        )
    )
    return (
        race_laps.join(
            lap_weather.where(all_not_null("laps_since_rain")), list(RACE_LAP_KEY)
        )
        .groupBy("laps_since_rain")
        .agg(
            F.sum("clean_laps").alias("clean_laps"),
            (F.sum("dry_laps") / F.sum("clean_laps")).alias("dry_tyre_share"),
            count("gain_sec").alias("compared_race_laps"),
            avg("gain_sec").alias("dry_tyre_gain_sec"),
        )
    )


def wear_by_track_temperature(
    laps: DataFrame, weather: DataFrame, band_c: int = 5, min_laps: int = 6
) -> DataFrame:
    """Compute the within-stint slope of clean lap times per dry compound and track temperature band.

    A stint needs ``min_laps`` clean laps with a temperature and no rain, and is binned by their mean temperature.
    The result is the pooled least-squares slope, so longer stints carry more weight.
    """
    dry_weather = aggregate_lap_weather(weather).where(
        ~col("is_raining") & all_not_null("track_temp_c")
    )
    return (
        join_lookup(
            laps.where(is_clean() & on_dry_tyres() & all_not_null("stint")),
            dry_weather,
            RACE_LAP_KEY,
            "inner",
        )
        .groupBy(*STINT_KEY, "tyre_compound")
        .agg(
            count("*").alias("clean_laps"),
            # Use decimal arithmetic so that a mean on a band boundary doesn't depend on row order.
            (floor(avg(col("track_temp_c").cast("decimal(9, 3)")) / band_c) * band_c)
            .cast("int")
            .alias("from_c"),
            regr_sxy("lap_time_sec", "lap_number").alias("moment"),
            regr_sxx("lap_time_sec", "lap_number").alias("spread"),
        )
        .where(col("clean_laps") >= min_laps)
        .groupBy("tyre_compound", "from_c")
        .agg(
            count("*").alias("stints"),
            F.sum("clean_laps").alias("clean_laps"),
            try_divide(F.sum("moment"), F.sum("spread")).alias("slope_sec_per_lap"),
        )
    )
