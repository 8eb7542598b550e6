"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the number of laps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from lapforge.analytics.venues import with_venue
from lapforge.functions.clock import utc_date
from lapforge.functions.laps import is_clean
from lapforge.models.current import has_lap_key
from lapforge.models.staging import stage_laps
from lapforge.operators.joins import join_lookup, materialize_lookup
from lapforge.schemas import LAP_KEY

# Quantile sketches have a relative rank error of about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Percentile ranks are quantized into 2 ** PERCENTILE_BITS steps.
PERCENTILE_BITS = 8
# HyperLogLog distinct counts use 2 ** DISTINCT_BITS registers, for a standard error of 0.8%.
DISTINCT_BITS = 14

_PERCENTS = (10, 50, 90, 99)


def lap_time_quantiles(staged: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of clean lap times per venue, season and compound."""
    quantiles = percentile_approx(
        "lap_time_sec", [percent / 100 for percent in _PERCENTS], QUANTILE_ACCURACY
    )
    return (
        with_venue(staged.where(is_clean()), calendar)
        .groupBy("venue", "year", "tyre_compound")
        .agg(
            count("*").alias("clean_laps"),
            *(
                quantiles[index].alias(f"p{percent}_sec")
                for index, percent in enumerate(_PERCENTS)
            ),
        )
    )


def lap_percentiles(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """For each clean lap, estimate the fraction of its venue's clean laps that are at least as fast, within 0.005.

    Avoids sorting the laps by looking up each time in a fixed-size array of quantiles for its venue.
    """
    steps = 2**PERCENTILE_BITS
    quantiles = percentile_approx(
        "lap_time_sec",
        [step / steps for step in range(1, steps + 1)],
        QUANTILE_ACCURACY,
    )
    clean_laps = with_venue(
        laps.where(is_clean()).select(*LAP_KEY, "lap_time_sec"), calendar
    )
    venue_quantiles = materialize_lookup(
        clean_laps.groupBy("venue").agg(quantiles.alias("quantiles"))
    )
    # Binary search for the number of quantiles at or below the lap time, resolving one bit per projection.
    ranked = join_lookup(
        clean_laps, venue_quantiles.rows, ["venue"], "inner"
    ).withColumn("reached", lit(0))
    rank = col("reached")
    for bit in range(PERCENTILE_BITS, -1, -1):
        candidate_rank = rank + 2**bit
        should_advance = get("quantiles", candidate_rank - 1) <= col("lap_time_sec")
        ranked = ranked.withColumn(
            "reached", when(should_advance, candidate_rank).otherwise(rank)
        )
    return ranked.select(
        *LAP_KEY, "venue", "lap_time_sec", (rank / steps).alias("percentile")
    )


def distinct_laps_by_day(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct laps per load date, with cumulative distinct lap and driver estimates."""
    daily_sketches = (
        stage_laps(raw)
        .where(has_lap_key())
        .groupBy(utc_date(col("loaded_at")).alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*LAP_KEY), DISTINCT_BITS).alias("laps"),
            hll_sketch_agg(xxhash64("driver"), DISTINCT_BITS).alias("drivers"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("load_date")
    return daily_sketches.select(
        "load_date",
        "row_count",
        hll_sketch_estimate("laps").alias("laps_loaded"),
        hll_sketch_estimate(hll_union_agg("laps").over(cumulative_window)).alias(
            "laps_so_far"
        ),
        hll_sketch_estimate(hll_union_agg("drivers").over(cumulative_window)).alias(
            "drivers_so_far"
        ),
    )
