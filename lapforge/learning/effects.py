"""Estimate driver pace, controlling for circuit, conditions and field strength."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, exp, log, median

from lapforge.functions.laps import is_clean
from lapforge.operators.joins import join_lookup
from lapforge.operators.lineage import store
from lapforge.operators.solver import minimise
from lapforge.schemas import ENTRY_KEY, RACE_KEY

MIN_CLEAN_LAPS = 5


def pace_effects(laps: DataFrame) -> DataFrame:
    """Fit each driver's ``pace_factor`` to median clean lap times, with race fixed effects. Values below 1 are faster."""
    entries = store(
        laps.where(is_clean() & (col("lap_time_sec") > 0))
        .groupBy(*ENTRY_KEY)
        .agg(
            count("*").alias("clean_laps"),
            log(median("lap_time_sec")).alias("log_time"),
        )
        .where(col("clean_laps") >= MIN_CLEAN_LAPS)
        .drop("clean_laps")
    )
    effects = minimise(
        entries.select("driver").distinct(), partial(_build_pace_loss_terms, entries)
    )
    race_counts = entries.groupBy("driver").agg(count("*").alias("races"))
    return race_counts.join(
        effects.select("driver", exp("value").alias("pace_factor")), "driver"
    )


def _build_pace_loss_terms(entries: DataFrame, effects: DataFrame) -> DataFrame:
    """Build the slope and curvature terms for the driver effects. Optimal race effects are mean residuals, not unknowns."""
    entries_with_effects = join_lookup(entries, effects, ["driver"], "inner")
    residual = col("log_time") - col("value")
    race_effects = entries_with_effects.groupBy(*RACE_KEY).agg(
        avg(residual).alias("race_effect"), count("*").alias("field")
    )
    return join_lookup(
        entries_with_effects, race_effects.hint("merge"), RACE_KEY, "inner"
    ).select(
        "driver",
        (col("race_effect") - residual).alias("slope"),
        (1 - 1 / col("field")).alias("curvature"),
    )
