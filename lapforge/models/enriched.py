"""Enrichment: add stint-level and race-level context to each lap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lapforge.functions.laps import is_green, is_outlap, is_pit_lap
from lapforge.models.tables import ENRICHED
from lapforge.operators.increments import filter_to_incoming_races
from lapforge.operators.joins import join_lookup, matching, materialize_lookup
from lapforge.operators.ordered import with_row_number
from lapforge.schemas import RACE_KEY, STAGED_LAPS, STINT_KEY

# Duplicate laps are ordered by load time and then by their values, so that row numbers are deterministic.
_LAP_ORDER = ("lap_number", "loaded_at")
_TIE_BREAKERS = tuple(
    name for name in STAGED_LAPS if name not in (*STINT_KEY, *_LAP_ORDER)
)
# The only columns needed from a race's other laps to enrich a new lap.
CONTEXT_COLUMNS = (*STINT_KEY, *_LAP_ORDER, "lap_time_sec")


def enrich_laps(staged: DataFrame) -> DataFrame:
    """Add flags, ``stint_lap_number`` and ``gap_to_fastest_lap_sec`` to every staged row.

    Both measures are computed over all laps, so ``staged`` must contain complete races. It is scanned twice:
    first five columns for the fastest laps and stint sizes, and then in full.
    """
    fastest_times, max_stint_size = _compute_race_stats(staged)
    numbered = with_stint_lap_number(staged, max_stint_size)
    return with_flags(_with_gap(numbered, fastest_times)).select(*ENRICHED.layout)


def enrich_new_laps(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Enrich newly staged laps incrementally, reading only the context columns of their races' ``existing`` laps."""
    race_context = filter_to_incoming_races(existing.select(*CONTEXT_COLUMNS), incoming)
    fastest_times, max_stint_size = _compute_race_stats(
        race_context.union(incoming.select(*CONTEXT_COLUMNS))
    )
    numbered = with_incremental_stint_lap_number(incoming, race_context, max_stint_size)
    return with_flags(_with_gap(numbered, fastest_times)).select(*ENRICHED.layout)


def with_flags(laps: DataFrame) -> DataFrame:
    """Add flags for green-flag laps, pit laps (ending in the pit lane) and outlaps (starting there)."""
    return laps.withColumns(
        {
            "is_green_flag_lap": is_green(),
            "is_pit_lap": is_pit_lap(),
            "is_outlap": is_outlap(),
        }
    )


def with_stint_lap_number(
    laps: DataFrame, max_stint_size: int | None = None
) -> DataFrame:
    """Add a 1-based row number within each stint, regardless of the pit columns."""
    return with_row_number(
        laps,
        STINT_KEY,
        (*_LAP_ORDER, *_TIE_BREAKERS),
        "stint_lap_number",
        max_stint_size,
    )


def with_incremental_stint_lap_number(
    incoming: DataFrame, existing: DataFrame, max_stint_size: int | None = None
) -> DataFrame:
    """Add ``stint_lap_number`` to incoming laps, accounting for existing laps. Only the affected stints are sorted."""
    stint_context = matching(
        existing.select(*STINT_KEY, *_LAP_ORDER), incoming.select(*STINT_KEY).distinct()
    )
    combined = incoming.withColumn("has_arrived", lit(True)).unionByName(
        stint_context, allowMissingColumns=True
    )
    return (
        with_stint_lap_number(combined, max_stint_size)
        .where("has_arrived")
        .drop("has_arrived")
    )


def with_gap_to_fastest(laps: DataFrame, among: DataFrame) -> DataFrame:
    """Add each lap's gap to the fastest lap of the same race in ``among``.

    Uses an aggregate and a join rather than a window, which would put a skewed race into a single task.
    """
    fastest_times = materialize_lookup(
        among.groupBy(*RACE_KEY).agg(F.min("lap_time_sec").alias("race_best_sec"))
    )
    return _with_gap(laps, fastest_times.rows)


def _compute_race_stats(laps: DataFrame) -> tuple[DataFrame, int]:
    """Compute each race's fastest lap time and the row count of the largest stint in a single pass."""
    stint_stats = laps.groupBy(*STINT_KEY).agg(
        count("*").alias("rows"), F.min("lap_time_sec").alias("best_sec")
    )
    race_stats = stint_stats.groupBy(*RACE_KEY).agg(
        F.max("rows").alias("rows"), F.min("best_sec").alias("race_best_sec")
    )
    race_lookup = materialize_lookup(race_stats, largest=F.max("rows"))
    return race_lookup.rows.drop("rows"), race_lookup.measured["largest"] or 0


def _with_gap(laps: DataFrame, fastest_times: DataFrame) -> DataFrame:
    gap = col("lap_time_sec") - col("race_best_sec")
    return (
        join_lookup(laps, fastest_times, RACE_KEY)
        .withColumn("gap_to_fastest_lap_sec", gap)
        .drop("race_best_sec")
    )
