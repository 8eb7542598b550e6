"""Build each warehouse layer from the stored upstream layer.

Staging, enriched laps, tyre strategy and race summary are append-only: a run inserts only rows whose key
cannot match an existing key, and never updates a stored row. The pace mart is fully refreshed. For tables
that apply corrections, see :mod:`lapforge.plans.corrections`.
"""

import logging
from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from lapforge.models import marts
from lapforge.models.enriched import enrich_new_laps, enrich_laps
from lapforge.models.staging import stage_laps, get_quarantined_rows
from lapforge.models.tables import (
    ENRICHED,
    MODELS,
    RACE_PACE,
    RACE_SUMMARY,
    RAW,
    STAGING,
    STAGING_QUARANTINE,
    TYRE_STRATEGY,
)
from lapforge.operators.increments import filter_new_rows
from lapforge.operators.lineage import store
from lapforge.operators.partitions import repartition_small_scan
from lapforge.plans.steps import catch_up, run_concurrently
from lapforge.schemas import ENTRY_KEY, LAP_KEY, RACE_KEY, STINT_KEY
from lapforge.sources.tables import Progress, Table, WriteResult
from lapforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYERS = ("stg", "int", "mart")


def build(
    warehouse: Warehouse, select: Collection[str] = LAYERS, strict: bool = False
) -> None:
    """Build the layers or tables named in ``select``. A failure stops the run before the next layer."""
    unknown = set(select) - {*LAYERS, *(model.name for model in MODELS)}
    if unknown:
        raise ValueError(f"No such layer or table: {', '.join(sorted(unknown))}")
    builders = {
        STAGING: partial(build_staging, strict=strict),
        ENRICHED: build_enriched,
        RACE_PACE: build_race_pace,
        TYRE_STRATEGY: build_tyre_strategy,
        RACE_SUMMARY: build_race_summary,
    }
    for layer in LAYERS:
        selected_models = [
            model
            for model in MODELS
            if model.layer == layer and (layer in select or model.name in select)
        ]
        run_concurrently(
            warehouse.spark,
            *(partial(builders[model], warehouse) for model in selected_models),
        )


def rebuild(warehouse: Warehouse, strict: bool = False) -> None:
    """Fully refresh all five tables from the raw table, so that previously written rows reflect late-arriving laps.

    Tables are dropped in reverse dependency order, so an interruption never leaves a table without its source.
    """
    for model in reversed(MODELS):
        warehouse.table(model).drop()
    build(warehouse, strict=strict)


def build_staging(warehouse: Warehouse, strict: bool = False) -> None:
    """Cast unprocessed raw loads, append the new laps and quarantine rows with an invalid race key or load time."""
    raw, staging, quarantine = map(warehouse.table, (RAW, STAGING, STAGING_QUARANTINE))

    def append_laps(batch_df: DataFrame, progress: Progress) -> WriteResult:
        laps = stage_laps(repartition_small_scan(batch_df), strict)
        # Finding the new laps takes several passes, so checkpoint to avoid parsing the raw strings each time.
        return staging.append(
            (
                filter_new_rows(store(laps), staging.read(), LAP_KEY)
                if staging.exists()
                else laps
            ),
            progress,
        )

    def append_quarantined(batch_df: DataFrame, progress: Progress) -> WriteResult:
        return quarantine.append(get_quarantined_rows(batch_df), progress)

    run_concurrently(
        warehouse.spark,
        partial(catch_up, staging, raw, append_laps),
        partial(catch_up, quarantine, raw, append_quarantined),
    )


def build_enriched(warehouse: Warehouse) -> None:
    """Enrich and append the newly staged laps, comparing them with all staged laps of the same race.

    This table holds exactly the keys of the staging runs it has consumed, and staging appends only
    new keys, so no further check against existing keys is needed.
    """
    staging = warehouse.table(STAGING)
    enriched = warehouse.table(ENRICHED)

    def append_enriched(batch_df: DataFrame, progress: Progress) -> WriteResult:
        if not enriched.last_run():
            return enriched.append(enrich_laps(batch_df), progress)
        processed_laps = staging.read(last_run=enriched.consumed(STAGING.name))
        return enriched.append(enrich_new_laps(batch_df, processed_laps), progress)

    catch_up(enriched, staging, append_enriched)


def build_tyre_strategy(warehouse: Warehouse) -> None:
    """Incrementally load the tyre strategy mart from the enriched laps."""
    catch_up(
        warehouse.table(TYRE_STRATEGY),
        warehouse.table(ENRICHED),
        partial(append_stints, warehouse),
    )


def build_race_summary(warehouse: Warehouse) -> None:
    """Incrementally load the race summary mart from the enriched laps."""
    catch_up(
        warehouse.table(RACE_SUMMARY),
        warehouse.table(ENRICHED),
        partial(append_entries, warehouse),
    )


def build_race_pace(warehouse: Warehouse) -> None:
    """Recompute and overwrite the race pace mart."""
    mart = warehouse.table(RACE_PACE)
    write_result = mart.replace(
        marts.compute_race_pace(warehouse.table(ENRICHED).read())
    )
    log.info("Replaced %s with %d rows.", mart.name, write_result.row_count)


def append_stints(
    warehouse: Warehouse, new_laps: DataFrame, progress: Progress | None = None
) -> WriteResult:
    """Append the stints of newly enriched laps that are not yet in the tyre strategy mart.

    Any stint with a previously processed lap was either written or permanently excluded in that lap's run.
    A new stint is therefore fully contained in ``new_laps``, and no earlier laps are read.
    """
    mart = warehouse.table(TYRE_STRATEGY)
    return mart.append(
        marts.tyre_strategy(_filter_not_in_table(new_laps, mart, STINT_KEY)), progress
    )


def append_entries(
    warehouse: Warehouse, new_laps: DataFrame, progress: Progress | None = None
) -> WriteResult:
    """Append the driver-race entries that are not yet in the race summary, like :func:`append_stints`."""
    mart = warehouse.table(RACE_SUMMARY)
    return mart.append(
        marts.race_summary(_filter_not_in_table(new_laps, mart, ENTRY_KEY)), progress
    )


def describe_layers(warehouse: Warehouse) -> DataFrame:
    """Return the row count, driver count, fastest lap and latest load time per race for each of the five tables."""
    model_dfs = []
    for model in MODELS:
        lap_time = col(
            "lap_time_sec" if "lap_time_sec" in model.layout else "fastest_lap_sec"
        )
        df = warehouse.table(model).read()
        model_dfs.append(
            df.select(
                lit(model.name).alias("model"),
                *ENTRY_KEY,
                lap_time.alias("time_sec"),
                "loaded_at",
            )
        )
    return (
        reduce(DataFrame.unionByName, model_dfs)
        .groupBy("model", *RACE_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("driver").alias("drivers"),
            F.min("time_sec").alias("fastest_lap_sec"),
            F.max("loaded_at").alias("loaded_at"),
        )
    )


def _filter_not_in_table(df: DataFrame, table: Table, key: Sequence[str]) -> DataFrame:
    return filter_new_rows(df, table.read(), key) if table.exists() else df
