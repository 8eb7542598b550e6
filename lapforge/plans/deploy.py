"""Deploy the raw table and the five models as managed tables in a configurable catalog and format.

Follows the same rules as :mod:`lapforge.plans.build`. Managed tables don't track consumed runs, so an incremental
update compares the key columns of source and target, and reads the remaining columns only for new keys.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit

from lapforge.models import marts
from lapforge.models.enriched import CONTEXT_COLUMNS, enrich_new_laps, enrich_laps
from lapforge.models.staging import filter_raw_by_keys, stage_laps
from lapforge.models.tables import (
    ENRICHED,
    MODELS,
    RACE_PACE,
    RACE_SUMMARY,
    RAW,
    STAGING,
    TYRE_STRATEGY,
)
from lapforge.operators.increments import filter_to_incoming_races, filter_new_rows
from lapforge.operators.joins import excluding, matching, materialize_lookup
from lapforge.operators.lineage import scratch_scope, store
from lapforge.operators.partitions import repartition_small_scan
from lapforge.plans.steps import run_concurrently
from lapforge.schemas import ENTRY_KEY, LAP_KEY, STINT_KEY
from lapforge.sources.managed import ManagedTable, ManagedWarehouse

log = logging.getLogger(__name__)

DEPLOYED_TABLES = (RAW, *MODELS)


def deploy(warehouse: ManagedWarehouse, raw_rows: DataFrame | None = None) -> None:
    """Create missing tables, append ``raw_rows`` if provided, and update the five models.

    An unusable catalog or format fails before any rows are written. Reruns without new raw rows are idempotent.
    """
    warehouse.prepare(DEPLOYED_TABLES)
    raw, staging, enriched = map(warehouse.table, (RAW, STAGING, ENRICHED))
    if raw_rows is not None:
        raw.append(repartition_small_scan(raw_rows))

    def build_staging(keys: DataFrame | None) -> DataFrame:
        return stage_laps(
            raw.read() if keys is None else filter_raw_by_keys(raw.read(), keys)
        )

    def build_enriched(keys: DataFrame | None) -> DataFrame:
        if keys is None:
            return enrich_laps(staging.read())
        race_laps = filter_to_incoming_races(staging.read(), keys)
        # Enrichment reads both inputs several times, so materialize them to avoid repeating the key join.
        existing_laps = store(excluding(race_laps, keys).select(*CONTEXT_COLUMNS))
        return enrich_new_laps(store(matching(race_laps, keys)), existing_laps)

    def build_mart(
        aggregate: Callable[[DataFrame], DataFrame], keys: DataFrame | None
    ) -> DataFrame:
        return aggregate(
            enriched.read()
            if keys is None
            else matching(filter_to_incoming_races(enriched.read(), keys), keys)
        )

    with scratch_scope():
        _append_new_rows(staging, stage_laps(raw.read()), LAP_KEY, build_staging)
        _append_new_rows(enriched, staging.read(), LAP_KEY, build_enriched)
        stints = warehouse.table(TYRE_STRATEGY)
        summary = warehouse.table(RACE_SUMMARY)
        laps = enriched.read()
        run_concurrently(
            warehouse.spark,
            partial(
                _append_new_rows,
                stints,
                laps,
                STINT_KEY,
                partial(build_mart, marts.tyre_strategy),
            ),
            partial(
                _append_new_rows,
                summary,
                laps,
                ENTRY_KEY,
                partial(build_mart, marts.race_summary),
            ),
            partial(warehouse.table(RACE_PACE).replace, marts.compute_race_pace(laps)),
        )


def describe_deployment(warehouse: ManagedWarehouse) -> DataFrame:
    """Return each table's layer, storage format, managed flag, row count and distinct driver count."""

    def describe_table(table: ManagedTable) -> DataFrame:
        table_format, is_managed = table.storage()
        return table.read().agg(
            lit(table.spec.name).alias("model"),
            lit(table.spec.layer).alias("layer"),
            lit(table_format).alias("table_format"),
            lit(is_managed).alias("is_managed"),
            count("*").alias("row_count"),
            count_distinct("driver").alias("drivers"),
        )

    return reduce(
        DataFrame.union,
        (describe_table(warehouse.table(spec)) for spec in DEPLOYED_TABLES),
    )


def _append_new_rows(
    target: ManagedTable,
    source: DataFrame,
    key: Sequence[str],
    rows_for: Callable[[DataFrame | None], DataFrame],
) -> None:
    """Append rows for source keys known to be absent from the target. ``rows_for(None)`` builds the rows for all keys."""
    existing_keys = target.read().select(*key)
    if existing_keys.isEmpty():
        target.append(rows_for(None))
        log.info("Filled %s.", target.name)
        return
    missing_keys = materialize_lookup(
        _find_missing_keys(source.select(*key), existing_keys)
    )
    new_keys = materialize_lookup(
        filter_new_rows(missing_keys.rows, existing_keys, key)
    )
    if new_keys.size:
        target.append(rows_for(new_keys.rows))
    log.info("Found %d new keys for %s.", new_keys.size, target.name)


def _find_missing_keys(source_keys: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Return distinct source keys missing from the target (null-safe). An anti-join would shuffle each side twice."""
    combined = source_keys.withColumn("is_stored", lit(False)).union(
        target_keys.withColumn("is_stored", lit(True))
    )
    keys = combined.groupBy(*source_keys.columns).agg(
        bool_or("is_stored").alias("is_stored")
    )
    return keys.where(~col("is_stored")).drop("is_stored")
