"""Jobs for the tables that apply corrections and late-arriving laps, unlike the append-only layers."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from lapforge.models.current import (
    detect_lap_changes,
    build_revision_history,
    get_laps_missing_key,
)
from lapforge.models.marts import compute_race_pace_from_staged
from lapforge.models.staging import stage_laps
from lapforge.models.tables import (
    CURRENT_RACE_PACE,
    LATEST,
    LATEST_QUARANTINE,
    RAW,
    REVISION_HISTORY,
)
from lapforge.operators.lineage import scratch_scope, store
from lapforge.operators.partitions import repartition_small_scan
from lapforge.plans.steps import catch_up, run_concurrently
from lapforge.schemas import RACE_KEY
from lapforge.sources.tables import Progress, WriteResult
from lapforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def merge_latest_laps(warehouse: Warehouse) -> None:
    """Merge unprocessed raw loads into the latest laps table and quarantine rows with a missing lap key."""
    raw, latest, quarantine = map(warehouse.table, (RAW, LATEST, LATEST_QUARANTINE))

    def quarantine_laps_missing_key(
        batch: DataFrame, progress: Progress
    ) -> WriteResult:
        return quarantine.append(get_laps_missing_key(batch), progress)

    run_concurrently(
        warehouse.spark,
        partial(catch_up, latest, raw, partial(merge_delivery, warehouse)),
        partial(catch_up, quarantine, raw, quarantine_laps_missing_key),
    )


def merge_delivery(
    warehouse: Warehouse, delivery: DataFrame, progress: Progress | None = None
) -> WriteResult:
    """Upsert raw rows into the latest laps table. The merge is idempotent."""
    latest = warehouse.table(LATEST)
    staged = stage_laps(repartition_small_scan(delivery))
    current = None
    with scratch_scope():
        if latest.last_run():
            staged = store(staged)
            current = latest.read_races_of(staged)
        # The changes are already in this sort order, which enables page skipping on race filters without another shuffle.
        return latest.upsert(
            detect_lap_changes(staged, current).sortWithinPartitions(*RACE_KEY),
            progress,
        )


def refresh_current_pace(warehouse: Warehouse) -> None:
    """Recompute pace for races with laps inserted or updated since the last refresh.

    Each affected race is replaced in full, because a new fastest lap changes the gap for every driver.
    """
    latest = warehouse.table(LATEST)
    mart = warehouse.table(CURRENT_RACE_PACE)
    last_consumed_run = mart.consumed(LATEST.name)
    last_source_run = latest.last_run()
    if last_consumed_run >= last_source_run:
        log.info("%s is up to date.", mart.name)
        return
    if mart.exists():
        changed_races = (
            latest.changed_keys(last_consumed_run + 1, last_source_run)
            .select(*RACE_KEY)
            .distinct()
        )
        laps = latest.read_races_of(changed_races)
    else:
        laps = latest.read(last_run=last_source_run)
        changed_races = None
    result = mart.upsert(
        compute_race_pace_from_staged(laps),
        Progress(LATEST.name, last_source_run),
        clear=changed_races,
    )
    log.info("Refreshed %s in run %d.", mart.name, result.run_number)


def rebuild_revision_history(warehouse: Warehouse) -> None:
    """Overwrite the history table. It can't be appended to, as an out-of-order row may belong anywhere in a lap's history."""
    warehouse.table(REVISION_HISTORY).replace(
        build_revision_history(
            stage_laps(repartition_small_scan(warehouse.table(RAW).read()))
        )
    )
