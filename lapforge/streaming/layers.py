"""Streaming jobs for the warehouse layers: ingestion, staging, latest laps, race summary and quality checks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from lapforge.functions.columns import any_of, all_not_null
from lapforge.ingest.feed import (
    to_raw_rows,
    current_load_timestamp,
    get_loaded_rounds,
    filter_race_laps,
    get_race_laps_for_rounds,
)
from lapforge.models.enriched import with_flags
from lapforge.models.marts import aggregate_entry_totals, build_summary_from_totals
from lapforge.models.staging import (
    has_required_values,
    stage_laps,
    typed_value,
    get_quarantined_rows,
)
from lapforge.models.tables import LATEST, RAW, STAGING, STAGING_QUARANTINE
from lapforge.operators.increments import filter_new_rows
from lapforge.operators.joins import excluding, matching, materialize_lookup
from lapforge.operators.lineage import store
from lapforge.operators.partitions import repartition_small_scan
from lapforge.plans.corrections import merge_delivery
from lapforge.plans.steps import run_concurrently
from lapforge.quality.suite import SEASONS, staging_checks
from lapforge.schemas import ENTRY_KEY, LAP_KEY, LAP_COLUMNS
from lapforge.sources.tables import Progress, Table
from lapforge.sources.warehouse import Warehouse
from lapforge.streaming.sinks import make_idempotent_writer, start_stream, start_upserts
from lapforge.streaming.tables import (
    LIVE_ENTRY_TOTALS,
    LIVE_RACE_SUMMARY,
    LOAD_QUALITY,
    SKIPPED_ROUNDS,
    STAGING_RUNS,
)

_STAGING_STREAM = "staging_stream"


def start_feed_ingest(
    warehouse: Warehouse, feed: DataFrame, calendar: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append the race laps of scheduled rounds to the raw table as they arrive.

    The set of already loaded rounds is computed and persisted once, on the first start. Otherwise a
    round's first batch would mark it as loaded and its remaining laps would be skipped.
    """
    raw = warehouse.table(RAW)
    skipped_rounds = warehouse.table(SKIPPED_ROUNDS)
    if not skipped_rounds.last_run():
        skipped_rounds.replace(get_loaded_rounds(raw.read_or_empty()))
    pending_rounds = excluding(calendar, skipped_rounds.read())

    def append_batch(batch: DataFrame, progress: Progress) -> None:
        raw.append(
            to_raw_rows(
                get_race_laps_for_rounds(batch, pending_rounds),
                current_load_timestamp(),
            ),
            progress,
        )

    return start_stream(
        warehouse,
        "feed_stream",
        filter_race_laps(feed),
        make_idempotent_writer(raw, append_batch),
        every,
    )


def run_staging(warehouse: Warehouse, raw: DataFrame) -> None:
    """Stage the raw files that have arrived since the last run, then stop.

    As in the batch job, rows are deduplicated against earlier runs but not within the current run.
    A run may span many batches and restarts; it lasts until it has been recorded as finished.
    """
    staging, quarantine, finished_runs = map(
        warehouse.table, (STAGING, STAGING_QUARANTINE, STAGING_RUNS)
    )
    staging.create()
    last_finished_batch = finished_runs.consumed(_STAGING_STREAM)
    existing_laps = _read_finished_runs(staging, last_finished_batch)

    def append_laps(batch: DataFrame, progress: Progress) -> None:
        laps = stage_laps(repartition_small_scan(batch))
        staging.append(
            (
                laps
                if existing_laps is None
                else filter_new_rows(store(laps), existing_laps, LAP_KEY)
            ),
            progress,
        )

    write_staging = make_idempotent_writer(staging, append_laps)
    write_quarantine = make_idempotent_writer(quarantine, quarantine.append)

    def write_batch(batch: DataFrame, progress: Progress) -> None:
        rejected_rows = get_quarantined_rows(batch)
        run_concurrently(
            warehouse.spark,
            partial(write_staging, batch, progress),
            partial(write_quarantine, rejected_rows, progress),
        )

    start_stream(
        warehouse, _STAGING_STREAM, raw, write_batch, every=None
    ).awaitTermination()
    last_batch = staging.consumed(_STAGING_STREAM)
    if last_batch > last_finished_batch:
        run_record = warehouse.spark.range(
            last_batch, last_batch + 1, numPartitions=1
        ).toDF(*STAGING_RUNS.layout)
        finished_runs.append(run_record, Progress(_STAGING_STREAM, last_batch))


def start_latest_laps(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge each batch of raw rows into the latest laps table. The table itself is the only state."""
    latest = warehouse.table(LATEST)
    merge_batch = make_idempotent_writer(latest, partial(merge_delivery, warehouse))
    return start_stream(warehouse, "latest_laps_stream", raw, merge_batch, every)


def start_race_summary(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a race summary in which late-arriving laps can update any row.

    A new first or last lap changes the positions on all of a driver's rows, including those under another
    team spelling that is not in the batch. The totals are therefore persisted first, and every affected
    driver's rows are then rebuilt from them.
    """
    totals = warehouse.table(LIVE_ENTRY_TOTALS)
    summary = warehouse.table(LIVE_RACE_SUMMARY)
    upsert_totals = make_idempotent_writer(totals, totals.upsert)
    summary.claim()

    def update_summary(changed_totals: DataFrame, progress: Progress) -> None:
        upsert_totals(changed_totals, progress)
        last_consumed_run = summary.consumed(totals.spec.name)
        latest_run = totals.last_run()
        if last_consumed_run < latest_run:
            affected_totals = totals.read()
            if last_consumed_run >= 0:
                entry_keys = materialize_lookup(
                    totals.changed_keys(last_consumed_run + 1, latest_run)
                    .select(*ENTRY_KEY)
                    .distinct()
                ).rows
                affected_totals = matching(totals.read_races_of(entry_keys), entry_keys)
            summary.compact_newest()
            summary.upsert(
                build_summary_from_totals(affected_totals),
                Progress(totals.spec.name, latest_run),
            )

    running_totals = aggregate_entry_totals(with_flags(stage_laps(raw)))
    return start_stream(
        warehouse,
        summary.spec.name,
        running_totals,
        update_summary,
        every,
        mode="update",
    )


def start_load_quality(
    warehouse: Warehouse,
    raw: DataFrame,
    every: str | None = None,
    seasons: Sequence[int] = SEASONS,
) -> StreamingQuery:
    """Maintain per-load counts of the rows that pass and fail the row-level staging checks."""
    return start_upserts(
        warehouse, LOAD_QUALITY, compute_load_quality(raw, seasons), every
    )


def compute_load_quality(raw: DataFrame, seasons: Sequence[int] = SEASONS) -> DataFrame:
    """Count the rows per load timestamp that are rejected by staging, have nulls or invalid values, or are valid."""
    checks = staging_checks(seasons)
    is_staged = has_required_values()
    has_null = ~all_not_null(*checks.not_null)
    has_bad_value = any_of(check.is_broken() for check in checks.accepted_values)
    return (
        raw.select(col("loaded_at").alias("load_stamp"), *map(typed_value, LAP_COLUMNS))
        .groupBy("load_stamp")
        .agg(
            count("*").alias("row_count"),
            count_if(~is_staged).alias("rejected_rows"),
            count_if(is_staged & has_null).alias("null_rows"),
            count_if(is_staged & has_bad_value).alias("bad_value_rows"),
            count_if(is_staged & ~has_null & ~has_bad_value).alias("good_rows"),
        )
    )


def _read_finished_runs(staging: Table, last_finished_batch: int) -> DataFrame | None:
    """Read the staged rows to deduplicate against, excluding this stream's writes since its last finished run."""
    runs = staging.runs()
    unfinished_runs = [
        number
        for number, run in runs.items()
        if run.source == _STAGING_STREAM and run.offset > last_finished_batch
    ]
    if len(unfinished_runs) == len(runs):
        return None
    return staging.read(numbered=True).where(~col("run_number").isin(unfinished_runs))
