"""Re-ingest loaded races from the feed and replace them in every layer, which the regular refresh never does.

New rows are appended to the raw table first. The races are then deleted from earlier raw runs and from downstream
layers, and a regular build repopulates them. Only runs containing an affected race are rewritten. The races are
missing downstream between the delete and the build; if the job is interrupted there, rerun the same reload.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from lapforge.ingest import feed as feed_source
from lapforge.models.staging import parse_laps, without_raw_rows_of
from lapforge.models.tables import (
    CURRENT_RACE_PACE,
    ENRICHED,
    LATEST,
    RACE_SUMMARY,
    RAW,
    STAGING,
    TYRE_STRATEGY,
)
from lapforge.operators.joins import (
    join_lookup,
    excluding,
    matching,
    materialize_lookup,
)
from lapforge.operators.lineage import materialize
from lapforge.plans.build import build
from lapforge.plans.corrections import merge_latest_laps, refresh_current_pace
from lapforge.plans.load import get_stored_laps
from lapforge.plans.steps import run_concurrently
from lapforge.schemas import LAP_KEY, RACE_KEY
from lapforge.sources.tables import Progress, Table
from lapforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Minimum ratio of feed laps to stored laps for a race. Below this threshold, the feed is probably faulty.
MIN_OFFERED_SHARE = 0.9

_RELOAD_PROGRESS = Progress("reload", 0)


def reload_rounds(
    warehouse: Warehouse,
    feed: DataFrame,
    calendar: DataFrame,
    season_range: tuple[int, int, int] | None = None,
    min_offered_share: float = MIN_OFFERED_SHARE,
) -> DataFrame:
    """Reload scheduled rounds with laps in both the raw table and the feed, optionally within (year, first round, last round).

    Returns these rounds with their ``stored_laps`` and ``offered_laps`` counts and a ``status`` of "reloaded" or "refused".
    """
    if season_range:
        year, first_round, last_round = season_range
        in_range = (col("year") == year) & col("round_number").between(
            first_round, last_round
        )
        feed = feed.where(in_range)
        calendar = calendar.where(in_range)
    raw = warehouse.table(RAW)
    # Clean up after any interrupted reload, or both its old and new laps would count as stored.
    _remove_superseded_raw_rows(raw)

    candidates = materialize(
        _find_reload_candidates(raw.read_or_empty(), feed, calendar, min_offered_share)
    )
    for row in candidates.where(col("status") == "refused").toLocalIterator():
        log_args = row.round_number, row.year, row.offered_laps, row.stored_laps
        log.warning(
            "Round %d of %d is not reloaded: the feed offers %d laps, and %d are stored.",
            *log_args
        )
    rounds_to_reload = materialize_lookup(candidates.where(col("status") == "reloaded"))
    if rounds_to_reload.size:
        laps = feed_source.get_race_laps_for_rounds(feed, rounds_to_reload.rows)
        raw.append(
            feed_source.to_raw_rows(laps, feed_source.current_load_timestamp()),
            _RELOAD_PROGRESS,
        )
        _remove_superseded_raw_rows(raw)
        _replace_in_layers(warehouse, rounds_to_reload.rows.select(*RACE_KEY))
    return candidates


def _find_reload_candidates(
    raw: DataFrame, feed: DataFrame, calendar: DataFrame, min_offered_share: float
) -> DataFrame:
    feed_laps = feed_source.get_keyed_race_laps(feed)
    rounds = materialize_lookup(
        feed_source.get_available_rounds(feed_laps, calendar)
    ).rows
    laps_by_metric = {
        "stored_laps": get_stored_laps(raw, rounds),
        "offered_laps": feed_laps.select(*LAP_KEY).distinct(),
    }
    for metric, laps in laps_by_metric.items():
        rounds = join_lookup(
            rounds,
            laps.groupBy(*RACE_KEY).agg(count("*").alias(metric)),
            RACE_KEY,
            "inner",
        )
    # Use decimal arithmetic so that a lap count exactly at the threshold passes.
    is_below_threshold = col("offered_laps") < lit(min_offered_share).cast(
        "decimal(12, 9)"
    ) * col("stored_laps")
    return rounds.withColumn(
        "status", when(is_below_threshold, "refused").otherwise("reloaded")
    )


def _remove_superseded_raw_rows(raw: Table) -> None:
    """Delete the races in the latest reload from all earlier runs."""
    reload_runs = [
        run_number
        for run_number, progress in raw.runs().items()
        if progress == _RELOAD_PROGRESS
    ]
    if reload_runs:
        last_reload_run = max(reload_runs)
        races = materialize_lookup(
            parse_laps(raw.read(last_reload_run, last_reload_run), RACE_KEY).distinct()
        ).rows
        earlier_races = (
            raw.read(last_run=last_reload_run - 1, numbered=True)
            .select(*RACE_KEY, "run_number")
            .distinct()
        )
        superseded_races = earlier_races.subtract(
            without_raw_rows_of(earlier_races, races)
        )
        _rewrite_runs(raw, superseded_races, partial(without_raw_rows_of, keys=races))


def _replace_in_layers(warehouse: Warehouse, races: DataFrame) -> None:
    def delete_races(table: Table) -> None:
        if table.exists():
            _rewrite_runs(
                table,
                matching(table.read_written(), races),
                partial(excluding, keys=races),
            )

    tables = map(
        warehouse.table, (STAGING, ENRICHED, TYRE_STRATEGY, RACE_SUMMARY, LATEST)
    )
    run_concurrently(
        warehouse.spark, *(partial(delete_races, table) for table in tables)
    )
    build(warehouse)
    if warehouse.table(LATEST).exists():
        merge_latest_laps(warehouse)
    if warehouse.table(CURRENT_RACE_PACE).exists():
        refresh_current_pace(warehouse)


def _rewrite_runs(
    table: Table, affected_rows: DataFrame, row_filter: Callable[[DataFrame], DataFrame]
) -> None:
    # Safe to collect: at most one row per run of the table.
    for (run_number,) in affected_rows.select("run_number").distinct().collect():
        result = table.rewrite(run_number, row_filter)
        log.info(
            "Rewrote run %d of %s with the %d rows of its other races.",
            run_number,
            table.name,
            result.row_count,
        )
