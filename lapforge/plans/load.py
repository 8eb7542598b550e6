"""Ingestion jobs. Each appends to the raw table in a single write, so it never leaves a round partially loaded.

A job is a no-op when there is no new data.
"""

import hashlib
import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from lapforge.folders import qualify_path
from lapforge.ingest import feed as feed_source
from lapforge.ingest import files as file_source
from lapforge.models.current import has_lap_key
from lapforge.models.staging import filter_raw_by_keys, stage_laps
from lapforge.models.tables import RAW, REJECTED_LINES
from lapforge.operators.increments import filter_to_incoming_races
from lapforge.operators.joins import join_lookup, excluding, materialize_lookup
from lapforge.operators.lineage import materialize, run_with_metrics, scratch_scope
from lapforge.schemas import LAP_KEY, RACE_KEY, to_ddl
from lapforge.sources.landing import LandingSnapshot, decode_exports
from lapforge.sources.tables import Progress
from lapforge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_new_rounds(
    warehouse: Warehouse, feed: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Append race laps for every calendar round missing from the raw table, and return the appended rows.

    Rounds with no race laps in the feed yet are skipped and picked up by a later run.
    """
    raw = warehouse.table(RAW)
    rounds = materialize_lookup(
        feed_source.filter_unloaded_rounds(
            feed_source.get_available_rounds(feed, calendar), raw.read_or_empty()
        )
    )
    if not rounds.size:
        log.info("The feed has no round that isn't loaded already.")
        return raw.no_rows()
    laps = feed_source.get_race_laps_for_rounds(feed, rounds.rows)
    return _append_raw(
        warehouse, feed_source.to_raw_rows(laps, feed_source.current_load_timestamp())
    )


def load_round_range(
    warehouse: Warehouse,
    feed: DataFrame,
    calendar: DataFrame,
    year: int,
    first_round: int,
    last_round: int,
) -> tuple[DataFrame, DataFrame]:
    """Load an inclusive range of rounds from one season.

    Returns a report and the appended rows. The report has one row per requested round, with a
    ``status`` of "loaded", "skipped" (already in the raw table) or "unavailable" (unscheduled or without race laps).
    """
    in_range = (col("year") == year) & col("round_number").between(
        first_round, last_round
    )
    appended = load_new_rounds(
        warehouse, feed.where(in_range), calendar.where(in_range)
    )

    season_laps = warehouse.table(RAW).read_or_empty().where(col("year") == str(year))
    report = (
        warehouse.spark.range(first_round, last_round + 1, numPartitions=1)
        .select(lit(year), "id")
        .toDF(*RACE_KEY)
    )
    for lookup in (
        calendar.select(*RACE_KEY, "event_name"),
        feed_source.get_loaded_rounds(appended).withColumnRenamed(
            "row_count", "rows_added"
        ),
        feed_source.get_loaded_rounds(season_laps).withColumnRenamed(
            "row_count", "rows_stored"
        ),
    ):
        report = report.join(lookup.where(in_range), list(RACE_KEY), "left")
    rows_added = col("rows_added")
    rows_stored = col("rows_stored")
    status = (
        when(rows_added > 0, "loaded")
        .when(rows_stored > 0, "skipped")
        .otherwise("unavailable")
    )
    report = materialize(
        report.select(
            *RACE_KEY, "event_name", status.alias("status"), rows_added, rows_stored
        ).fillna(0)
    )
    # Safe to collect: at most one row per requested round.
    for row in report.where(col("status") == "unavailable").collect():
        log.warning(
            "Round %d of %d is not available; going on without it.",
            row.round_number,
            year,
        )
    return report, appended


def resume_rounds(
    warehouse: Warehouse, feed: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Backfill partially loaded rounds, which the other load jobs always skip.

    Appends feed rows for missing laps only; existing laps are left unchanged even if the feed differs.
    Returns lap counts before and after, plus counts of what was added, for each round in both the raw table and the feed.
    """
    feed_laps = feed_source.get_keyed_race_laps(feed)
    candidates = materialize_lookup(
        feed_source.get_available_rounds(feed_laps, calendar)
    ).rows
    stored_laps = materialize(
        get_stored_laps(warehouse.table(RAW).read_or_empty(), candidates)
    )
    rounds = join_lookup(
        candidates,
        stored_laps.groupBy(*RACE_KEY).agg(count("*").alias("laps_before")),
        RACE_KEY,
        "inner",
    )

    missing_laps = excluding(
        feed_source.get_race_laps_for_rounds(feed_laps, rounds), stored_laps
    )
    missing_laps, metrics = run_with_metrics(materialize, missing_laps, rows=count("*"))
    if metrics["rows"]:
        _append_raw(
            warehouse,
            feed_source.to_raw_rows(missing_laps, feed_source.current_load_timestamp()),
        )

    added_counts = missing_laps.groupBy(*RACE_KEY).agg(
        count_distinct("driver", "lap_number").alias("laps_added"),
        count("*").alias("rows_added"),
        count_distinct("driver").alias("drivers_completed"),
    )
    laps_after = (col("laps_before") + col("laps_added")).alias("laps_after")
    report = join_lookup(rounds, added_counts, RACE_KEY).fillna(0)
    return report.select(
        *RACE_KEY, "laps_before", laps_after, "rows_added", "drivers_completed"
    )


def get_stored_laps(raw: DataFrame, rounds: DataFrame) -> DataFrame:
    """Return the distinct lap keys in ``raw`` for the given rounds. For all other rows, only the race key is cast."""
    return (
        stage_laps(filter_raw_by_keys(raw, rounds.select(*RACE_KEY)))
        .where(has_lap_key())
        .select(*LAP_KEY)
        .distinct()
    )


def load_landing(warehouse: Warehouse, folder: str, calendar: DataFrame) -> DataFrame:
    """Append every round in a landing folder that is missing from the raw table, and return the appended rows.

    A round with an unreadable file is logged and skipped entirely, so a later run can retry it. Files
    for rounds that are already loaded aren't opened.
    """
    raw = warehouse.table(RAW)
    landing = LandingSnapshot(warehouse.spark, folder)
    rounds = materialize_lookup(
        feed_source.filter_unloaded_rounds(landing.rounds(), raw.read_or_empty())
    ).rows
    with scratch_scope():
        laps, decode_errors = decode_exports(
            filter_to_incoming_races(landing.files(), rounds), rounds
        )
        for row in decode_errors.toLocalIterator():
            log.warning(
                "Round %s of %s is unreadable and left out: %s",
                row.round_number,
                row.year,
                row.fault,
            )
        if laps.isEmpty():
            log.info("%s has no laps of a round that isn't loaded already.", folder)
            return raw.no_rows()
        laps_with_event = join_lookup(
            laps, calendar.select(*RACE_KEY, "event_name"), RACE_KEY
        )
        return _append_raw(
            warehouse,
            feed_source.exports_to_raw_rows(
                laps_with_event, feed_source.current_load_timestamp()
            ),
        )


def load_round_files(
    warehouse: Warehouse, files: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Load the latest file for every round missing from the raw table, and return the appended rows.

    Malformed lines are quarantined first, because a file is never reprocessed once its round
    has been loaded.
    """
    raw = warehouse.table(RAW)
    selected_files = materialize_lookup(
        file_source.select_files_to_load(files, calendar, raw.read_or_empty())
    )
    lines, counts = run_with_metrics(
        materialize,
        file_source.split_lines(
            join_lookup(files, selected_files.rows, ["file_id"], "inner")
        ),
        accepted=count_if(isnull("reason")),
        rejected=count("reason"),
    )
    if counts["rejected"]:
        _quarantine_lines(warehouse, file_source.get_rejected_lines(lines))
    if not counts["accepted"]:
        log.info("No file has laps of a round that isn't loaded already.")
        return raw.no_rows()
    return _append_raw(
        warehouse, file_source.as_raw_rows(lines, feed_source.current_load_timestamp())
    )


def import_raw_laps(warehouse: Warehouse, path: str) -> DataFrame:
    """Append Parquet files that already match the raw schema, such as a warehouse export. Each path is imported once."""
    raw = warehouse.table(RAW)
    source_id = (
        "import_"
        + hashlib.sha256(qualify_path(warehouse.spark, path).encode()).hexdigest()[:16]
    )
    if raw.consumed(source_id) >= 0:
        log.info("%s was imported before.", path)
        return raw.no_rows()
    return _append_raw(
        warehouse,
        warehouse.spark.read.schema(to_ddl(RAW.layout)).parquet(path),
        Progress(source_id, 0),
    )


def _quarantine_lines(warehouse: Warehouse, rejected_lines: DataFrame) -> None:
    quarantine = warehouse.table(REJECTED_LINES)
    if quarantine.exists():
        rejected_lines = excluding(
            rejected_lines, quarantine.read().select("file_id").distinct()
        )
        if rejected_lines.isEmpty():
            return
    result = quarantine.append(rejected_lines)
    log.warning("Put %d unreadable lines into %s.", result.row_count, quarantine.name)


def _append_raw(
    warehouse: Warehouse, df: DataFrame, progress: Progress | None = None
) -> DataFrame:
    raw = warehouse.table(RAW)
    result = raw.append(df, progress)
    log.info("Appended %d rows to %s.", result.row_count, raw.name)
    return raw.read(result.run_number, result.run_number)
