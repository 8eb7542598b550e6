"""Live timing from the feed: leaderboard, pace windows, pit stops and spells of continuous running.

The transformations accept either a streaming or a static DataFrame.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnan,
    lit,
    nanvl,
    struct,
    try_subtract,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from lapforge.functions.clock import microseconds_to_seconds
from lapforge.functions.columns import null_as_false, all_not_null
from lapforge.functions.laps import under_caution
from lapforge.ingest.feed import get_keyed_race_laps
from lapforge.operators.joins import matching, materialize_lookup
from lapforge.operators.lineage import materialize
from lapforge.schemas import LAP_KEY, SESSION_KEY
from lapforge.sources.tables import Progress
from lapforge.sources.warehouse import Warehouse
from lapforge.streaming.sinks import make_idempotent_writer, start_stream, start_upserts
from lapforge.streaming.tables import (
    DRIVER_SESSION_KEY,
    LAP_WINDOWS,
    LEADERBOARD,
    LIVE_PIT_STOPS,
    RUNNING_SPELLS,
)

WINDOW_LENGTH = "10 minutes"
WINDOW_SLIDE = "5 minutes"
# A longer gap between consecutive lap starts ends a running spell.
MAX_PAUSE_US = 5 * 60 * 1_000_000


def build_leaderboard(feed: DataFrame) -> DataFrame:
    """Return the highest-numbered lap's position, compound and time, and the best valid time, per session and driver."""

    def max_on_last_lap(value: Column) -> Column:
        # max is independent of arrival order, so late and duplicate rows are handled correctly.
        return F.max(struct("lapnumber", value.alias("value")))["value"]

    lap_time_sec = microseconds_to_seconds(col("laptime"))
    return (
        feed.where(all_not_null("driver", "lapnumber") & ~isnan("lapnumber"))
        .groupBy(*DRIVER_SESSION_KEY)
        .agg(
            F.max("lapnumber").alias("last_lap"),
            max_on_last_lap(nanvl("position", lit(None))).alias("position"),
            max_on_last_lap(col("compound")).alias("compound"),
            (-max_on_last_lap(-lap_time_sec)).alias("last_lap_sec"),
            F.min(when(~null_as_false(col("deleted")), lap_time_sec)).alias(
                "best_lap_sec"
            ),
        )
    )


def aggregate_lap_windows(feed: DataFrame) -> DataFrame:
    """Aggregate laps, cautions, pit entries and pace per session in sliding windows over lap start time."""
    return (
        feed.groupBy(*SESSION_KEY, window("lapstartdate", WINDOW_LENGTH, WINDOW_SLIDE))
        .agg(
            count("*").alias("laps"),
            count_if(under_caution("trackstatus")).alias("caution_laps"),
            count("pitintime").alias("pit_entries"),
            microseconds_to_seconds(F.min("laptime")).alias("fastest_lap_sec"),
            microseconds_to_seconds(avg("laptime")).alias("mean_lap_sec"),
        )
        .withColumn("window_start", col("window.start"))
        .select(*LAP_WINDOWS.layout)
    )


def join_pit_entries_to_exits(feed: DataFrame) -> DataFrame:
    """Join each distinct pit entry to each distinct, later exit on the driver's next lap.

    On a stream, whichever side arrives first is buffered in the join state.
    """
    laps = get_keyed_race_laps(feed)
    entries = laps.where(all_not_null("pitintime")).select(
        *LAP_KEY, col("pitintime").alias("pit_in_us")
    )
    exits = (
        laps.where(all_not_null("pitouttime"))
        .withColumn("lap_number", try_subtract("lap_number", lit(1)))
        .select(*LAP_KEY, col("pitouttime").alias("pit_out_us"))
    )
    return (
        entries.dropDuplicates()
        .join(exits.dropDuplicates(), list(LAP_KEY))
        .where(col("pit_out_us") > col("pit_in_us"))
        .withColumn(
            "pit_lane_sec",
            microseconds_to_seconds(try_subtract("pit_out_us", "pit_in_us")),
        )
    )


def aggregate_spell_fragments(feed: DataFrame) -> DataFrame:
    """Aggregate each driver's laps in tumbling windows of ``MAX_PAUSE_US``. Laps in one window always share a spell."""
    return (
        feed.where(all_not_null("driver", "lapstartdate"))
        .groupBy(
            *DRIVER_SESSION_KEY, window("lapstartdate", f"{MAX_PAUSE_US} microseconds")
        )
        .agg(
            F.min("lapstartdate").alias("first_lap_start"),
            F.max("lapstartdate").alias("last_lap_start"),
            count("*").alias("laps"),
            microseconds_to_seconds(F.min("laptime")).alias("fastest_lap_sec"),
        )
        .drop("window")
    )


def merge_spells(fragments: DataFrame) -> DataFrame:
    """Merge fragments or spells that overlap or are at most ``MAX_PAUSE_US`` apart.

    Each window partition holds at most a few rows per five minutes of a driver's session, even with duplicate laps.
    """
    driver_window = Window.partitionBy(*DRIVER_SESSION_KEY).orderBy(
        "first_lap_start", "last_lap_start"
    )
    previous_lap_start = F.max("last_lap_start").over(
        driver_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "pause_us", unix_micros("first_lap_start") - unix_micros(previous_lap_start)
        )
        .withColumn(
            "spell", count_if(col("pause_us") > MAX_PAUSE_US).over(driver_window)
        )
        .groupBy(*DRIVER_SESSION_KEY, "spell")
        .agg(
            F.min("first_lap_start").alias("first_lap_start"),
            F.max("last_lap_start").alias("last_lap_start"),
            F.sum("laps").alias("laps"),
            F.min("fastest_lap_sec").alias("fastest_lap_sec"),
        )
        .drop("spell")
    )


def start_leaderboard(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the output of :func:`build_leaderboard` into a table."""
    return start_upserts(warehouse, LEADERBOARD, build_leaderboard(feed), every)


def start_lap_windows(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the output of :func:`aggregate_lap_windows` into a table; a late-arriving lap updates its windows."""
    return start_upserts(warehouse, LAP_WINDOWS, aggregate_lap_windows(feed), every)


def start_pit_stops(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each pit stop from :func:`join_pit_entries_to_exits` to a table exactly once."""
    stops = warehouse.table(LIVE_PIT_STOPS)
    return start_stream(
        warehouse,
        stops.spec.name,
        join_pit_entries_to_exits(feed),
        make_idempotent_writer(stops, stops.append),
        every,
    )


def start_running_spells(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Sessionize each driver's laps into spells of continuous running and upsert them into a table.

    Without a watermark, Spark's session windows can only rewrite their whole result after each batch.
    Here the table serves as the state, and each batch replaces only the spells of the drivers it contains.
    """
    spells = warehouse.table(RUNNING_SPELLS)

    def upsert_spells(batch: DataFrame, progress: Progress) -> None:
        fragments = aggregate_spell_fragments(batch)
        if spells.last_run():
            fragments = materialize(fragments)
            affected_keys = materialize_lookup(
                fragments.select(*DRIVER_SESSION_KEY).distinct()
            )
            fragments = fragments.unionByName(
                matching(spells.read_races_of(affected_keys.rows), affected_keys.rows)
            )
        spells.upsert(merge_spells(fragments), progress)

    lap_starts = feed.select(*DRIVER_SESSION_KEY, "lapstartdate", "laptime")
    return start_stream(
        warehouse,
        spells.spec.name,
        lap_starts,
        make_idempotent_writer(spells, upsert_spells),
        every,
    )
