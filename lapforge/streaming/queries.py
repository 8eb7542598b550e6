"""Queries that run a stream in a sandbox over all available input in a data folder and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapforge.models.tables import LATEST, RAW, STAGING
from lapforge.sources.inputs import Inputs
from lapforge.sources.tables import TableSpec
from lapforge.sources.warehouse import Warehouse, create_sandbox
from lapforge.streaming import layers, tables, timing


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the timing feed and return the string-typed rows appended to the raw table."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_sandbox(spark, {RAW: inputs.read("raw_laps")})
    layers.start_feed_ingest(
        warehouse, inputs.stream("feed_laps"), inputs.race_calendar()
    ).awaitTermination()
    return warehouse.table(RAW).read(first_run=1)


def stream_stg_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table after one run on ``raw_laps`` and a second that also includes the next delivery."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_sandbox(spark)
    layers.run_staging(warehouse, inputs.stream("raw_laps"))
    layers.run_staging(warehouse, inputs.stream("raw_laps", "raw_laps_next"))
    return warehouse.table(STAGING).read()


def stream_latest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each lap after streaming both deliveries."""
    return _run_stream_and_read_table(
        spark, data_dir, layers.start_latest_laps, LATEST, "raw_laps", "raw_laps_next"
    ).drop("action")


def stream_race_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the race summary built from the stream of raw laps."""
    return _run_stream_and_read_table(
        spark, data_dir, layers.start_race_summary, tables.LIVE_RACE_SUMMARY, "raw_laps"
    )


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-load counts of the raw rows that pass and fail the staging checks."""
    return _run_stream_and_read_table(
        spark, data_dir, layers.start_load_quality, tables.LOAD_QUALITY, "raw_laps"
    )


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's latest lap, position, tyres and best time in every session."""
    return _run_stream_and_read_table(
        spark, data_dir, timing.start_leaderboard, tables.LEADERBOARD, "feed_laps"
    )


def stream_lap_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity and pace metrics for each session in sliding ten-minute windows."""
    return _run_stream_and_read_table(
        spark, data_dir, timing.start_lap_windows, tables.LAP_WINDOWS, "feed_laps"
    )


def stream_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's pit entries joined to their exits."""
    return _run_stream_and_read_table(
        spark, data_dir, timing.start_pit_stops, tables.LIVE_PIT_STOPS, "feed_laps"
    )


def stream_running_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spells of continuous running for each driver and session."""
    return _run_stream_and_read_table(
        spark, data_dir, timing.start_running_spells, tables.RUNNING_SPELLS, "feed_laps"
    )


def _run_stream_and_read_table(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[Warehouse, DataFrame], StreamingQuery],
    spec: TableSpec,
    *input_names: str,
) -> DataFrame:
    warehouse = create_sandbox(spark)
    start(warehouse, Inputs(spark, data_dir).stream(*input_names)).awaitTermination()
    return warehouse.table(spec).read()
