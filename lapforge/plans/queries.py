"""End-to-end jobs over a data directory, each run in a sandbox seeded from the directory's ``raw_laps``.

Incremental jobs run twice: before and after ``raw_laps_next`` is loaded.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lapforge.models.enriched import with_flags
from lapforge.models.marts import SUMMARY_COLUMNS
from lapforge.models.staging import stage_laps
from lapforge.models.tables import (
    CURRENT_RACE_PACE,
    ENRICHED,
    LATEST,
    RACE_SUMMARY,
    RAW,
    STAGING,
    TYRE_STRATEGY,
)
from lapforge.operators.increments import filter_new_rows
from lapforge.operators.joins import join_lookup
from lapforge.operators.lineage import store
from lapforge.operators.partitions import repartition_small_scan
from lapforge.plans import reload
from lapforge.plans.build import append_entries, build, describe_layers
from lapforge.plans.corrections import merge_latest_laps, refresh_current_pace
from lapforge.plans.deploy import deploy, describe_deployment
from lapforge.plans.refresh import refresh
from lapforge.schemas import LAP_KEY, RACE_KEY
from lapforge.sources.inputs import Inputs
from lapforge.sources.managed import ManagedWarehouse
from lapforge.sources.tables import TableSpec
from lapforge.sources.warehouse import SchemaNames, Warehouse, create_sandbox


def build_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five models and return per-race statistics for each."""
    warehouse = create_sandbox(spark, {RAW: Inputs(spark, data_dir).raw_laps()})
    build(warehouse)
    return describe_layers(warehouse)


def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the race summary after refreshing (load, build, test) a built warehouse; ``is_new`` flags added rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_sandbox(spark, {RAW: inputs.raw_laps()})
    build(warehouse)
    refresh(warehouse, inputs.feed_laps(), inputs.race_calendar())
    summary = warehouse.table(RACE_SUMMARY).read(numbered=True)
    return summary.withColumn("is_new", _is_from_second_run()).drop(
        "loaded_at", "run_number"
    )


def stg_laps_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table after two runs, with each row's run number."""
    return _build_twice(spark, data_dir, STAGING)


def int_laps_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched laps after two runs. Laps from the first run are not updated."""
    return _build_twice(spark, data_dir, STAGING, ENRICHED)


def mart_tyre_strategy_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tyre strategy mart after two runs. Existing stints are not updated, even if more laps arrive."""
    return _build_twice(spark, data_dir, STAGING, ENRICHED, TYRE_STRATEGY)


def mart_race_summary_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the race summary after two runs. Existing driver rows are not updated, even if more laps arrive."""
    warehouse = create_sandbox(spark)
    inputs = Inputs(spark, data_dir)
    raw_batches = (inputs.raw_laps(), inputs.raw_laps_next())
    first_batch, second_batch = (
        store(stage_laps(repartition_small_scan(raw)).select(*SUMMARY_COLUMNS))
        for raw in raw_batches
    )
    for laps in (first_batch, filter_new_rows(second_batch, first_batch, LAP_KEY)):
        append_entries(warehouse, with_flags(laps))
    return warehouse.table(RACE_SUMMARY).read(numbered=True)


def latest_laps_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest laps after merging the next batch, with an ``action`` of "inserted", "updated" or "kept"."""
    laps = (
        _run_twice(spark, data_dir, merge_latest_laps).table(LATEST).read(numbered=True)
    )
    return laps.withColumn(
        "action", when(_is_from_second_run(), col("action")).otherwise("kept")
    ).drop("run_number")


def race_pace_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current race pace after merging the next batch; ``refreshed`` flags the affected races."""
    warehouse = _run_twice(spark, data_dir, merge_latest_laps, refresh_current_pace)
    pace = warehouse.table(CURRENT_RACE_PACE).read(numbered=True)
    return pace.withColumn("refreshed", _is_from_second_run()).drop("run_number")


def reload_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload existing races from the feed and return statistics per model and race, with the reload status."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_sandbox(spark, {RAW: inputs.raw_laps()})
    build(warehouse)
    rounds = reload.reload_rounds(warehouse, inputs.feed_laps(), inputs.race_calendar())
    layer_stats = join_lookup(
        describe_layers(warehouse), rounds.select(*RACE_KEY, "status"), RACE_KEY
    ).fillna({"status": "untouched"})
    return layer_stats.select(
        "model", *RACE_KEY, "status", "row_count", "drivers", "fastest_lap_sec"
    )


def deploy_to_catalog(
    spark: SparkSession,
    data_dir: str,
    catalog: str | None = None,
    table_format: str | None = "orc",
) -> DataFrame:
    """Deploy the six managed tables and return their catalog metadata, with row counts before and after the next batch."""
    inputs = Inputs(spark, data_dir)
    sandbox = create_sandbox(spark)
    warehouse = ManagedWarehouse(
        spark,
        catalog,
        table_format,
        SchemaNames(prefix=sandbox.prefix),
        sandbox.location,
    )
    deploy(warehouse, inputs.raw_laps())
    first_run_counts = store(
        describe_deployment(warehouse).select(
            "model", col("row_count").alias("rows_run_1")
        )
    )
    deploy(warehouse, inputs.raw_laps_next())
    report = (
        describe_deployment(warehouse)
        .withColumnRenamed("row_count", "rows_run_2")
        .join(first_run_counts, "model")
    )
    return report.select(
        "model",
        "layer",
        "table_format",
        "is_managed",
        "rows_run_1",
        "rows_run_2",
        "drivers",
    )


def _is_from_second_run() -> Column:
    return col("run_number") > 1


def _build_twice(spark: SparkSession, data_dir: str, *chain: TableSpec) -> DataFrame:
    warehouse = _run_twice(
        spark,
        data_dir,
        lambda warehouse: build(warehouse, [model.name for model in chain]),
    )
    return warehouse.table(chain[-1]).read(numbered=True)


def _run_twice(
    spark: SparkSession, data_dir: str, *jobs: Callable[[Warehouse], None]
) -> Warehouse:
    inputs = Inputs(spark, data_dir)
    warehouse = create_sandbox(spark, {RAW: inputs.raw_laps()})
    for job in jobs:
        job(warehouse)
    warehouse.table(RAW).append(inputs.raw_laps_next())
    for job in jobs:
        job(warehouse)
    return warehouse
