"""Build individual models from a data directory.

Each model is written to its table in a sandbox and read back. Upstream layers are computed on the fly
rather than persisted, so that only the columns the model needs are read and parsed.
"""

from pyspark.sql import DataFrame, SparkSession

from lapforge.models import tables
from lapforge.models.enriched import (
    with_flags,
    with_gap_to_fastest,
    with_stint_lap_number,
)
from lapforge.models.staging import get_quarantined_rows
from lapforge.models.views import read_staged_laps
from lapforge.plans import build, corrections
from lapforge.sources.inputs import Inputs
from lapforge.sources.warehouse import create_sandbox


def stg_laps(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return raw laps with typed, renamed columns and normalized nulls. With ``strict``, a malformed number fails the job."""
    warehouse = create_sandbox(spark, {tables.RAW: Inputs(spark, data_dir).raw_laps()})
    build.build_staging(warehouse, strict)
    return warehouse.table(tables.STAGING).read()


def stg_laps_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows rejected by staging, with the names of the required columns that failed to parse."""
    return get_quarantined_rows(Inputs(spark, data_dir).raw_laps())


def int_laps_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged laps with flags, stint lap number and gap to the race's fastest lap."""
    warehouse = create_sandbox(
        spark, {tables.STAGING: read_staged_laps(spark, data_dir)}
    )
    build.build_enriched(warehouse)
    return warehouse.table(tables.ENRICHED).read()


def mart_driver_race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pace, consistency, sector times and speeds per driver and race."""
    laps = with_flags(read_staged_laps(spark, data_dir))
    warehouse = create_sandbox(
        spark, {tables.ENRICHED: with_gap_to_fastest(laps, among=laps)}
    )
    build.build_race_pace(warehouse)
    return warehouse.table(tables.RACE_PACE).read()


def mart_tyre_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length, pace and tyre degradation of every stint."""
    warehouse = create_sandbox(
        spark,
        {
            tables.ENRICHED: with_flags(
                with_stint_lap_number(read_staged_laps(spark, data_dir))
            )
        },
    )
    build.build_tyre_strategy(warehouse)
    return warehouse.table(tables.TYRE_STRATEGY).read()


def mart_race_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions, laps, pit stops, pace and compounds per driver and race."""
    warehouse = create_sandbox(
        spark, {tables.ENRICHED: with_flags(read_staged_laps(spark, data_dir))}
    )
    build.build_race_summary(warehouse)
    return warehouse.table(tables.RACE_SUMMARY).read()


def latest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row for each lap, dropping duplicates and superseded loads."""
    warehouse = create_sandbox(spark, {tables.RAW: Inputs(spark, data_dir).raw_laps()})
    corrections.merge_latest_laps(warehouse)
    return warehouse.table(tables.LATEST).read().drop("action")


def lap_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each lap across both input batches, with its validity period."""
    warehouse = create_sandbox(
        spark, {tables.RAW: Inputs(spark, data_dir).all_raw_laps()}
    )
    corrections.rebuild_revision_history(warehouse)
    return warehouse.table(tables.REVISION_HISTORY).read()
