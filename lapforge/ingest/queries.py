"""Run the load jobs on a data directory, each in a sandbox whose raw table is seeded from the input ``raw_laps``."""

from pyspark.sql import DataFrame, SparkSession

from lapforge.ingest.feed import get_loaded_rounds
from lapforge.models.tables import RAW, REJECTED_LINES
from lapforge.operators.lineage import new_scratch_dir
from lapforge.plans import load
from lapforge.sources.inputs import Inputs
from lapforge.sources.landing import write_exports
from lapforge.sources.warehouse import Warehouse, create_sandbox


def existing_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounds that the loaders will skip as already loaded, with their raw row counts."""
    return get_loaded_rounds(Inputs(spark, data_dir).raw_laps())


def ingest_new_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every scheduled race missing from the raw table and return the appended raw rows."""
    inputs = Inputs(spark, data_dir)
    return load.load_new_rounds(
        _create_sandbox_warehouse(inputs), inputs.feed_laps(), inputs.race_calendar()
    )


def ingest_round_range(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    first_round: int = 12,
    last_round: int = 14,
) -> DataFrame:
    """Load a range of rounds and report whether each was loaded, skipped or unavailable."""
    inputs = Inputs(spark, data_dir)
    report, _ = load.load_round_range(
        _create_sandbox_warehouse(inputs),
        inputs.feed_laps(),
        inputs.race_calendar(),
        year,
        first_round,
        last_round,
    )
    return report


def ingest_resume_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill partially loaded rounds from the feed and report what was added to each."""
    inputs = Inputs(spark, data_dir)
    return load.resume_rounds(
        _create_sandbox_warehouse(inputs), inputs.feed_laps(), inputs.race_calendar()
    )


def ingest_round_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rounds delivered as CSV files and return the appended raw rows."""
    inputs = Inputs(spark, data_dir)
    return load.load_round_files(
        _create_sandbox_warehouse(inputs), inputs.round_files(), inputs.race_calendar()
    )


def ingest_landing_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Parquet exports to a landing directory, load it and return the appended raw rows."""
    inputs = Inputs(spark, data_dir)
    landing_dir = new_scratch_dir(spark)
    write_exports(inputs.round_exports(), landing_dir)
    return load.load_landing(
        _create_sandbox_warehouse(inputs), landing_dir, inputs.race_calendar()
    )


def rejected_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files and return the quarantined lines with their line numbers and rejection reasons."""
    inputs = Inputs(spark, data_dir)
    warehouse = _create_sandbox_warehouse(inputs)
    load.load_round_files(warehouse, inputs.round_files(), inputs.race_calendar())
    return warehouse.table(REJECTED_LINES).read_or_empty()


def _create_sandbox_warehouse(inputs: Inputs) -> Warehouse:
    return create_sandbox(inputs.spark, {RAW: inputs.raw_laps()})
