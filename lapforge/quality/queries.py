"""Queries that run the data quality checks and audits on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lapforge.functions.laps import CLEAN_COLUMNS, PIT_COLUMNS, TYRE_COLUMNS
from lapforge.models.current import get_latest_lap_values
from lapforge.models.tables import MODELS, SECTOR_TIMES, TYRE_STRATEGY
from lapforge.models.views import build_model_views, read_current_laps, read_staged_laps
from lapforge.operators.lineage import materialize
from lapforge.operators.partitions import repartition_small_scan
from lapforge.plans.queries import mart_race_summary_append
from lapforge.quality import checks, laps, loads
from lapforge.quality.suite import standard_suite
from lapforge.sources.inputs import Inputs


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure count for each of the 40 data quality checks."""
    models = _build_models_for_checks(spark, data_dir)
    # Materialize this mart: two check types read it, and although it is small, building it shuffles all laps.
    models[TYRE_STRATEGY.name] = materialize(models[TYRE_STRATEGY.name])
    return checks.report(models, standard_suite())


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys that fail the uniqueness checks."""
    return checks.duplicate_keys(
        _build_models_for_checks(spark, data_dir), standard_suite()
    )


def dq_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the not-null check failures by table, column and race."""
    return checks.null_failures(
        _build_models_for_checks(spark, data_dir), standard_suite()
    )


def dq_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that fail the accepted-values checks."""
    return checks.rejected_values(
        _build_models_for_checks(spark, data_dir), standard_suite()
    )


def round_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each round as loaded, pending, unavailable or unscheduled."""
    inputs = Inputs(spark, data_dir)
    return loads.round_load_status(
        read_staged_laps(spark, data_dir), inputs.race_calendar(), inputs.feed_laps()
    )


def raw_cast_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and cast failures per raw column."""
    return loads.cast_profile(
        repartition_small_scan(Inputs(spark, data_dir).raw_laps())
    )


def load_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, corrected and unchanged laps per load, across the existing data and the next batch."""
    return loads.load_effects(
        repartition_small_scan(Inputs(spark, data_dir).all_raw_laps())
    )


def feed_raw_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laps that differ between the warehouse and the timing feed."""
    return loads.feed_reconciliation(
        read_current_laps(spark, data_dir, "lap_time_sec"),
        Inputs(spark, data_dir).feed_laps(),
    )


def append_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows where the append-only race summary differs from a full recompute after the next batch."""
    columns = (
        "event_name",
        "team",
        "position",
        "stint",
        "tyre_compound",
        "loaded_at",
        *CLEAN_COLUMNS,
    )
    current_laps = get_latest_lap_values(
        Inputs(spark, data_dir).all_raw_laps(), *columns
    )
    return loads.summary_drift(mart_race_summary_append(spark, data_dir), current_laps)


def lap_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing lap numbers for each driver and race."""
    return laps.sequence_gaps(read_staged_laps(spark, data_dir))


def lap_timing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laps with inconsistent sector times or session times."""
    time_columns = (
        "lap_time_sec",
        "lap_start_time_sec",
        "session_time_sec",
        *SECTOR_TIMES,
    )
    return laps.timing_audit(
        read_current_laps(spark, data_dir, *time_columns, "is_accurate")
    )


def stint_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laps whose stint, pit and tyre data are inconsistent with the previous lap."""
    return laps.stint_integrity(
        read_current_laps(spark, data_dir, *TYRE_COLUMNS, *PIT_COLUMNS)
    )


def team_spelling_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each variant of a team name to its most frequent spelling."""
    return laps.team_spellings(read_staged_laps(spark, data_dir))


def _build_models_for_checks(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    model_schemas = {model.name: model.layout for model in MODELS}
    required_columns = {
        table.model: table.columns_read(model_schemas[table.model])
        for table in standard_suite()
    }
    return build_model_views(spark, data_dir, required_columns)
