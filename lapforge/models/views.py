"""Model views computed directly from a data directory, for reports that run without a warehouse."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from lapforge.functions.laps import CLEAN_COLUMNS
from lapforge.models import marts
from lapforge.models.current import get_latest_lap_values
from lapforge.models.enriched import enrich_laps, with_flags
from lapforge.models.staging import stage_laps
from lapforge.models.tables import (
    ENRICHED,
    RACE_PACE,
    RACE_SUMMARY,
    STAGING,
    TYRE_STRATEGY,
)
from lapforge.operators.lineage import store
from lapforge.operators.partitions import repartition_small_scan
from lapforge.schemas import LAP_KEY, STAGED_LAPS, to_struct_type
from lapforge.sources.inputs import Inputs

# The staged columns that determine which rows the five tables contain, and columns derived only from them.
# Requesting any other column is still correct, but disables column pruning, so every column is cast.
_CORE_COLUMNS = (
    *LAP_KEY,
    *CLEAN_COLUMNS,
    "event_name",
    "session_type",
    "team",
    "stint",
    "tyre_compound",
    "loaded_at",
)
_CORE_DERIVED_COLUMNS = (
    *(
        "is_green_flag_lap",
        "is_pit_lap",
        "is_outlap",
        "stint_lap_number",
        "total_green_flag_laps",
    ),
    *("stint_start_lap", "stint_end_lap", "stint_lap_count"),
)


def read_staged_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw laps and cast them to the staging schema, without deduplicating."""
    return stage_laps(repartition_small_scan(Inputs(spark, data_dir).raw_laps()))


def read_current_laps(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of the latest record for each lap, materialized for cheap reuse."""
    return get_latest_lap_values(Inputs(spark, data_dir).raw_laps(), *columns)


def build_model_views(
    spark: SparkSession, data_dir: str, required_columns: Mapping[str, Collection[str]]
) -> dict[str, DataFrame]:
    """Return the ``required_columns`` of the tables an initial build would write, keyed by table name.

    The raw laps are cast and checkpointed once. Sector times, speeds and other detail columns are
    pruned unless a required column may depend on them.
    """
    columns = {
        name for column_names in required_columns.values() for name in column_names
    }
    staged = read_staged_laps(spark, data_dir)
    if columns <= {*_CORE_COLUMNS, *_CORE_DERIVED_COLUMNS}:
        staged = store(staged.select(*_CORE_COLUMNS)).to(to_struct_type(STAGED_LAPS))
    else:
        staged = store(staged)
    enriched = enrich_laps(staged)
    models = {
        STAGING.name: staged,
        ENRICHED.name: enriched,
        RACE_PACE.name: marts.compute_race_pace(enriched),
        TYRE_STRATEGY.name: marts.tyre_strategy(enriched),
        RACE_SUMMARY.name: marts.race_summary(with_flags(staged)),
    }
    return {
        name: models[name].select(*column_names)
        for name, column_names in required_columns.items()
    }
