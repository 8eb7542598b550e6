"""Fit and apply the models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lapforge.functions.laps import CLEAN_COLUMNS, TYRE_COLUMNS
from lapforge.learning import advice, effects, forecasts, rosters, strength, wear
from lapforge.models.tables import SPEEDS
from lapforge.models.views import read_current_laps
from lapforge.sources.inputs import Inputs


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group drivers into the connected components of the teammate graph."""
    return rosters.teammate_groups(read_current_laps(spark, data_dir, "team"))


def driver_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate drivers by their results against teammates, adjusted for teammate strength."""
    return strength.strength_ratings(
        read_current_laps(spark, data_dir, "session_time_sec", "team", "position")
    )


def driver_pace_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's pace, controlling for circuit and field strength."""
    return effects.pace_effects(read_current_laps(spark, data_dir, *CLEAN_COLUMNS))


def tyre_fuel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of tyre age and fuel burn on lap time, per venue and dry compound."""
    laps = read_current_laps(
        spark, data_dir, *CLEAN_COLUMNS, "tyre_compound", "tyre_life_laps"
    )
    return wear.tyre_fuel_regression(laps, Inputs(spark, data_dir).race_calendar())


def stint_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stints into four clusters by length, degradation and consistency."""
    return wear.stint_clusters(
        read_current_laps(spark, data_dir, *CLEAN_COLUMNS, "stint", "tyre_compound")
    )


def lap_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each driver's next clean lap time with a model trained on earlier seasons."""
    return forecasts.lap_time_forecast(
        read_current_laps(spark, data_dir, *CLEAN_COLUMNS, *TYRE_COLUMNS)
    )


def pit_stop_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a driver pits on the next lap."""
    laps = read_current_laps(
        spark, data_dir, *TYRE_COLUMNS, "track_status", "pit_in_time_sec"
    )
    return forecasts.pit_stop_forecast(laps)


def compound_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the compound of stints where it is missing or invalid."""
    return forecasts.compound_imputation(
        read_current_laps(spark, data_dir, *CLEAN_COLUMNS, *TYRE_COLUMNS, *SPEEDS)
    )


def finish_position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each driver's finishing position from the first ten laps."""
    return forecasts.finish_position_forecast(
        read_current_laps(spark, data_dir, *CLEAN_COLUMNS, "position")
    )


def pit_window_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the optimal pit lap and next compound for each stint."""
    laps = read_current_laps(
        spark, data_dir, *CLEAN_COLUMNS, *TYRE_COLUMNS, "session_time_sec"
    )
    return advice.pit_window_advice(laps, Inputs(spark, data_dir).race_calendar())
