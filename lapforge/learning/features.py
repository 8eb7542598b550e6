"""Feature engineering helpers shared by the forecasts and the tyre model."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    last,
    lit,
    map_from_arrays,
    try_element_at,
    when,
    zeroifnull,
)

from lapforge.functions.columns import finite_or_null, as_bigint
from lapforge.functions.laps import COMPOUNDS, by_lap
from lapforge.operators.lineage import materialize, run_with_metrics
from lapforge.schemas import ENTRY_KEY

# Maximum tyre age in laps at the race start. An age that implies more, or is negative, is a data error.
MAX_AGE_AT_START = 100
# Default for tyre sets whose compound is unknown.
FALLBACK_COMPOUND = "MEDIUM"


class LinearModel(NamedTuple):
    """Fitted linear model coefficients, applied as a column expression."""

    weights: list[float]
    intercept: float = 0.0

    def predict(self, features: Sequence[Column]) -> Column:
        """Return the intercept plus the weighted sum of the features, treating null and non-finite values as 0."""
        return sum(
            (
                _finite_or_zero(feature) * weight
                for feature, weight in zip(features, self.weights)
            ),
            self.intercept,
        )


def valid_compound() -> Column:
    """Return the lap's compound if it is one of the regulation ``COMPOUNDS``, otherwise null."""
    return when(col("tyre_compound").isin(*COMPOUNDS), col("tyre_compound"))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def with_tyre_state(laps: DataFrame) -> DataFrame:
    """Add ``tyre_set``, ``tyre_age`` and a valid ``compound``, forward-filling missing values from earlier laps.

    An out-of-range age is treated as missing.
    """
    lap_number = col("lap_number")

    def forward_fill(value: Column, default: int) -> Column:
        return coalesce(last(value, ignorenulls=True).over(by_lap()), lit(default))

    age_at_start = as_bigint("tyre_life_laps") - lap_number
    is_valid_age = (col("tyre_life_laps") >= 0) & (age_at_start <= MAX_AGE_AT_START)
    age = lap_number + forward_fill(when(is_valid_age, age_at_start), default=0)
    tyre_set_window = Window.partitionBy(*ENTRY_KEY, "tyre_set").orderBy(lap_number)
    return laps.withColumns(
        {"tyre_set": forward_fill(col("stint"), default=1), "tyre_age": age}
    ).withColumn(
        "compound", last(valid_compound(), ignorenulls=True).over(tyre_set_window)
    )


def compound_features(value: Column | int) -> list[Column]:
    """Return one feature per compound, equal to ``value`` on laps with that ``compound`` and 0 otherwise."""
    return [
        when(col("compound") == compound, value).otherwise(0) for compound in COMPOUNDS
    ]


def lookup_by_compound(
    values: Mapping[str, float], compound_col: str = "compound"
) -> Column:
    """Look up the value for the compound in ``compound_col``, returning null for an unknown compound."""
    lookup_map = map_from_arrays(
        lit(list(values)), lit([float(value) for value in values.values()])
    )
    return try_element_at(lookup_map, compound_col)


def feature_array(features: Sequence[Column]) -> Column:
    """Assemble the features into an array of doubles, replacing null and non-finite values with 0."""
    return array(*map(_finite_or_zero, features))


def with_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add the ``features`` vector column expected by Spark ML."""
    return df.withColumn("features", array_to_vector(feature_array(features)))


def fit_ridge(
    train_df: DataFrame,
    features: Sequence[Column],
    target: Column,
    penalty: float,
    weight: Column | float = 1.0,
) -> LinearModel:
    """Fit a ridge regression in one pass using the normal equations. With no training rows, the model predicts 0."""
    labelled_df = train_df.select(
        feature_array(features).alias("values"),
        target.cast("double").alias("label"),
        lit(weight).alias("weight"),
    )
    labelled_df, metrics = run_with_metrics(
        materialize, labelled_df, examples=count("*")
    )
    if not metrics["examples"]:
        return LinearModel([0.0] * len(features))
    assembled_df = labelled_df.withColumn("features", array_to_vector(col("values")))
    model = LinearRegression(solver="normal", regParam=penalty, weightCol="weight").fit(
        assembled_df
    )
    return LinearModel(model.coefficients.toArray().tolist(), model.intercept)


def _finite_or_zero(feature: Column) -> Column:
    return zeroifnull(finite_or_null(feature.cast("double")))
