"""Models trained on the seasons before ``first_test_year`` and applied from that season onward.

To avoid leakage, no feature uses data from after the lap at which its prediction would be made.
"""

import math
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    median,
    min_by,
    regr_slope,
    sort_array,
    stddev,
    struct,
    try_divide,
    when,
)

from lapforge.functions.columns import all_not_null, as_bigint
from lapforge.functions.laps import (
    COMPOUNDS,
    DRY_COMPOUNDS,
    by_lap,
    first_non_null,
    is_clean,
    is_green,
    is_outlap,
    is_pit_lap,
    next_lap_value,
    under_caution,
)
from lapforge.learning.features import (
    FALLBACK_COMPOUND,
    LinearModel,
    lookup_by_compound,
    clip,
    fit_ridge,
    compound_features,
    valid_compound,
    with_features,
    with_tyre_state,
)
from lapforge.learning.wear import fit_tyre_model
from lapforge.models.tables import SPEEDS
from lapforge.operators.joins import join_lookup
from lapforge.operators.lineage import materialize, run_with_metrics
from lapforge.schemas import ENTRY_KEY, LAP_KEY, RACE_KEY, STINT_KEY

FIRST_TEST_YEAR = 2026
# A driver's base pace is the rolling median over this many of their most recent clean laps.
BASE_PACE_LAPS = 11
# The finishing position is predicted at the end of this lap.
OPENING_LAPS = 10

# Knots of the piecewise-linear log odds of a stop, as fractions of a set's typical life.
_USED_LIFE_STEPS = (0, 0.4, 0.7, 1, 1.5)
# Lap range over which most races approach the finish and stops become less frequent.
_CLOSING_LAPS = (15, 30)


def lap_time_forecast(
    laps: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Predict each clean lap time after a driver's first; ``baseline_sec`` is their previous clean lap time.

    The fitted tyre and fuel effects are subtracted from recent lap times, and the upcoming lap's effects
    are added to the median residual. Dry-tyre laps are comparable across stints; on other tyres the pace
    depends on the weather, so only laps on the same set are used.
    """
    is_train = col("year") < first_test_year
    clean_laps = with_tyre_state(laps).where(is_clean())
    model = fit_tyre_model(clean_laps.where(is_train))

    conditions_key = when(col("compound").isin(*DRY_COMPOUNDS), None).otherwise(
        col("tyre_set")
    )
    rolling_window = (
        Window.partitionBy(*ENTRY_KEY, conditions_key)
        .orderBy("lap_number")
        .rowsBetween(-BASE_PACE_LAPS, -1)
    )
    base_pace = col("lap_time_sec") - col("effect")
    lag_features = {
        "baseline_sec": lag("lap_time_sec").over(by_lap()),
        "base_before": lag(base_pace).over(by_lap()),
        "latest_bases": sort_array(collect_list(base_pace).over(rolling_window)),
    }
    prediction = col("effect") + coalesce(
        _sorted_array_median(col("latest_bases")), "base_before"
    )
    return (
        clean_laps.where(~is_train)
        .withColumn("effect", model.effect())
        .withColumns(lag_features)
        .where(all_not_null("baseline_sec"))
        .select(
            *LAP_KEY, "lap_time_sec", "baseline_sec", prediction.alias("predicted_sec")
        )
    )


def pit_stop_forecast(
    laps: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Predict the probability of pitting on the next lap.

    The logistic regression uses tyre age relative to the compound's typical life, and whether a caution
    reduces the pit loss. Laps with identical features are pre-aggregated into counts, so that the cost
    of each training iteration doesn't grow with the history.
    """
    feature_exprs = {
        "compound": col("compound"),
        "wear": when(is_pit_lap(), 0).otherwise(col("tyre_age")),
        "has_stopped": col("tyre_set") > 1,
        "closing_lap": clip(col("lap_number"), *_CLOSING_LAPS),
        "caution": under_caution(),
        "caution_is_new": under_caution() & lag(is_green(), 1, True).over(by_lap()),
        # A lap's track status codes are in chronological order.
        "ends_neutralised": col("track_status").rlike("[3-6]$"),
    }
    is_train = col("year") < first_test_year
    samples = (
        with_tyre_state(laps)
        .withColumns(feature_exprs | {"pits_next_lap": next_lap_value(is_pit_lap())})
        .where(all_not_null("pits_next_lap"))
    )
    log_odds = _fit_stop_log_odds(
        samples.where(is_train).groupBy(*feature_exprs, "pits_next_lap").count()
    )
    return samples.where(~is_train).select(
        *LAP_KEY, "pits_next_lap", (1 / (1 + exp(-log_odds))).alias("probability")
    )


def compound_imputation(
    laps: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Predict the compound of every stint without a valid one, and of all test-season stints for evaluation.

    The random forest uses stint length, degradation and speed features; none of the race's compounds
    is used as a feature.
    """
    is_train = all_not_null("known_compound") & (col("year") < first_test_year)
    stints, metrics = run_with_metrics(
        materialize, _build_stint_features(laps), examples=count_if(is_train)
    )
    stints_to_predict = stints.where(~is_train)
    if not metrics["examples"]:
        return stints_to_predict.select(
            *STINT_KEY,
            "known_compound",
            lit(FALLBACK_COMPOUND).alias("predicted_compound"),
        )

    compounds = lit(list(COMPOUNDS))
    # Without the metadata, a compound missing from the training data would change the number of classes.
    label = (array_position(compounds, col("known_compound")) - 1.0).alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": len(COMPOUNDS)}}
    )
    classifier = RandomForestClassifier(
        numTrees=30,
        maxDepth=6,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.5",
        seed=0,
    )
    predictions = classifier.fit(
        stints.where(is_train).select("features", label)
    ).transform(stints_to_predict)
    predicted_compound = get(compounds, col("prediction").cast("int"))
    return predictions.select(
        *STINT_KEY, "known_compound", predicted_compound.alias("predicted_compound")
    )


def finish_position_forecast(
    laps: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Predict the finishing position after ten laps by regressing the position change on pace, stops and position."""
    lap_number = col("lap_number")
    position = col("position")
    is_opening_lap = lap_number <= OPENING_LAPS
    entries = materialize(
        laps.groupBy(*ENTRY_KEY).agg(
            F.max(when(lap_number == OPENING_LAPS, position)).alias("lap_10_position"),
            max_by(position, lap_number).alias("finish_position"),
            median(when(is_opening_lap, position)).alias("usual_position"),
            F.max(when(is_opening_lap, position)).alias("worst_position"),
            median(when(is_opening_lap & is_clean(), col("lap_time_sec"))).alias(
                "pace"
            ),
            F.sum(when(is_opening_lap, is_outlap().cast("int"))).alias("stops"),
        )
    )
    race_stats = entries.groupBy(*RACE_KEY).agg(
        F.max("worst_position").alias("places"),
        avg("pace").alias("field_pace"),
        stddev("pace").alias("spread"),
        avg("stops").alias("field_stops"),
    )
    samples = join_lookup(
        entries.where(all_not_null("lap_10_position", "finish_position")),
        race_stats,
        RACE_KEY,
    )

    current_position = as_bigint("lap_10_position")
    field_size = as_bigint("places")
    features = [
        (field_size + 1) / 2 - current_position,
        col("usual_position") - current_position,
        field_size * clip(try_divide(col("pace") - col("field_pace"), "spread"), -2, 2),
        field_size * (col("stops") - col("field_stops")),
    ]
    is_train = col("year") < first_test_year
    model = fit_ridge(
        samples.where(is_train),
        features,
        col("finish_position") - current_position,
        penalty=0.1,
    )
    prediction = greatest(current_position + model.predict(features), lit(1.0)).alias(
        "predicted_position"
    )
    return samples.where(~is_train).select(
        *ENTRY_KEY, "lap_10_position", "finish_position", prediction
    )


def _sorted_array_median(sorted_values: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(sorted_values)
    return (
        get(sorted_values, ((size - 1) / 2).cast("int"))
        + get(sorted_values, (size / 2).cast("int"))
    ) / 2


def _fit_stop_log_odds(lap_counts: DataFrame) -> Column:
    """Fit the log odds of a pit stop from the ``count`` of laps per feature combination and label."""
    count = col("count")
    pits_next_lap = col("pits_next_lap")

    def estimate_tyre_life(condition: Column) -> Column:
        planned_stops = when(condition & pits_next_lap & ~col("caution"), count)
        return F.sum(planned_stops * (col("wear") + 1)) / F.sum(planned_stops)

    lap_counts, metrics = run_with_metrics(
        materialize,
        lap_counts,
        stops=F.sum(when(pits_next_lap, count)),
        others=F.sum(when(~pits_next_lap, count)),
        life=estimate_tyre_life(lit(True)),
        **{
            compound: estimate_tyre_life(col("compound") == compound)
            for compound in COMPOUNDS
        },
    )
    if not metrics["stops"] or not metrics["others"]:
        return lit(
            math.log(((metrics["stops"] or 0) + 1) / ((metrics["others"] or 0) + 1))
        )

    fallback_life = metrics["life"] or 1.0
    compound_life = lookup_by_compound(
        {compound: metrics[compound] for compound in COMPOUNDS if metrics[compound]}
    )
    used_life_ratio = col("wear") / coalesce(compound_life, lit(fallback_life))
    features = [
        *(clip(used_life_ratio, low, high) for low, high in pairwise(_USED_LIFE_STEPS)),
        *compound_features(1),
        *map(
            col,
            (
                "has_stopped",
                "closing_lap",
                "caution",
                "caution_is_new",
                "ends_neutralised",
            ),
        ),
        when(col("ends_neutralised"), clip(used_life_ratio, 0, 1)),
    ]
    train_df = with_features(lap_counts, features).withColumn(
        "label", pits_next_lap.cast("double")
    )
    model = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=30, tol=1e-4
    ).fit(train_df)
    return LinearModel(model.coefficients.toArray().tolist(), model.intercept).predict(
        features
    )


def _build_stint_features(laps: DataFrame) -> DataFrame:
    """Return one row per stint with its ``known_compound`` and ``features`` vector."""
    clean_time = when(is_clean(), col("lap_time_sec"))
    stint_aggs = {
        "laps": F.count("*"),
        "first_lap": F.min("lap_number"),
        "end_age": F.max("tyre_life_laps"),
        "ended_under_green": max_by(is_green(), "lap_number"),
        "slope": regr_slope(clean_time, "lap_number"),
        "best_sec": F.min(clean_time),
        "age_at_best": min_by(
            "tyre_life_laps", when(is_clean(), struct("lap_time_sec", "lap_number"))
        ),
        "speed": sum(map(F.max, SPEEDS)),
    }
    entry_window = Window.partitionBy(*ENTRY_KEY)
    stint_window = entry_window.orderBy("stint")
    best_time = col("best_sec")
    cross_stint_features = [
        when(col("stint") < F.max("stint").over(entry_window), col("end_age")),
        best_time - F.min(best_time).over(entry_window),
        best_time - lag(best_time).over(stint_window),
        best_time - lead(best_time).over(stint_window),
        F.max("speed").over(entry_window) - col("speed"),
    ]
    stints = (
        laps.where(all_not_null("stint"))
        .groupBy(*STINT_KEY)
        .agg(
            first_non_null(valid_compound()).alias("known_compound"),
            *(expr.alias(name) for name, expr in stint_aggs.items()),
        )
    )
    features = [*map(col, ("stint", *stint_aggs)), *cross_stint_features]
    return with_features(stints, features).select(
        *STINT_KEY, "known_compound", "features"
    )
