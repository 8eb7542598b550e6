"""Model the effects of tyre wear and fuel load on lap time, and cluster stints."""

from dataclasses import dataclass
from itertools import combinations_with_replacement
from statistics import fmean

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lapforge.analytics.tyres import stint_degradation_trend
from lapforge.analytics.venues import with_venue
from lapforge.functions.columns import finite_or_null, all_not_null
from lapforge.functions.laps import COMPOUNDS, is_clean, on_dry_tyres
from lapforge.learning.features import (
    lookup_by_compound,
    fit_ridge,
    compound_features,
    with_features,
)
from lapforge.operators.lineage import materialize, run_with_metrics
from lapforge.schemas import ENTRY_KEY, STINT_KEY

MIN_REGRESSION_LAPS = 30
# Tyre age and lap number are treated as collinear at or above this squared correlation.
MAX_SQUARED_CORRELATION = 0.99
# A lap that deviates from its tyre set's median by this fraction gets a quarter of the weight of a median lap.
ROBUST_SCALE = 0.05

STINT_FEATURES = ("clean_laps", "slope_sec_per_lap", "lap_time_stddev")
# K-means is retried with the next seed while the fraction of unexplained variance exceeds this threshold.
MAX_UNEXPLAINED_SHARE = 0.55
KMEANS_SEEDS = range(5)


@dataclass(frozen=True)
class TyreModel:
    """Lap time coefficients in seconds: fuel effect per race lap, and each compound's offset and wear per lap."""

    per_race_lap: float
    offset: dict[str, float]
    wear: dict[str, float]

    def effect(self) -> Column:
        """Return the seconds that ``lap_number``, ``compound`` and ``tyre_age`` add to a driver's base pace."""
        tyre_effect = lookup_by_compound(self.offset) + lookup_by_compound(
            self.wear
        ) * col("tyre_age")
        return col("lap_number") * self.per_race_lap + zeroifnull(tyre_effect)


def with_robust_weight(clean_laps: DataFrame) -> DataFrame:
    """Add a Geman-McClure ``weight`` that decreases with a lap's deviation from its tyre set's median.

    Extreme outliers get negligible weight without down-weighting other laps. Laps with zero or null weight are dropped.
    """
    median = F.median("lap_time_sec").over(Window.partitionBy(*ENTRY_KEY, "tyre_set"))
    deviation = try_divide(col("lap_time_sec") - median, median * ROBUST_SCALE)
    return clean_laps.withColumn(
        "weight", finite_or_null(F.pow(1 + F.pow(deviation, 2), -2))
    ).where(col("weight") > 0)


def fit_tyre_model(clean_laps: DataFrame) -> TyreModel:
    """Fit a tyre model to clean laps that include tyre state columns.

    Each term is centred on its weighted mean per driver and race to remove car and circuit effects.
    Wear for an unobserved compound is imputed with the mean of the other compounds.
    """
    window = Window.partitionBy(*ENTRY_KEY)
    weight = col("weight")
    terms = [
        col("lap_time_sec"),
        col("lap_number"),
        *compound_features(1),
        *compound_features(col("tyre_age")),
    ]
    target, *features = (
        term - F.sum(term * weight).over(window) / F.sum(weight).over(window)
        for term in terms
    )
    training_laps = with_robust_weight(clean_laps).where(all_not_null("compound"))
    per_race_lap, *compound_coefs = fit_ridge(
        training_laps, features, target, penalty=1e-4, weight=weight
    ).weights
    offset = dict(zip(COMPOUNDS, compound_coefs))
    observed_wear = {
        compound: wear
        for compound, wear in zip(COMPOUNDS, compound_coefs[len(COMPOUNDS) :])
        if wear
    }
    return TyreModel(
        per_race_lap,
        offset,
        dict.fromkeys(COMPOUNDS, fmean(observed_wear.values() or [0])) | observed_wear,
    )


def tyre_fuel_regression(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fit a least-squares regression of lap time on tyre age and lap number for each venue and dry compound.

    The target is the lap time minus the driver's mean in that race. All fits come from one aggregation
    of second moments; a fit is null if it has too few laps or the predictors are constant or collinear.
    """
    variables = {
        "age": col("tyre_life_laps"),
        "lap": col("lap_number"),
        "time": col("lap_time_sec")
        - avg("lap_time_sec").over(Window.partitionBy(*ENTRY_KEY)),
    }
    valid_laps = laps.where(
        is_clean() & on_dry_tyres() & all_not_null("tyre_life_laps")
    ).withColumns(variables)
    covariances = (
        covar_pop(a, b).alias(f"{a}_{b}")
        for a, b in combinations_with_replacement(variables, 2)
    )
    moments = (
        with_venue(valid_laps, calendar)
        .groupBy("venue", "tyre_compound")
        .agg(
            count("*").alias("clean_laps"),
            struct(*(avg(name).alias(name) for name in variables)).alias("mean"),
            struct(*covariances).alias("covariance"),
            # Detect constants with min/max, because merging partial aggregates leaves rounding error in the variance.
            ((F.min("age") < F.max("age")) & (F.min("lap") < F.max("lap"))).alias(
                "both_vary"
            ),
        )
    )

    mean, cov = col("mean"), col("covariance")
    variance_product = cov["age_age"] * cov["lap_lap"]
    squared_cov = cov["age_lap"] * cov["age_lap"]
    is_identifiable = col("both_vary") & (
        squared_cov < variance_product * MAX_SQUARED_CORRELATION
    )
    can_fit = (col("clean_laps") >= MIN_REGRESSION_LAPS) & is_identifiable
    determinant = when(can_fit, variance_product - squared_cov)
    per_tyre_lap = (
        cov["age_time"] * cov["lap_lap"] - cov["lap_time"] * cov["age_lap"]
    ) / determinant
    per_race_lap = (
        cov["lap_time"] * cov["age_age"] - cov["age_time"] * cov["age_lap"]
    ) / determinant
    residual_variance = (
        cov["time_time"]
        - per_tyre_lap * cov["age_time"]
        - per_race_lap * cov["lap_time"]
    )
    return moments.select(
        "venue",
        "tyre_compound",
        "clean_laps",
        (mean["time"] - per_tyre_lap * mean["age"] - per_race_lap * mean["lap"]).alias(
            "intercept_sec"
        ),
        per_tyre_lap.alias("sec_per_tyre_lap"),
        per_race_lap.alias("sec_per_race_lap"),
        sqrt(F.abs(residual_variance)).alias("rmse_sec"),
    )


def stint_clusters(laps: DataFrame, kinds: int = 4, min_laps: int = 6) -> DataFrame:
    """Cluster stints with k-means on their standardised length, degradation and consistency."""
    features = [finite_or_null(col(name)) for name in STINT_FEATURES]
    stints, metrics = run_with_metrics(
        materialize,
        stint_degradation_trend(laps)
        .where(col("clean_laps") >= min_laps)
        .select(*STINT_KEY, *STINT_FEATURES),
        stints=count("*"),
        means=array(*map(avg, features)),
        spreads=array(*(finite_or_null(stddev_pop(feature)) for feature in features)),
    )
    feature_stats = zip(features, metrics["means"], metrics["spreads"])
    standardised = [
        (feature - mean) / stddev for feature, mean, stddev in feature_stats if stddev
    ]
    if not standardised:
        return stints.withColumn("cluster_id", lit(0))
    features_df = with_features(stints, standardised)
    models = []
    for seed in KMEANS_SEEDS:
        models.append(
            KMeans(
                k=kinds, seed=seed, maxIter=100, tol=5e-3, predictionCol="cluster_id"
            ).fit(features_df)
        )
        if models[-1].summary.trainingCost <= MAX_UNEXPLAINED_SHARE * metrics[
            "stints"
        ] * len(standardised):
            break
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
