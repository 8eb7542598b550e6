"""Recommend the optimal pit lap and next compound for each stint.

Each stop is evaluated with all other stops held fixed: the time cost from the start of the stint to the
end of the next one is estimated for every candidate stop lap and compound. A driver's last stint is
evaluated up to its own end, with and without an extra stop. The cost consists of

* the compound's pace and its wear at the venue,
* the venue's pit loss, which is smaller under caution, and
* a traffic penalty, if the car would rejoin directly behind another.

This is a post-race analysis, not a live forecast. It uses the actual end of the next stint, the caution
laps, the positions of the other cars, and whether wet tyres were needed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode_outer,
    greatest,
    lead,
    lit,
    map_from_entries,
    min_by,
    percentile,
    stack,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from lapforge.analytics.order import traffic_pace_cost
from lapforge.analytics.pits import pit_loss_by_race
from lapforge.functions.columns import null_as_false, all_not_null, as_bigint
from lapforge.functions.laps import (
    CLEAN_COLUMNS,
    COMPOUNDS,
    DRY_COMPOUNDS,
    TYRE_COLUMNS,
    WET_COMPOUNDS,
    first_non_null,
    has_clock,
    is_clean,
    is_pit_lap,
    under_caution,
)
from lapforge.learning.features import (
    FALLBACK_COMPOUND,
    lookup_by_compound,
    valid_compound,
    with_tyre_state,
)
from lapforge.learning.wear import TyreModel, fit_tyre_model, with_robust_weight
from lapforge.operators.joins import join_lookup, materialize_lookup
from lapforge.operators.lineage import materialize, run_with_metrics
from lapforge.operators.partitions import repartition_by_row_count
from lapforge.schemas import ENTRY_KEY, LAP_KEY, RACE_KEY, RACE_LAP_KEY, STINT_KEY

# Stops that cost at most this much more than the best one form the pit window.
WINDOW_TOLERANCE_SEC = 1.0
# Number of laps that a car rejoining in traffic is assumed to stay there.
LAPS_IN_TRAFFIC = 3
# Recommended tyre life is capped at this quantile of the compound's tyre age at pit stops.
SAFE_LIFE_QUANTILE = 0.95
# Shrinkage prior: a venue's wear estimate gets the same weight as the global one at about ten typical stints.
VENUE_WEAR_PRIOR = 2000
# Default pit loss when no stops have been observed.
FALLBACK_PIT_LOSS_SEC = 22.0

# A lap can end its own stint or the previous one, and any dry compound can follow.
_OPTIONS_PER_LAP = 2 * len(DRY_COMPOUNDS)


def pit_window_advice(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per stint with the actual stop, the recommended stop and its ``expected_gain_sec``.

    A null ``advised_stop_lap`` means staying out to the end. ``window_first_lap`` and ``window_last_lap``
    span the stop laps that cost within ``WINDOW_TOLERANCE_SEC`` of the recommended one.
    """
    race_venues = calendar.select(*RACE_KEY, "venue")
    lap_count = laps.count()
    prepared_laps = _prepare_tyre_laps(
        repartition_by_row_count(laps, ENTRY_KEY, lap_count)
    )
    tyre_laps, age_quantiles = run_with_metrics(
        materialize,
        join_lookup(prepared_laps, race_venues, RACE_KEY),
        **{name: _safe_tyre_life(name) for name in COMPOUNDS}
    )
    safe_life = {
        compound: age for compound, age in age_quantiles.items() if age is not None
    }
    clean_laps = repartition_by_row_count(
        tyre_laps.where(is_clean()), ENTRY_KEY, lap_count
    )
    model = fit_tyre_model(clean_laps)

    stints = join_lookup(
        _aggregate_stints(tyre_laps),
        materialize_lookup(_estimate_venue_wear(clean_laps, model)).rows,
        ["venue"],
    )
    stops = _build_candidate_stops(_with_pit_loss(tyre_laps, race_venues))
    options = _build_stop_options(
        stints, repartition_by_row_count(stops, STINT_KEY, lap_count * _OPTIONS_PER_LAP)
    )
    return _select_best_options(
        _with_cost(
            _with_next_compound(options, safe_life), model, _estimate_traffic_cost(laps)
        )
    )


def _prepare_tyre_laps(laps: DataFrame) -> DataFrame:
    """Select the required lap columns and add the tyre state and ``previous_set`` number."""
    prior_sets_window = (
        Window.partitionBy(*ENTRY_KEY)
        .orderBy(as_bigint("tyre_set"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    projected_laps = laps.select(
        *LAP_KEY, *CLEAN_COLUMNS, *TYRE_COLUMNS, "session_time_sec"
    )
    return with_tyre_state(projected_laps).withColumn(
        "previous_set", F.max("tyre_set").over(prior_sets_window)
    )


def _safe_tyre_life(compound: str) -> Column:
    """Compute the safe-life quantile of tyre age at pit stops. Low cardinality keeps the exact quantile's memory use small."""
    return percentile(
        when(is_pit_lap() & (col("compound") == compound), col("tyre_age")),
        SAFE_LIFE_QUANTILE,
    )


def _aggregate_stints(laps: DataFrame) -> DataFrame:
    stint_window = Window.partitionBy(*ENTRY_KEY).orderBy("stint")
    return (
        laps.where(all_not_null("stint"))
        .groupBy(*STINT_KEY, "venue")
        .agg(
            first_non_null(valid_compound()).alias("tyre_compound"),
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            min_by("tyre_age", "lap_number").alias("first_age"),
        )
        .withColumns(
            {
                "actual_stop_lap": when(
                    lead("stint").over(stint_window).isNotNull(), col("last_lap")
                ),
                "actual_next_compound": lead("tyre_compound").over(stint_window),
                "horizon": greatest("last_lap", lead("last_lap").over(stint_window)),
            }
        )
    )


def _estimate_venue_wear(clean_laps: DataFrame, model: TyreModel) -> DataFrame:
    """Return a compound-to-wear map per venue, using the pooled within-stint slope shrunk toward the global slope."""
    tyre_set_window = Window.partitionBy(*ENTRY_KEY, "tyre_set", "compound")
    weight = col("weight")
    centred_age, centred_time = (
        value
        - F.sum(value * weight).over(tyre_set_window)
        / F.sum(weight).over(tyre_set_window)
        for value in (
            col("tyre_age"),
            col("lap_time_sec") - col("lap_number") * model.per_race_lap,
        )
    )
    wear = (F.sum("moment") + lookup_by_compound(model.wear) * VENUE_WEAR_PRIOR) / (
        F.sum("spread") + VENUE_WEAR_PRIOR
    )
    return (
        with_robust_weight(clean_laps)
        .where(all_not_null("compound", "stint"))
        .withColumns(
            {
                "moment": weight * centred_age * centred_time,
                "spread": weight * centred_age * centred_age,
            }
        )
        .groupBy("venue", "compound")
        .agg(wear.alias("wear"))
        .groupBy("venue")
        .agg(map_from_entries(collect_list(struct("compound", "wear"))).alias("wear"))
    )


def _with_pit_loss(laps: DataFrame, race_venues: DataFrame) -> DataFrame:
    """Add the venue's ``pit_loss`` for each lap's track status, using the global mean if the venue has no such stops."""
    stop_counts = {
        "green_loss": when(col("under_green"), col("stops")),
        "caution_loss": when(~col("under_green"), col("stops")),
    }
    loss_aggs = {
        name: F.sum(count * col("median_loss_sec")) / F.sum(count)
        for name, count in stop_counts.items()
    }
    race_losses, global_losses = run_with_metrics(
        materialize,
        join_lookup(pit_loss_by_race(laps), race_venues, RACE_KEY),
        **loss_aggs
    )
    venue_losses = materialize_lookup(
        race_losses.groupBy("venue").agg(
            *(loss.alias(name) for name, loss in loss_aggs.items())
        )
    )
    green_loss, caution_loss = (
        coalesce(name, lit(global_losses[name])) for name in loss_aggs
    )
    loss = coalesce(
        when(under_caution(), caution_loss), green_loss, lit(FALLBACK_PIT_LOSS_SEC)
    )
    return join_lookup(laps, venue_losses.rows, ["venue"]).withColumn("pit_loss", loss)


def _estimate_traffic_cost(laps: DataFrame) -> float:
    """Estimate the seconds lost per lap in traffic, weighting drivers by their sample sizes in both traffic and free air."""
    traffic_laps = col("traffic_laps")
    free_laps = col("free_laps")
    weight = traffic_laps * free_laps / (traffic_laps + free_laps)
    weighted_mean = try_divide(F.sum(col("traffic_cost_sec") * weight), F.sum(weight))
    return traffic_pace_cost(laps).agg(greatest(weighted_mean, lit(0.0))).first()[0]


def _build_candidate_stops(laps: DataFrame) -> DataFrame:
    """Emit each lap as a candidate ``stop_lap`` for its own and the previous stint, with a ``rejoins_in_traffic`` flag."""
    session_time = when(has_clock(), col("session_time_sec"))
    # For the previous stint's candidate, the session time already includes a pit loss.
    rejoin_times = stack(
        lit(2), "tyre_set", session_time + col("pit_loss"), "previous_set", session_time
    ).alias("stint", "rejoin")
    stops = laps.select(
        *LAP_KEY,
        "pit_loss",
        session_time.try_cast("bigint").alias("own_second"),
        rejoin_times
    ).where(all_not_null("stint"))
    # Count cars in one-second buckets to detect a car just ahead without a pairwise self-join.
    car_counts = laps.groupBy(
        *RACE_LAP_KEY, session_time.try_cast("bigint").alias("second")
    ).agg(F.count(session_time).alias("cars"))
    other_cars = col("cars") - (col("second") == col("own_second")).cast("int")
    bucketed_stops = stops.withColumn(
        "second", (col("rejoin") - 0.5).try_cast("bigint")
    )
    return join_lookup(bucketed_stops, car_counts, [*RACE_LAP_KEY, "second"]).select(
        *STINT_KEY,
        col("lap_number").alias("stop_lap"),
        "pit_loss",
        null_as_false(other_cars > 0).alias("rejoins_in_traffic")
    )


def _build_stop_options(stints: DataFrame, stops: DataFrame) -> DataFrame:
    """Join each stint to the candidate stops before its horizon. The last stint's final lap is the no-stop option."""
    stop_lap = col("stop_lap")
    is_actual_end = stop_lap == col("last_lap")
    is_stop = all_not_null("actual_stop_lap") | ~is_actual_end
    return (
        stops.join(stints.hint("merge"), list(STINT_KEY))
        .where(
            is_actual_end
            | ((stop_lap >= col("first_lap")) & (stop_lap < col("horizon")))
        )
        .withColumns(
            {
                name: when(is_stop, col(name))
                for name in ("stop_lap", "rejoins_in_traffic")
            }
        )
    )


def _with_next_compound(
    options: DataFrame, safe_life: Mapping[str, float]
) -> DataFrame:
    """Explode options by each ``next_compound`` that fits the weather and safe tyre life, always keeping the actual choice.

    A compound with no observed tyre changes has no known safe life, so it is never recommended as an alternative.
    """
    stop_lap = col("stop_lap")
    current_compound = col("own")
    fitted_compound = col("fitted")
    # Timing data doesn't record the weather, so the compound actually fitted is used as a proxy.
    is_wet = fitted_compound.isin(*WET_COMPOUNDS)
    candidate_compounds = when(is_wet, array(fitted_compound)).otherwise(
        lit(list(DRY_COMPOUNDS))
    )
    is_actual = stop_lap.eqNullSafe(col("actual_stop_lap")) & (
        stop_lap.isNull() | (col("next_compound") == fitted_compound)
    )
    is_old_set_safe = ~null_as_false(
        col("first_age") + col("old_laps") - 1 > lookup_by_compound(safe_life, "own")
    )
    is_new_set_safe = col("new_laps") <= lookup_by_compound(safe_life, "next_compound")
    is_weather_unchanged = current_compound.isin(*WET_COMPOUNDS) == is_wet
    return (
        options.withColumns(
            {
                "own": coalesce("tyre_compound", lit(FALLBACK_COMPOUND)),
                "fitted": coalesce(
                    "actual_next_compound", "tyre_compound", lit(FALLBACK_COMPOUND)
                ),
                "old_laps": coalesce(stop_lap, "horizon") - as_bigint("first_lap") + 1,
                "new_laps": as_bigint("horizon") - stop_lap,
            }
        )
        .withColumn(
            "next_compound",
            explode_outer(when(stop_lap.isNotNull(), candidate_compounds)),
        )
        .withColumn("is_actual", is_actual)
        .where(
            col("is_actual")
            | (is_old_set_safe & is_new_set_safe & is_weather_unchanged)
        )
    )


def _with_cost(options: DataFrame, model: TyreModel, traffic_cost: float) -> DataFrame:
    """Add each option's ``cost`` in seconds."""

    def estimate_stint_cost(
        compound_col: str, start_age: Column | int, laps: Column
    ) -> Column:
        wear = greatest(
            coalesce(
                try_element_at("wear", compound_col),
                lookup_by_compound(model.wear, compound_col),
            ),
            lit(0),
        )
        return laps * (
            lookup_by_compound(model.offset, compound_col)
            + wear * (start_age + (laps - 1) / 2)
        )

    stop_cost = col("pit_loss") + col("rejoins_in_traffic").cast("int") * (
        LAPS_IN_TRAFFIC * traffic_cost
    )
    old_set_cost = estimate_stint_cost("own", col("first_age"), col("old_laps"))
    new_set_cost = estimate_stint_cost("next_compound", 1, col("new_laps"))
    return options.withColumn(
        "cost", old_set_cost + zeroifnull(stop_cost + new_set_cost)
    )


def _select_best_options(scored_options: DataFrame) -> DataFrame:
    group_cols = [
        *STINT_KEY,
        "tyre_compound",
        "first_lap",
        "actual_stop_lap",
        "actual_next_compound",
    ]
    sort_key = struct(
        "cost", ~col("is_actual"), "stop_lap", "next_compound", "rejoins_in_traffic"
    )
    is_within_tolerance = all_not_null("best.stop_lap") & (
        col("cost") <= col("best.cost") + WINDOW_TOLERANCE_SEC
    )
    pit_window_lap = when(is_within_tolerance, col("stop_lap"))
    return (
        scored_options.withColumn(
            "best", F.min(sort_key).over(Window.partitionBy(*STINT_KEY))
        )
        .groupBy(*group_cols)
        .agg(
            F.min("best.stop_lap").alias("advised_stop_lap"),
            F.min("best.next_compound").alias("advised_compound"),
            F.min(pit_window_lap).alias("window_first_lap"),
            F.max(pit_window_lap).alias("window_last_lap"),
            F.min("best.rejoins_in_traffic").alias("rejoins_in_traffic"),
            F.min(when(col("is_actual"), col("cost") - col("best.cost"))).alias(
                "expected_gain_sec"
            ),
        )
    )
