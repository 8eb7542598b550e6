"""Rate drivers by their results against teammates without enumerating every pair in a large roster.

The fit needs each driver's actual wins, derived from their rank in the roster, and their expected wins.
To compute expected wins, a roster's drivers are bucketed into narrow rating bands and only the bands are
compared, as in the fast multipole method. The win probability is expanded as a Taylor series around both
band midpoints, so a few power sums summarise all drivers in a band. This approximation is used for every
roster size and is accurate to within 1e-9 per contest.
"""

import json
import math

import numpy as np
from numpy.polynomial import Polynomial
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_list,
    exp,
    from_json,
    greatest,
    least,
    lit,
    rint,
    struct,
    transform,
)

from lapforge.analytics.order import get_final_laps
from lapforge.functions.laps import has_team
from lapforge.learning.rosters import ROSTER
from lapforge.operators.joins import join_lookup
from lapforge.operators.lineage import store
from lapforge.operators.ordered import with_row_number
from lapforge.operators.solver import LossTerms, minimise

_BAND_WIDTH = 0.5
_TAYLOR_ORDERS = range(9)
# At a lead of this many bands, the win probability rounds to 1 in double precision.
_SATURATION_LEAD = 80
# The band sums include each driver's comparison with themselves, which is subtracted from the wins and curvature.
_OWN_WINS, _OWN_CURVATURE = 0.5, 0.25


def strength_ratings(laps: DataFrame) -> DataFrame:
    """Fit Bradley-Terry strengths to head-to-head teammate results, shrunk toward 1 for drivers with few contests.

    The probability that a driver beats a teammate is their strength divided by the sum of both strengths.
    """
    entries = store(_build_roster_entries(get_final_laps(laps).where(has_team())))
    ratings = minimise(entries.select("driver").distinct(), _loss_terms(entries))
    driver_totals = entries.groupBy("driver").agg(
        F.sum("contests").alias("contests"), F.sum("wins").alias("wins")
    )
    return driver_totals.join(
        ratings.select("driver", exp("value").alias("strength")), "driver"
    )


def _build_roster_entries(results: DataFrame) -> DataFrame:
    """Count contests (teammates) and wins (teammates who finished behind) for each driver in each roster."""
    size = col("count")
    roster_sizes = results.groupBy(*ROSTER).count().where(size > 1)
    ranked = join_lookup(
        with_row_number(results, ROSTER, ["result", "driver"], "nth"),
        roster_sizes,
        ROSTER,
        "inner",
    )
    return ranked.select(
        *ROSTER,
        "driver",
        (size - 1).alias("contests"),
        (size - col("nth")).alias("wins")
    )


def _loss_terms(entries: DataFrame) -> LossTerms:
    """Return a function that computes the loss slope (expected minus actual wins) and curvature per entry."""
    band = rint(col("value") / _BAND_WIDTH)
    midpoint_offset = col("value") - col("band") * _BAND_WIDTH
    power_sums = array(*map(F.sum, _taylor_powers(-midpoint_offset))).alias(
        "power_sums"
    )
    # Each window partition has one row per band, so its size is bounded by the rating range.
    all_bands = collect_list(struct("band", "power_sums")).over(
        Window.partitionBy(*ROSTER)
    )
    derivatives = _expected_wins_at_midpoint(all_bands).alias("derivatives")

    def evaluate_derivative(order: int) -> Column:
        return sum(
            col("derivatives")[n] * power
            for n, power in zip(_TAYLOR_ORDERS[order:], _taylor_powers(midpoint_offset))
        )

    slope = (evaluate_derivative(0) - _OWN_WINS - col("wins")).alias("slope")
    curvature = (evaluate_derivative(1) - _OWN_CURVATURE).alias("curvature")

    def compute_terms(ratings: DataFrame) -> DataFrame:
        rated = join_lookup(entries, ratings, ["driver"], "inner").withColumn(
            "band", band
        )
        bands = (
            rated.groupBy(*ROSTER, "band")
            .agg(power_sums)
            .select(*ROSTER, "band", derivatives)
        )
        return join_lookup(
            rated, bands.hint("merge"), [*ROSTER, "band"], "inner"
        ).select("driver", slope, curvature)

    return compute_terms


def _expected_wins_at_midpoint(all_bands: Column) -> Column:
    """Compute expected wins against the whole roster, and their derivatives, at the midpoint of a row's ``band``."""
    derivatives_by_lead = from_json(
        lit(json.dumps(_win_probability_derivatives().tolist())), "array<array<double>>"
    )

    def add_band(acc: Column, opponent: Column) -> Column:
        lead = least(
            greatest(col("band") - opponent.band, lit(-_SATURATION_LEAD)),
            lit(_SATURATION_LEAD),
        )

        def add_terms(derivatives: Column) -> Column:
            return transform(
                acc,
                lambda total, n: sum(
                    (
                        opponent.power_sums[k] * derivatives[n + k]
                        for k in _TAYLOR_ORDERS
                    ),
                    total,
                ),
            )

        return transform(
            array(derivatives_by_lead[lead.cast("int") + _SATURATION_LEAD]), add_terms
        )[0]

    return aggregate(all_bands, array_repeat(lit(0.0), len(_TAYLOR_ORDERS)), add_band)


def _win_probability_derivatives() -> np.ndarray:
    """Build a lookup table of the win probability and its derivatives for each lead in whole bands.

    With ``t = tanh(lead / 2)``, the probability is ``(1 + t) / 2`` and the derivative of ``t`` is
    ``(1 - t ** 2) / 2``, so every derivative is a polynomial in ``t``.
    """
    polynomials = [Polynomial([0.5, 0.5])]
    for _ in range(2 * _TAYLOR_ORDERS[-1]):
        polynomials.append(polynomials[-1].deriv() * Polynomial([0.5, 0, -0.5]))
    t = np.tanh(np.arange(-_SATURATION_LEAD, _SATURATION_LEAD + 1) * _BAND_WIDTH / 2)
    return np.column_stack([polynomial(t) for polynomial in polynomials])


def _taylor_powers(offset: Column) -> list[Column]:
    return [F.pow(offset, power) / math.factorial(power) for power in _TAYLOR_ORDERS]
