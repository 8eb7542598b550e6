"""Fit one coefficient per key by minimising a smooth convex loss plus an L2 penalty (half the sum of squares).

Spark ML holds all coefficients of a model in one vector, which rules out a coefficient per racing driver
at high cardinality. Here the coefficients stay in a DataFrame.

Each iteration takes an independent Newton step for every key. Anderson acceleration then combines recent
iterates so that their gradients cancel as far as possible. A step that increases the loss, as estimated from
the gradients at both endpoints, is rejected: the history is reset and a damped step is tried instead.

All joins in an iteration are sort-merge joins: a side that Spark chose to broadcast would be collected to
the Spark driver again in every iteration.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    array_repeat,
    col,
    lit,
    sqrt,
    zeroifnull,
    zip_with,
)

from lapforge.operators.lineage import run_with_metrics, release_checkpoints, store

HISTORY_SIZE = 20
MAX_ITERATIONS = 1000
# The fit has converged when no key's Newton step exceeds this.
TOLERANCE = 1e-9

# Maps the current (key, value) rows to (key, slope, curvature) rows, which sum per key to the first and
# second derivatives of the loss.
LossTerms = Callable[[DataFrame], DataFrame]


def minimise(keys: DataFrame, loss_terms_fn: LossTerms) -> DataFrame:
    """Return the optimal ``value`` per row of single-column ``keys``. Each iteration collects only a few inner products."""
    (key,) = keys.columns
    residuals = [col("residuals")[lag] for lag in range(HISTORY_SIZE)]
    metric_exprs = {
        "longest_step": F.max(F.abs(col("targets")[0] - col("value"))),
        "climb": F.sum("climb"),
        "products": array(*(F.sum(residuals[0] * residual) for residual in residuals)),
    }
    newton_step = _newton_step(key)

    def evaluate(state: DataFrame, trial_value: Column) -> tuple[DataFrame, dict]:
        trial_df = state.withColumn("trial", trial_value)
        loss_terms = loss_terms_fn(
            trial_df.select(key, col("trial").alias("value")).hint("merge")
        )
        derivatives = loss_terms.groupBy(key).agg(
            F.sum("slope").alias("loss_slope"),
            F.sum("curvature").alias("loss_curvature"),
        )
        return run_with_metrics(
            store,
            trial_df.join(derivatives.hint("merge"), key).select(*newton_step),
            **metric_exprs,
        )

    zero = lit(0.0)
    empty_history = array_repeat(lit(0.0), HISTORY_SIZE)
    best_state = store(
        keys.withColumns(
            {
                "value": zero,
                "slope": zero,
                "targets": empty_history,
                "residuals": empty_history,
            }
        )
    )
    trial_value, gram_matrix, history_length, damping = (
        zero,
        np.zeros((HISTORY_SIZE, HISTORY_SIZE)),
        0,
        1.0,
    )
    for _ in range(MAX_ITERATIONS):
        trial_state, metrics = evaluate(best_state, trial_value)
        if (metrics["longest_step"] or 0) <= TOLERANCE:
            release_checkpoints(best_state)
            return trial_state.select(key, "value")
        if metrics["climb"] <= 0:
            release_checkpoints(best_state)
            best_state = trial_state
            history_length = min(history_length + 1, HISTORY_SIZE)
            damping = 1.0
            gram_matrix[1:, 1:] = gram_matrix[:-1, :-1].copy()
            gram_matrix[0, :] = gram_matrix[:, 0] = metrics["products"]
            trial_value = _weighted_history_sum(
                _solve_mixing_weights(gram_matrix[:history_length, :history_length])
            )
        else:
            release_checkpoints(trial_state)
            history_length, damping = 1, damping / 2
            trial_value = col("value") * (1 - damping) + col("targets")[0] * damping
    raise RuntimeError(f"The fit did not converge in {MAX_ITERATIONS} passes.")


def _newton_step(key: str) -> list[Column]:
    """Build the columns that take an L2-penalised Newton step from ``trial`` and prepend it to the key's history."""
    trial = col("trial")
    gradient = col("loss_slope") + trial
    curvature = col("loss_curvature") + 1

    def prepend_to_history(history_col: str, value: Column) -> Column:
        return array_prepend(F.slice(history_col, 1, HISTORY_SIZE - 1), value).alias(
            history_col
        )

    return [
        col(key),
        trial.alias("value"),
        gradient.alias("slope"),
        ((gradient + col("slope")) * (trial - col("value"))).alias("climb"),
        prepend_to_history("targets", trial - gradient / curvature),
        prepend_to_history("residuals", gradient / sqrt(curvature)),
    ]


def _weighted_history_sum(weights: np.ndarray) -> Column:
    # A higher-order function keeps the weights out of the generated code, so all iterations can reuse that code.
    weighted = zip_with(
        "targets",
        lit(weights.tolist()),
        lambda target, weight: target * zeroifnull(weight),
    )
    return aggregate(weighted, lit(0.0), lambda acc, x: acc + x)


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimise the norm of the combined residuals, given their Gram matrix."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    correlations = gram_matrix * np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
    weights = scale * np.linalg.solve(correlations, scale)
    return weights / weights.sum()
