"""Fixed-point solver for one equation per graph node, using Anderson acceleration.

Every iteration scans all edges, so the iteration count dominates the cost. Instead of updating each node from its
own residual alone, each step takes the linear combination of recent updates that minimizes the combined residual,
which needs about a third as many scans. All vectors stay in Spark as columns; only their dot products, a few
scalars, are collected to the driver.

Reference: Walker and Ni, SIAM J. Numer. Anal. 2011.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from speclake.functions.values import quantize
from speclake.sources.scratch import materialize_result, release

# Number of past updates kept for Anderson mixing, and number of accepted steps a new step is compared against.
HISTORY_SIZE = 10
MAX_STALLED_STEPS = 4


def solve_fixed_point(
    initial_df: DataFrame,
    terms_fn: Callable[[DataFrame], DataFrame],
    merit: Column,
    tolerance: float,
    max_steps: int = 1000,
) -> DataFrame:
    """Solve for the `x` of every `node` such that no absolute residual exceeds `tolerance`.

    `terms_fn` maps a DataFrame of `node` and `x` to rows of `node`, `residual`, `slope` and `loss`, which are summed
    per node. `merit` is an expression over these sums whose total decreases for a small step along
    `residual / slope`. If an accelerated step worsens it, the solver falls back to that unaccelerated step, halving
    the step size until it is accepted. At most two node tables are materialized at any time.
    """
    if initial_df.isEmpty():
        return initial_df
    empty_history = F.lit([]).cast("array<float>")
    iterate_df = initial_df.withColumns(
        {"origin": F.col("x"), "targets": empty_history, "errors": empty_history}
    )
    sums = [
        F.sum(quantize(F.col(name), 30)).alias(name)
        for name in ("residual", "slope", "loss")
    ]
    history = _history_columns()
    metrics = _convergence_metrics(merit)
    accepted_df = iterate_df
    merit_history = []
    gram_matrix = np.zeros((0, 0))
    step_size = 1.0

    def evaluate(df: DataFrame, observation: Observation) -> DataFrame:
        evaluated_df = (
            terms_fn(df.select("node", "x"))
            .groupBy("node")
            .agg(*sums)
            .join(df.hint("merge"), "node")
        )
        return (
            evaluated_df.withColumns(history)
            .observe(observation, *metrics)
            .select("node", "x", *history)
        )

    for _ in range(max_steps):
        step_observation = Observation()
        state_df = materialize_result(partial(evaluate, iterate_df, step_observation))
        stats = step_observation.get
        if stats["largest"] <= tolerance:
            release(accepted_df)
            return state_df.select("node", "x")
        if not merit_history or stats["merit"] <= max(
            merit_history[-MAX_STALLED_STEPS:]
        ) * (1 + 1e-9):
            release(accepted_df)
            accepted_df = state_df
            gram_matrix = _update_gram_matrix(gram_matrix, stats)
            step_size = 1.0
            merit_history.append(stats["merit"])
        else:
            # Restart with an unaccelerated step from the last accepted iterate. If that also failed, halve the step.
            release(state_df)
            gram_matrix, step_size = gram_matrix[:1, :1], (
                step_size if len(gram_matrix) > 1 else step_size / 2
            )
        iterate_df = accepted_df.withColumns(
            {
                "origin": F.col("x"),
                "x": _next_iterate(_mixing_weights(gram_matrix), step_size),
            }
        )
    raise RuntimeError(
        f"The largest residual is still {stats['largest']} after {max_steps} steps."
    )


def _history_columns() -> dict[str, Column]:
    """Build each node's history of unaccelerated iterates (`targets`) and scaled residuals (`errors`), newest first.

    These arrays dominate the stored row size, so they use single precision. Targets are offsets from the node's `x`,
    whose previous value is `origin`, so their rounding errors shrink as the steps do.
    """
    residual = F.col("residual")
    slope = F.col("slope")
    delta = F.col("x") - F.col("origin")
    history = {
        "targets": F.concat(
            F.array(residual / slope),
            F.transform("targets", lambda target: target - delta),
        ),
        "errors": F.concat(F.array(residual / F.sqrt(slope)), "errors"),
    }
    return {
        name: F.slice(values, 1, HISTORY_SIZE).cast("array<float>")
        for name, values in history.items()
    }


def _convergence_metrics(merit: Column) -> list[Column]:
    latest_error = F.get("errors", 0).cast("double")
    dot_products = [
        F.sum(latest_error * F.get("errors", lag)).alias(f"product_{lag}")
        for lag in range(HISTORY_SIZE)
    ]
    return [
        F.max(F.abs("residual")).alias("largest"),
        F.sum(merit).alias("merit"),
        *dot_products,
    ]


def _update_gram_matrix(gram_matrix: np.ndarray, stats: dict) -> np.ndarray:
    """Return the Gram matrix of the residual history, with the latest residual in the first row and column."""
    size = min(len(gram_matrix) + 1, HISTORY_SIZE)
    updated = np.empty((size, size))
    updated[1:, 1:] = gram_matrix[: size - 1, : size - 1]
    # Nine significant digits are enough, and rounding drops the low-order bits that depend on summation order.
    updated[0, :] = updated[:, 0] = [
        float(f"{stats[f'product_{lag}']:.8e}") for lag in range(size)
    ]
    return updated


def _mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the weights, summing to 1, that minimize the norm of the weighted sum of past residuals."""
    weights = np.linalg.solve(
        gram_matrix + 1e-7 * np.diag(np.diag(gram_matrix)), np.ones(len(gram_matrix))
    )
    return weights / weights.sum()


def _next_iterate(weights: np.ndarray, step_size: float) -> Column:
    """Return `x` plus `step_size` times the weighted sum of the offsets in `targets`."""
    coefficients = ", ".join(f"{step_size * weight:.17e}D" for weight in weights)
    updates_sql = f"zip_with(targets, array({coefficients}), (target, factor) -> coalesce(target * factor, 0D))"
    return F.expr(f"aggregate({updates_sql}, x, (point, move) -> point + move)")
