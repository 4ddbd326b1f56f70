"""Preconditioned conjugate gradient solver for linear systems with one unknown per DataFrame row.

Spark ML's solvers store all unknowns in a single vector. Here, every vector is a DataFrame column. This variant
(Chronopoulos and Gear, 1989) needs inner products at only one point per iteration, so they are collected as metrics
while the iteration's state is materialized.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hirelens.frames import sum_by_key
from hirelens.sources.scratch import materialize_with_metrics, release

MAX_ITERATIONS = 500


def solve(
    equations: DataFrame,
    key: str,
    coupling: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Solve `weight * value + coupling(value) = target` and return the `value` for each `key`.

    `equations` has one `weight` and `target` per key. `coupling` maps rows (`key`, `value`) to terms (`key`, `value`)
    that are summed per key. The whole system must be symmetric and positive definite.
    """
    residual = col("residual")
    precond_residual = col("guess")
    matvec = col("image")
    state = equations.select(key, "weight", col("target").alias("residual"))
    state = state.withColumns(
        dict.fromkeys(("value", "direction", "direction_image"), lit(0.0))
    )
    alpha = previous_norm = None
    states_to_release = []
    for _ in range(MAX_ITERATIONS):
        state = state.withColumns(
            {"guess": residual / col("weight"), "image": residual}
        )
        terms = coupling(
            state.select(key, precond_residual.alias("value"))
        ).withColumnRenamed("value", "image")
        state, metrics = materialize_with_metrics(
            sum_by_key([key], state, terms),
            norm=F.sum(residual * precond_residual),
            curvature=F.sum(matvec * precond_residual),
            largest=F.max(F.abs(precond_residual)),
        )
        release(*states_to_release)
        states_to_release = [state]
        if (metrics["largest"] or 0.0) <= tolerance:
            return state.select(key, "value")
        norm = metrics["norm"]
        beta = norm / previous_norm if previous_norm else 0.0
        alpha = norm / (metrics["curvature"] - (beta * norm / alpha if alpha else 0.0))
        previous_norm = norm
        direction = precond_residual + beta * col("direction")
        direction_matvec = matvec + beta * col("direction_image")
        state = state.select(
            key,
            "weight",
            (col("value") + alpha * direction).alias("value"),
            (residual - alpha * direction_matvec).alias("residual"),
            direction.alias("direction"),
            direction_matvec.alias("direction_image"),
        )
    raise ArithmeticError(
        f"the solution did not converge in {MAX_ITERATIONS} iterations"
    )
