"""Solve a large, sparse, symmetric positive definite linear system with vectors stored as DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.numbers import sum_columns, total
from kerbside.sources.storage import checkpoint

_VECTOR_COLUMNS = (
    "diagonal",
    "solution",
    "residual",
    "direction",
    "direction_image",
    "image",
)


def solve(
    equations: DataFrame,
    keys: Sequence[str],
    coupling: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-9,
    max_steps: int = 1_000,
) -> DataFrame:
    """Find ``solution`` per key such that ``diagonal * solution + coupling(solution) = target``.

    ``equations`` has one row per key with ``diagonal`` and ``target``. ``coupling`` multiplies a vector
    (keys and ``value``) by the rest of the matrix, and may return any number of terms per key.

    Uses the Chronopoulos and Gear (1989) variant of conjugate gradients with a Jacobi (diagonal)
    preconditioner. Each iteration needs one matrix-vector product, one checkpoint and two dot products.
    """
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    preconditioned_residual = residual / F.col("diagonal")
    state = equations.withColumnRenamed("target", "residual").withColumns(
        dict.fromkeys(("solution", "direction", "direction_image"), F.lit(0.0))
    )
    vector_sums = sum_columns(*_VECTOR_COLUMNS)
    dot_products = (
        total(residual * preconditioned_residual),
        total(matvec * preconditioned_residual),
    )
    initial_error = previous_error = alpha = None
    for _ in range(max_steps):
        terms = coupling(
            state.select(*keys, preconditioned_residual.alias("value"))
        ).withColumnRenamed("value", "image")
        with_terms = state.withColumn("image", residual).unionByName(
            terms, allowMissingColumns=True
        )
        state = checkpoint(with_terms.groupBy(*keys).agg(*vector_sums))
        error, curvature = state.agg(*dot_products).first()
        initial_error = error if initial_error is None else initial_error
        if error <= initial_error * tolerance**2:
            return state.select(*keys, "solution")

        beta = error / previous_error if previous_error else 0.0
        alpha = (
            error / (curvature - beta * error / alpha) if alpha else error / curvature
        )
        previous_error = error
        state = state.withColumns(
            {
                "direction": preconditioned_residual + beta * direction,
                "direction_image": matvec + beta * F.col("direction_image"),
            }
        ).withColumns(
            {
                "solution": F.col("solution") + alpha * direction,
                "residual": residual - alpha * F.col("direction_image"),
            }
        )
    raise RuntimeError(f"The solver did not converge in {max_steps} steps")
