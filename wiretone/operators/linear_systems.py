"""Distributed solver for linear systems with one unknown per word.

The vocabulary is never collected on a single node.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretone.functions.columns import with_pushdown_barrier
from wiretone.workspace import checkpoint


def conjugate_gradient(
    system: DataFrame,
    multiply: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_steps: int = 1000,
) -> DataFrame:
    """Solve A x = b for a symmetric positive definite A, and add x to `system` as `solution`.

    `system` has one row per `word`, with b as `target`, a positive diagonal preconditioner as
    `scale`, and any other numeric columns. `multiply` receives those rows with a vector in `value`,
    and returns rows of `word` and `product` that sum, per word, to A times that vector.

    Stops when the residual's Euclidean norm is within `tolerance`, and raises `ArithmeticError` if
    that takes more than `max_steps`. Uses the Chronopoulos and Gear (1989) variant, which needs one
    shuffle and one global reduction per iteration.
    """
    value = F.col("value")
    product = F.col("product")
    residual = F.col("residual")
    dot_products = [
        F.sum(residual * residual),
        F.sum(residual * value),
        F.sum(product * value),
    ]
    zero = F.lit(0.0)
    state = system.withColumns(
        {
            "solution": zero,
            "residual": F.col("target"),
            "direction": zero,
            "image": zero,
        }
    )
    state_aggs = [
        F.max(name).alias(name) for name in [*state.columns, "value"] if name != "word"
    ]
    next_state_cols = _next_iteration_columns()

    previous = None
    for _ in range(max_steps):
        vector = state.withColumn("value", residual / F.col("scale"))
        terms = vector.unionByName(multiply(vector), allowMissingColumns=True)
        state = checkpoint(
            terms.groupBy("word").agg(*state_aggs, F.sum(product).alias("product"))
        )
        squared_norm, gamma, curvature = state.agg(*dot_products).first()
        if (squared_norm or 0.0) <= tolerance**2:
            return state.select(*system.columns, "solution")

        beta = 0.0
        if previous is not None:
            previous_gamma, previous_alpha = previous
            beta = gamma / previous_gamma
            curvature -= beta * gamma / previous_alpha
        alpha = gamma / curvature
        previous = gamma, alpha
        # Pass these as columns, not inlined literals, so every iteration reuses the generated code.
        coefficients = with_pushdown_barrier(momentum=F.lit(beta), stride=F.lit(alpha))
        state = state.select("*", coefficients).select(
            *system.columns, *next_state_cols
        )
    raise ArithmeticError(
        f"The residual is still above {tolerance} after {max_steps} steps."
    )


def _next_iteration_columns() -> list[Column]:
    """Return the state columns after one step along the updated search `direction`.

    `stride` is the step size (alpha), `momentum` is the weight of the previous direction (beta),
    and `image` is A times `direction`.
    """
    direction = F.col("value") + F.col("momentum") * F.col("direction")
    direction_product = F.col("product") + F.col("momentum") * F.col("image")
    return [
        (F.col("solution") + F.col("stride") * direction).alias("solution"),
        (F.col("residual") - F.col("stride") * direction_product).alias("residual"),
        direction.alias("direction"),
        direction_product.alias("image"),
    ]
