"""Fit L2-regularized logistic regression on all datasets at once using Newton's method.

Each iteration is one aggregation that sums the loss, gradient and Hessian per dataset. Only the resulting small
linear systems are solved in Python.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manyfit.operators.partitioning import (
    build_lookup_table,
    build_lookup_table_with_metrics,
)
from manyfit.operators.splits import class_counts, is_trainable

MAX_ITERATIONS = 100


def fit_logistic(
    df: DataFrame,
    input_cols: Sequence[str],
    penalty: float = 1.0,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Fit one model per trainable dataset and return `coefficients` (intercept first), `n_rows` and mean `log_loss`.

    The objective is the summed log loss plus `penalty` times half the sum of the squared weights; the intercept is
    not penalized. `df` is read once per iteration and should be materialized.
    """
    terms = ["1", *input_cols]
    trainable = df.groupBy("dataset").agg(*class_counts()).where(is_trainable())
    # `trial` holds the coefficients to evaluate next, `best` the best so far, and `objective` the value at `best`.
    initial_state = (
        f"array_repeat(0D, {len(terms)}) AS trial",
        "trial AS best",
        "double('inf') AS objective",
    )
    fits = build_lookup_table(trainable.selectExpr("dataset", *initial_state))

    margin = " + ".join(f"trial[{index}] * {term}" for index, term in enumerate(terms))
    aggregates = _newton_aggregates(terms)
    step_udf = _newton_step(np.array([0.0] + [penalty] * len(input_cols)), tolerance)
    next_state = step_udf(
        F.struct("trial", "best", "objective", "loss", "gradient", "curvature")
    )
    for _ in range(MAX_ITERATIONS):
        predictions = df.join(fits, "dataset").selectExpr(
            "*", f"{margin} AS z", "1 / (1 + exp(-z)) AS p"
        )
        totals = (
            predictions.groupBy("dataset")
            .agg(*aggregates)
            .withColumn("moved", next_state)
        )
        fits, metrics = build_lookup_table_with_metrics(
            totals.select("dataset", "n_rows", "loss", "moved.*"),
            "count_if(NOT converged) AS n_unfinished",
        )
        if not metrics["n_unfinished"]:
            return fits.selectExpr(
                "dataset",
                "n_rows",
                "trial AS coefficients",
                "loss / n_rows AS log_loss",
            )
    raise RuntimeError(
        f"logistic regression did not converge in {MAX_ITERATIONS} iterations"
    )


def _newton_aggregates(terms: Sequence[str]) -> list[Column]:
    arrays = {
        "gradient": [f"sum((p - label) * {x})" for x in terms],
        # Symmetric Hessian entries use identical expressions, so Spark computes each only once.
        "curvature": [
            f"sum(p * (1 - p) * {min(x, y)} * {max(x, y)})"
            for x in terms
            for y in terms
        ],
        # Aggregate element by element, since an array in the aggregation buffer would force a sort-based aggregate.
        **{
            name: [f"first({name}[{index}])" for index in range(len(terms))]
            for name in ("trial", "best")
        },
    }
    return [
        F.expr("count(*) AS n_rows"),
        F.expr("first(objective) AS objective"),
        F.expr("sum(greatest(z, 0) + log1p(exp(-abs(z))) - label * z) AS loss"),
        *(
            F.expr(f"array({', '.join(entries)}) AS {name}")
            for name, entries in arrays.items()
        ),
    ]


def _newton_step(penalties: np.ndarray, tolerance: float) -> Callable[[Column], Column]:
    @F.pandas_udf(
        "trial array<double>, best array<double>, objective double, converged boolean"
    )
    def update_coefficients(fits: pd.DataFrame) -> pd.DataFrame:
        trial = np.stack(fits["trial"])
        best = np.stack(fits["best"])
        objective = fits["loss"].to_numpy() + (penalties * trial**2).sum(axis=1) / 2
        hessian = np.stack(fits["curvature"]).reshape(
            -1, len(penalties), len(penalties)
        ) + np.diag(penalties)
        step = (
            np.linalg.pinv(hessian)
            @ (np.stack(fits["gradient"]) + penalties * trial)[..., None]
        )[..., 0]
        # Backtrack by halving the last step if it increased the objective by more than floating-point error.
        improved = objective <= fits["objective"].to_numpy() * (1 + 1e-9)
        return pd.DataFrame(
            {
                "trial": list(
                    np.where(improved[:, None], trial - step, (trial + best) / 2)
                ),
                "best": list(np.where(improved[:, None], trial, best)),
                "objective": np.where(improved, objective, fits["objective"]),
                "converged": improved & (np.abs(step).max(axis=1) < tolerance),
            }
        )

    return update_coefficients
