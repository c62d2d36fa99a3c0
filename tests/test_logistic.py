import numpy as np
import pandas as pd
import pytest

from manyfit.learning.logistic import fit_logistic
from manyfit.learning.shards import sigmoid
from manyfit.plans import blending
from manyfit.plans.blending_sql import META_FEATURE_TABLE
from tests.support import run_sql


def assert_is_minimum(
    inputs: np.ndarray, labels: np.ndarray, coefficients: np.ndarray, log_loss: float
) -> None:
    """Check the log loss and assert a zero gradient, which identifies the minimum of the strictly convex objective."""
    design_matrix = np.column_stack([np.ones(len(labels)), inputs])
    p = sigmoid(design_matrix @ coefficients)
    assert design_matrix.T @ (p - labels) + [0, *coefficients[1:]] == pytest.approx(
        0, abs=1e-4
    )
    assert log_loss == pytest.approx(-np.log(np.where(labels == 1, p, 1 - p)).mean())


@pytest.mark.parametrize("tables", ["awkward", "empty", "sample"])
def test_blend_weights_minimise_regularised_loss(spark, data_dirs, tables):
    data_dir = data_dirs[tables]
    meta = (
        run_sql(data_dir, META_FEATURE_TABLE)
        .to_pandas()
        .query("complete and label in (0, 1)")
    )
    eligible = {
        name: rows
        for name, rows in meta.groupby("dataset")
        if 10 <= rows["label"].sum() <= len(rows) - 10
    }
    blends = blending.logistic_stacker_weights(spark, data_dir).collect()
    assert {blend.dataset: blend.n_rows for blend in blends} == {
        name: len(rows) for name, rows in eligible.items()
    }
    for dataset, _, *coefficients, log_loss in blends:
        rows = eligible[dataset]
        assert_is_minimum(
            rows.filter(regex="^p_").values,
            rows["label"].values,
            np.array(coefficients),
            log_loss,
        )


def test_converges_on_separable_and_constant_inputs(spark):
    rows = pd.DataFrame({"dataset": "d", "label": [0] * 3000 + [1] * 10, "flat": 0.5})
    rows["exact"] = 10.0 * rows["label"]
    fit = fit_logistic(spark.createDataFrame(rows), ["exact", "flat"]).first()
    assert_is_minimum(
        rows[["exact", "flat"]].values,
        rows["label"].values,
        np.array(fit.coefficients),
        fit.log_loss,
    )
