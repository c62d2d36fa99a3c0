"""Check the error bounds of approximate plans on inputs large enough to trigger sketch compression."""

import numpy as np
import pytest

from manyfit.plans import estimates
from manyfit.plans.evaluation_sql import VALIDATION_AUC
from manyfit.plans.shared_sql import FIRST_ROW_KINDS_CTE, KINDS_CTE
from tests import awkward_tables
from tests.support import as_tuples, run_sql, write_tables

N_ROWS = 60_000


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    rng = np.random.default_rng(0)
    tables = awkward_tables.build_tables()
    signal = rng.normal(size=N_ROWS)
    labels = (signal + rng.normal(size=N_ROWS) > 1).astype(int)
    tables["dataset_headers"].append(("large", ["skewed", "few", "id"], None))
    for row_no, (x, label) in enumerate(zip(signal, labels)):
        tables["feature_rows"].append(
            ("large", "train", row_no, [str(np.exp(5 * x)), str(int(x)), f"k{row_no}"])
        )
        tables["label_rows"].append(("large", "train", row_no, label, None))
        scores = {
            "near zero": np.exp(x - 40),
            "near half": 0.5 + x * 1e-9,
            "coarse": float(x > 0),
        }
        tables["member_scores"] += [
            ("large", "train", row_no, *score) for score in scores.items()
        ]
    return write_tables(tmp_path_factory.mktemp("large"), tables)


@pytest.fixture(scope="module")
def numbers(data_dir) -> dict[tuple, np.ndarray]:
    sql = f"""WITH {KINDS_CTE}
        SELECT dataset, col_no, list(train_x) FROM typed WHERE kind = 'numeric' AND train_x IS NOT NULL GROUP BY ALL"""
    return {
        (dataset, col_no): np.array(x)
        for dataset, col_no, x in as_tuples(run_sql(data_dir, sql))
    }


def test_approx_median_is_within_rank_error(spark, data_dir, numbers):
    rows = estimates.approx_median_fill(spark, data_dir).collect()
    assert len(rows) == len(numbers)
    for row in rows:
        values = numbers[row.dataset, row.col_no]
        assert row.n_values == len(values)
        assert (
            max((values < row.fill_number).mean(), (values > row.fill_number).mean())
            <= 0.505
        )


def test_approx_bin_borders_are_training_values_within_rank_error(
    spark, data_dir, numbers
):
    borders = (
        estimates.approx_bin_borders(spark, data_dir)
        .toPandas()
        .sort_values("border_no")
    )
    assert len(borders) == 32 * len(numbers)
    for feature_key, group in borders.groupby(["dataset", "col_no"]):
        values = numbers[feature_key]
        assert (
            group["border"].is_monotonic_increasing
            and group["border"].isin(values).all()
        )
        for border_no, border in zip(group["border_no"], group["border"]):
            assert (
                (values < border).mean() - 0.005
                <= border_no / 33
                <= (values <= border).mean() + 0.005
            )


def test_approx_onehot_width_is_within_five_percent(spark, data_dir):
    sql = f"""WITH {FIRST_ROW_KINDS_CTE}
        SELECT dataset, col_no, feature, count(*), count(DISTINCT coalesce(txt, ''))
        FROM cells JOIN first_kinds USING (dataset, col_no, feature) WHERE kind = 'categorical' GROUP BY ALL"""
    exact = {row[:4]: row[4] for row in as_tuples(run_sql(data_dir, sql))}
    estimated = {
        row[:4]: row[4]
        for row in estimates.approx_onehot_width(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def test_approx_auc_is_within_tolerance_for_clustered_scores(spark, data_dir):
    exact = {row[:4]: row[4] for row in as_tuples(run_sql(data_dir, VALIDATION_AUC))}
    estimated = {
        row[:4]: row[4]
        for row in estimates.approx_validation_auc(spark, data_dir).collect()
    }
    assert estimated == pytest.approx(exact, abs=0.005)
    assert {auc for key, auc in estimated.items() if key[0] == "Mixed"} == {0.5}
