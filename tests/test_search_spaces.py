import inspect

import numpy as np
import pytest

from manyfit.__main__ import discover_plans
from manyfit.learning import models
from manyfit.learning.models import FULL_BUDGET, PARAM_TO_SETTING, Budget
from manyfit.learning.search_spaces import PARAM_RANGES, random_candidates
from manyfit.plans import search_records

INTEGER_PARAMS = {
    "n_estimators",
    "max_depth",
    "min_child_weight",
    "depth",
    "iterations",
    "border_count",
}


@pytest.mark.parametrize("space", PARAM_RANGES)
def test_samples_cover_param_ranges_uniformly(space):
    candidates = [
        params for seed in range(60) for params in random_candidates(space, seed)
    ]
    for name, (low, high) in PARAM_RANGES[space].items():
        values = np.array([params[name] for params in candidates])
        assert (values.dtype.kind == "i") == (name in INTEGER_PARAMS)
        assert (
            low <= values.min() <= low + (high - low) / 100
            and high - (high - low) / 100 <= values.max() <= high
        )
        assert values.mean() == pytest.approx((low + high) / 2, abs=(high - low) / 30)


def test_sampled_candidates_match_model_specs_for_every_dataset(spark, awkward_dir):
    candidates = search_records.sample_search_candidates(spark, awkward_dir).toPandas()
    assert set(candidates.groupby("dataset").size()) == {
        50 * 8 + 50 * 8 + 50 * 9 + 100 * 5 + 50 * 5
    }
    assert (
        candidates.groupby(["search_space", "candidate", "param"])["param_value"]
        .nunique()
        .max()
        == 1
    )
    candidate = candidates.query(
        "dataset == 'no rows' and search_space == 'c' and candidate == 7"
    )
    assert (
        dict(zip(candidate["param"], candidate["param_value"]))
        == models.depthwise_search(42).candidates[7]
    )


def test_full_budget_applies_every_parameter():
    for spec in (
        models.depthwise_search(1),
        models.symmetric_search(1),
        models.symmetric_search(1, "e"),
    ):
        assert {adjustment.setting for adjustment in spec.adjustments(FULL_BUDGET)} <= {
            "growth"
        }
        assert len(spec.tried(FULL_BUDGET)) == len(spec.candidates)
        for params in spec.candidates:
            assert {
                name: getattr(
                    spec.settings(params, FULL_BUDGET), PARAM_TO_SETTING[name]
                )
                for name in params
            } == params


def test_reduced_budget_reports_adjustments():
    spec = models.symmetric_search(1, "e")
    budget = Budget(candidates=4, trees=20, overlap=True)
    assert list(spec.tried(budget)) == [0, 1, 2, 3]
    assert spec.unapplied(spec.candidates[0], budget) == ["iterations"]
    assert [change.setting for change in spec.adjustments(budget)] == [
        "candidates",
        "trees",
        "overlap",
        "growth",
    ]
    assert [
        change.setting
        for change in models.network_spec(1).adjustments(Budget(passes=5))
    ] == ["batch", "step", "passes"]


def test_plans_default_to_full_budget():
    plan_params = (
        inspect.signature(plan).parameters for plan in discover_plans().values()
    )
    assert {
        params["budget"].default for params in plan_params if "budget" in params
    } == {FULL_BUDGET}
