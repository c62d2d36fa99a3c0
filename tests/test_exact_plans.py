"""Check that each plan with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util
from itertools import product

import pytest

from manyfit.__main__ import discover_plans
from manyfit.operators import boards
from manyfit.plans.leaderboards import validate_submissions
from tests.support import assert_same_table, computed_ahead, run_sql


def statement_of(plan) -> str | None:
    module = f"{plan.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), plan.__name__.upper(), None
    )


CASES = list(
    product(
        ["awkward", "empty", "sample"], filter(statement_of, discover_plans().values())
    )
)


@pytest.fixture(scope="module")
def run(spark, data_dirs):
    with computed_ahead(
        lambda tables, plan: plan(spark, data_dirs[tables]).toArrow(), CASES
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("tables, plan", CASES)
def test_plan_matches_sql(run, data_dirs, tables, plan):
    if tables not in data_dirs:
        pytest.skip("TEST_DATA_DIR is not set")
    expected = run_sql(data_dirs[tables], statement_of(plan))
    assert expected.num_rows or tables == "empty"
    assert_same_table(run(tables, plan), expected)


def test_submission_validation_matches_sql_with_multiple_blocks(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(boards, "_SUBMISSIONS_PER_BLOCK", 2)
    expected = run_sql(awkward_dir, statement_of(validate_submissions))
    assert_same_table(validate_submissions(spark, awkward_dir).toArrow(), expected)
