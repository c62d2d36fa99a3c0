from unittest.mock import patch

from manyfit.learning.models import Folds
from manyfit.learning.problems import assign_roles


def test_assign_roles_avoids_shuffle_and_sort_without_folds_or_holdout(spark, capsys):
    df = spark.range(100).selectExpr(
        "IF(id < 80, 'enough', 'too few') AS dataset",
        "'main' AS view",
        "IF(id % 5 = 0, 'test', 'train') AS split",
        "id DIV 2 AS row_no",
        "IF(split = 'test' OR id = 1, NULL, int(id % 2)) AS label",
    )
    roles_df = assign_roles(df, 1)
    with_folds_df = assign_roles(df, 1, [Folds(2)])
    roles_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning" not in plan and "Sort" not in plan
    assert sorted(roles_df.drop("folds").collect(), key=str) == sorted(
        with_folds_df.drop("folds").collect(), key=str
    )
    assert roles_df.count() == 79


def test_unshuffled_folds_skip_random_ordering(spark):
    df = spark.range(100).selectExpr(
        "IF(id < 90, 'enough', 'too few') AS dataset",
        "'main' AS view",
        "IF(id % 5 = 0, 'test', 'train') AS split",
        "id AS row_no",
        "IF(split = 'test' OR id = 1, NULL, int(id % 3 = 0)) AS label",
    )
    unshuffled = Folds(5, shuffled=False)
    expected_df = assign_roles(df, 1, [unshuffled, Folds(2)]).selectExpr(
        "* EXCEPT (folds)", "slice(folds, 1, 1)"
    )
    with patch(
        "manyfit.learning.problems.line_up",
        side_effect=AssertionError("the rows were lined up"),
    ):
        roles = assign_roles(df, 1, [unshuffled]).collect()
    assert len(roles) == 89 and sorted(roles) == sorted(expected_df.collect())
