"""Tests for holdout and fold assignment, and for data leakage from held-out rows into preprocessing and training."""

import pytest
from pyspark.sql import functions as F

from manyfit.learning import models
from manyfit.learning.models import Folds
from manyfit.learning.problems import FittedPreparation, assign_roles, labelled_rows
from manyfit.learning.tuning import Study
from manyfit.sources.datasets import Datasets
from tests import learnable_tables

SEED = 42


@pytest.fixture
def datasets(spark, learnable_dir) -> Datasets:
    return Datasets.read(spark, learnable_dir)


def test_holdout_and_folds_are_disjoint_and_balanced(datasets):
    cv_schemes = [Folds(5), Folds(3, shuffled=False)]
    roles = assign_roles(
        labelled_rows(datasets), SEED, cv_schemes, "stratified"
    ).toPandas()
    assert set(roles["dataset"]) == set(learnable_tables.TRAINABLE)
    assert (
        roles.groupby(["dataset", "split"])["row_no"].transform("size")
        == roles["split_size"]
    ).all()
    assert (roles["label"].isna() == (roles["split"] == "test")).all()
    assert {
        tuple(folds) for folds in roles.query("holdout or split == 'test'")["folds"]
    } == {(-1, -1)}
    for _, rows in (
        roles.query("split == 'train'").sort_values("row_no").groupby("dataset")
    ):
        assert rows["holdout"].sum() == -(-len(rows) // 5)
        for _, class_rows in rows[~rows["holdout"]].groupby("label"):
            assert class_rows["folds"].str[1].is_monotonic_increasing
            for scheme_index, scheme in enumerate(cv_schemes):
                counts = class_rows["folds"].str[scheme_index].value_counts()
                assert len(counts) == scheme.count and counts.max() - counts.min() <= 1


def test_imputation_and_trees_ignore_holdout_and_test_rows(datasets):
    roles_df = assign_roles(labelled_rows(datasets), SEED, holdout="stratified")
    corrupted_df = roles_df.withColumn(
        "cells",
        F.expr("IF(holdout OR split = 'test', transform(cells, c -> '-99'), cells)"),
    )

    def fit_and_collect(df) -> list[list]:
        preprocessor, examples = FittedPreparation(standardize=False).fit(datasets, df)
        trees_df = Study(
            examples, [models.boosted_trees_spec(SEED, trees=1, depth=2)]
        ).final_trees
        return [sorted(table.collect()) for table in (preprocessor.features, trees_df)]

    assert fit_and_collect(corrupted_df) == fit_and_collect(roles_df)
