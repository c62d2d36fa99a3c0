import math
import random

import pandas as pd
import pytest

from manyfit.plans import splitting
from tests.support import write_tables

RANDOM_PLANS = [
    splitting.stratified_holdout,
    splitting.plain_holdout,
    splitting.shuffled_stratified_folds,
]


def label_rows() -> list[tuple]:
    """Build label rows for every pair of small class counts and one large dataset, plus rows that must be ignored."""
    class_counts = [(zeros, ones) for zeros in range(9) for ones in range(9)] + [
        (3001, 998)
    ]
    rows = [
        ("0/1", "test", 5, 1, "public"),
        ("0/1", "train", 8, None, None),
        ("0/1", "train", 9, 2, None),
    ]
    for zeros, ones in class_counts:
        labels = random.Random(zeros).sample([0] * zeros + [1] * ones, zeros + ones)
        rows += [
            (f"{zeros}/{ones}", "train", 31 * row_no, label, None)
            for row_no, label in enumerate(labels)
        ]
    return rows


def run_split_plan(spark, folder, plan, rows=None, **options) -> pd.DataFrame:
    data_dir = write_tables(folder, {"label_rows": rows or label_rows()})
    return (
        plan(spark, data_dir, **options)
        .toPandas()
        .sort_values(["dataset", "row_no"], ignore_index=True)
    )


def test_stratified_holdout_has_exact_size_and_class_proportions(spark, tmp_path):
    result = run_split_plan(spark, tmp_path, splitting.stratified_holdout)
    assert len(result) == len(label_rows()) - 3
    for _, rows in result.groupby("dataset"):
        is_holdout = rows["subset"] == "validation"
        assert is_holdout.sum() == math.ceil(len(rows) / 5)
        for _, class_mask in is_holdout.groupby(rows["label"]):
            assert (
                abs(class_mask.sum() - len(class_mask) * is_holdout.sum() / len(rows))
                < 1
            )


def test_plain_holdout_has_exact_size_and_ignores_labels(spark, tmp_path):
    result = run_split_plan(spark, tmp_path / "a", splitting.plain_holdout)
    for _, rows in result.groupby("dataset"):
        assert (rows["subset"] == "fit").sum() == 4 * len(rows) // 5
    all_ones = [
        (*row[:3], 1 if row[3] == 0 else row[3], row[4]) for row in label_rows()
    ]
    assert run_split_plan(spark, tmp_path / "b", splitting.plain_holdout, all_ones)[
        "subset"
    ].equals(result["subset"])


def test_shuffled_folds_are_balanced_overall_and_per_class(spark, tmp_path):
    result = run_split_plan(spark, tmp_path, splitting.shuffled_stratified_folds)
    for keys in (["dataset"], ["dataset", "label"]):
        for column, k in splitting.FOLDS.items():
            counts = result.groupby([*keys, column]).size().unstack(fill_value=0)
            assert list(counts.columns) == list(range(k))
            assert (counts.max(axis=1) - counts.min(axis=1)).max() <= 1


def test_ordered_folds_fill_class_quotas_in_file_order(spark, tmp_path):
    rows = [
        ("d", "train", row_no, label, None) for row_no, label in enumerate([1, 0, 0, 1])
    ]
    assert list(
        run_split_plan(spark, tmp_path, splitting.ordered_stratified_folds, rows)[
            "fold_of_3"
        ]
    ) == [0, 0, 2, 1]


@pytest.mark.parametrize("plan", RANDOM_PLANS)
def test_random_splits_depend_only_on_seed_and_dataset(spark, settings, tmp_path, plan):
    baseline = (
        run_split_plan(spark, tmp_path / "all", plan)
        .query("dataset == '3001/998'")
        .reset_index(drop=True)
    )
    dataset_rows = [row for row in reversed(label_rows()) if row[0] == "3001/998"]
    settings({"spark.sql.shuffle.partitions": 3})
    assert run_split_plan(spark, tmp_path / "alone", plan, dataset_rows).equals(
        baseline
    )

    baseline_mask = baseline.iloc[:, -1] == baseline.iloc[0, -1]
    reseeded_mask = (
        run_split_plan(spark, tmp_path / "redrawn", plan, dataset_rows, seed=-5).iloc[
            :, -1
        ]
        == baseline.iloc[0, -1]
    )
    assert abs(baseline_mask.corr(reseeded_mask)) < 0.06
    assert abs(baseline_mask.corr(baseline["row_no"])) < 0.06
