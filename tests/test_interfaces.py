"""Tests for plan options, the CLI and Spark ML integration."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegression

from manyfit.__main__ import build_parser, main
from manyfit.learning.models import Budget
from manyfit.operators.handlers import Handlers
from manyfit.operators.vectors import as_ml_vectors
from manyfit.plans import handling, preparation
from manyfit.sources.datasets import Datasets, with_training_labels
from tests.support import as_tuples, assert_same_rows, write_tables


@pytest.mark.parametrize(
    "handlers, entries",
    [
        (Handlers("none", "none"), [[0.5, 2.0], [None, 6.0], [2.5, None]]),
        (
            Handlers("minmax", "standardize"),
            [[0.0, -(1.5**0.5)], [None, 1.5**0.5], [1.0, 0.0]],
        ),
    ],
)
def test_handlers_without_onehot_preserve_column_order(
    spark, tmp_path, handlers, entries
):
    rows = [
        ("d", "train", n, cells)
        for n, cells in enumerate([["0.5", "2"], ["NA", "6"], ["2.5", "x"]])
    ]
    data_dir = write_tables(
        tmp_path, {"dataset_headers": [("d", ["z", "a"], None)], "feature_rows": rows}
    )
    expected = [
        ("d", "train", n, 2, [0, 1], values) for n, values in enumerate(entries)
    ]
    assert_same_rows(
        handling.preprocess_all_datasets(spark, data_dir, handlers).collect(), expected
    )


def test_invalid_options_are_rejected():
    with pytest.raises(ValueError, match="unknown handler pair"):
        Handlers("onehot", "none")
    with pytest.raises(ValueError, match="at least 1"):
        Budget(trees=0)


def test_feature_vectors_are_compatible_with_spark_ml(spark, learnable_dir):
    df = (
        preparation.assemble_feature_vectors(spark, learnable_dir)
        .filter("dataset = 'coded & text'")
        .cache()
    )
    sparse, dense = (
        as_ml_vectors(df, dense).orderBy("split", "row_no").first().features
        for dense in (False, True)
    )
    assert len(sparse.indices) < len(dense) and np.array_equal(
        sparse.toArray(), dense.values
    )

    labelled_df = with_training_labels(
        as_ml_vectors(df), Datasets.read(spark, learnable_dir).label_rows
    ).dropna()
    assert LogisticRegression(maxIter=5).fit(labelled_df).summary.areaUnderROC > 0.8
    df.unpersist()


def test_cli_runs_plan_with_options(spark, tmp_path):
    scores = [
        ("d", "test", 0, "net", 0.2),
        ("d", "test", 0, "leafwise", 0.6),
        ("d", "test", 1, "net", 0.3),
    ]
    data_dir = write_tables(tmp_path / "input", {"member_scores": scores})
    main(
        [
            "soft_vote_scores",
            data_dir,
            "--weights",
            "net=3,leafwise=1",
            "--result",
            str(tmp_path / "votes"),
        ]
    )
    votes = as_tuples(pq.read_table(tmp_path / "votes"))
    assert_same_rows(votes, [("d", "test", 0, 2, 0.3), ("d", "test", 1, 1, None)])


def test_cli_parses_budget_and_handlers():
    arguments = "stacked_net_job tables --budget candidates=9,trees=80 --handlers minmax/onehot --seed 3"
    options = build_parser().parse_args(arguments.split())
    assert (options.budget, options.handlers, options.seed) == (
        Budget(9, 80),
        Handlers("minmax", "onehot"),
        3,
    )
