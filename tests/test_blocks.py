"""Test that shards store their rows in a small number of compressed blocks."""

import numpy as np
import pytest

from manyfit.learning.shards import Shards
from manyfit.session import SHARD_CELLS
from tests.test_learners import examples


def test_blocks_are_compressed_and_round_trip_all_rows(spark, settings):
    rng, n_rows = np.random.default_rng(0), 10_000
    inputs = rng.choice([np.nan, *rng.normal(size=200)], (n_rows, 6))
    labels = rng.integers(2, size=n_rows)
    settings({SHARD_CELLS.setting: 2**20})
    rows = examples(spark, inputs, labels).rows
    shards = Shards.deal(rows)

    sizes = [len(block.data) for block in shards.blocks.collect()]
    assert len(sizes) == 4 and sum(sizes) < inputs.nbytes / 4
    problem = shards.problems.first()
    is_train = np.arange(n_rows) % 5 > 0
    assert (problem.n_shards, problem.n_inputs, problem.n_fitting) == (
        2,
        6,
        is_train.sum(),
    )
    assert problem.positive_share == labels[
        is_train
    ].mean() and shards.work == pytest.approx(n_rows * 160 / 2**20)
    columns = (
        "row_no",
        "dataset",
        "view",
        "split",
        "holdout",
        "label",
        "folds",
        "inputs",
    )
    assert sorted(shards.rows(shards.blocks).select(*columns).collect()) == sorted(
        rows.select(*columns).collect()
    )
