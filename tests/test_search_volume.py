"""Hyperparameter searches must not add shards or shuffle every validation score to rank it."""

import numpy as np
import pandas as pd
import pytest

from manyfit.learning.shards import Shards
from manyfit.operators.metrics import auc_from_runs, compute_score_runs
from tests.support import pairwise_auc
from tests.test_learners import examples


def test_shard_count_does_not_grow_with_fit_count(spark):
    assert (
        Shards.deal(examples(spark).rows, n_fits=5_000).problems.first().n_shards == 1
    )


def test_auc_from_runs_is_exact_for_single_and_multiple_tasks(spark):
    rng = np.random.default_rng(0)
    scores = rng.integers(20, size=300) / 20
    labels = rng.integers(2, size=300)
    runs = [
        compute_score_runs(scores[part::n], labels[part::n], n == 1) | {"n": n}
        for n in (1, 3)
        for part in range(n)
    ]
    assert len(runs[0]["score"]) == 1
    result = auc_from_runs(
        spark.createDataFrame(pd.concat(map(pd.DataFrame, runs))), ["n"]
    ).collect()
    expected = pytest.approx(
        [pairwise_auc(labels, preds) for preds in (scores, 1.0 * (scores > 0.5))],
        abs=1e-12,
    )
    assert [[row.auc, row.hard_auc] for row in result] == [expected] * 2
