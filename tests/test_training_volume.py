"""Data exchanged between the shards and Spark during training must scale with model size, not row count."""

import numpy as np
import pytest

from manyfit.learning import boosting, models
from manyfit.learning.tuning import Study
from tests.test_learners import HOLDOUT, LABELS, examples, collect_scores


@pytest.fixture
def reported(monkeypatch) -> list[int]:
    """Record the number of rows the shards emit in each tree training and evaluation step."""
    row_counts, original_meet = [], boosting.meet

    def record_row_count(*args):
        result = original_meet(*args)
        row_counts.append(result.count())
        return result

    monkeypatch.setattr(boosting, "meet", record_row_count)
    return row_counts


def test_forest_emits_one_row_per_tree_and_does_not_retry_unsplittable_trees(
    spark, reported
):
    splits = Study(
        examples(spark), [models.forest(1, trees=30, depth=3)]
    ).final_trees.toPandas()
    assert max(reported) <= 30
    assert (
        splits["tree"].nunique() - 1 < 30
        and not splits.duplicated(["tree", "node"]).any()
    )
    # Allow two steps to compute quantiles, one per tree level, and one because the last trees start a pass late.
    assert len(reported) <= 2 + 3 + 1


def test_early_stopping_computes_log_losses_from_two_sums_per_tree(spark, reported):
    study = Study(
        examples(spark),
        [models.boosted_trees_spec(1, trees=2, depth=2, stop_on="logloss")],
    )
    last_round = study.curves.where("tree = 1").first()
    assert max(reported) < 30
    scores = collect_scores(study).squeeze().to_numpy()
    losses = -np.log(np.where(LABELS, scores, 1 - scores))
    assert (last_round.fit_loss, last_round.holdout_loss) == pytest.approx(
        (losses[~HOLDOUT].mean(), losses[HOLDOUT].mean()), 1e-9
    )
