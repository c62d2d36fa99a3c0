"""Check that the number of checkpoints left on disk does not grow with the number of training passes."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from manyfit import storage
from manyfit.learning import models
from manyfit.learning.shards import AS_ONEHOT
from manyfit.learning.tuning import Study
from tests.test_learners import LABELS, examples


@pytest.mark.parametrize(
    "model",
    [
        lambda n: models.network_spec(1, passes=n),
        lambda n: models.boosted_trees_spec(1, trees=n, depth=1),
    ],
)
def test_checkpoint_count_does_not_grow_with_passes(spark, monkeypatch, model):
    df_class, retained_dfs = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    # Keep a reference to every checkpointed DataFrame so Spark's ContextCleaner cannot affect the count.
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: retained_dfs.append(checkpoint(df)) or retained_dfs[-1],
    )
    storage.get_checkpoint_dir(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)

    def count_leftover_checkpoints(n_passes: int) -> int:
        before = set(checkpoint_dir.iterdir())
        study = Study(examples(spark, encodings={"main": AS_ONEHOT}), [model(n_passes)])
        assert study.scores(in_sample=True).count() == len(LABELS)
        return len(set(checkpoint_dir.iterdir()) - before)

    assert count_leftover_checkpoints(1) == count_leftover_checkpoints(3)
