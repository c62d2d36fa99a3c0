import pytest

from manyfit.learning import models
from manyfit.learning.problems import FittedPreparation
from manyfit.learning.resumable import ResumableRun
from manyfit.sources.datasets import Datasets


def test_attempt_prepares_only_datasets_it_will_save(spark, learnable_dir, tmp_path):
    class CountingPreparation(FittedPreparation):
        def fit(self, datasets, rows):
            raise InterruptedError(
                f"{rows.select('dataset').distinct().count()} of {datasets.headers.count()}"
            )

    attempt_args = (
        Datasets.read(spark, learnable_dir),
        CountingPreparation(),
        models.boosted_trees_spec(1),
        1,
    )
    with pytest.raises(InterruptedError, match="^2 of 2$"):
        ResumableRun(spark, str(tmp_path)).attempt(
            *attempt_args, datasets_per_save=2, stop_after_saves=1
        )
