from dataclasses import replace

from manyfit.learning import boosting
from manyfit.learning.settings import NO_FOLD, Fit, TreeSettings
from manyfit.learning.shards import Shards
from tests.test_learners import examples


def test_rows_are_replicated_only_for_refitted_candidates(spark):
    shards = replace(Shards.deal(examples(spark).rows), n_tasks=8)
    fits = [
        Fit("model", candidate, 0, NO_FOLD, TreeSettings()) for candidate in range(5)
    ]
    for fit_ids in ("3", "0, 1, 2, 3, 4"):
        refit_df = shards.problems.selectExpr(
            "problem", f"explode(array({fit_ids})) AS fit"
        )
        assert {
            row.n_lanes
            for row in boosting._compute_priors(shards, refit_df, fits).collect()
        } == {refit_df.count()}
