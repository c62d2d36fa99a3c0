from unittest.mock import patch

import pyarrow as pa
import pytest

from manyfit.learning import boosting
from manyfit.learning.settings import NO_FOLD, Fit, TreeSettings
from manyfit.learning.trees import PRIOR_TREE_NO, Tree
from tests.one_shard import N_ROWS, packed


def grow_folds(settings: TreeSettings) -> dict:
    shard = packed()
    fits = [Fit("model", 0, 0, fold, settings) for fold in (NO_FOLD, 0, 1, 2)]
    prior_row = {
        "n_shards": 1,
        "n_fitting": N_ROWS,
        "prior": 0.0,
        "tree": PRIOR_TREE_NO,
    } | Tree().pack()
    trees = {(fit, PRIOR_TREE_NO): prior_row | {"fit": fit} for fit in range(len(fits))}
    for step in range(settings.trees + settings.depth):
        updates = boosting._compute_shard_updates(
            shard,
            pa.Table.from_pylist([*trees.values()]),
            fits,
            range(step, step + 1),
            step,
        )
        trees |= {(row["fit"], row["tree"]): row for row in updates}
    return trees


@pytest.mark.parametrize(
    "options",
    [{"leaves": 11}, {"row_share": 0.7, "column_share": 0.8, "split_noise": 0.5}],
)
def test_small_folds_share_split_search_and_match_unbatched_trees(options):
    settings = TreeSettings(trees=3, depth=5, overlap=True, **options)
    with patch.object(
        boosting, "sum_gradients", wraps=boosting.sum_gradients
    ) as sum_gradients_spy:
        batched_trees = grow_folds(settings)
    assert sum_gradients_spy.call_count <= settings.trees * settings.depth
    assert len({batched_trees[fit, 0]["splits"] for fit in range(4)}) == 4
    with patch.object(boosting, "_BATCH_ROWS", 0):
        assert batched_trees == grow_folds(settings)


def test_folds_share_split_search_when_active_trees_span_multiple_batches():
    settings = TreeSettings(trees=5, depth=4, overlap=True)
    expected = grow_folds(settings)
    with (
        patch.object(boosting, "_BATCH_ROWS", 4 * N_ROWS),
        patch.object(
            boosting, "sum_gradients", wraps=boosting.sum_gradients
        ) as sum_gradients_spy,
    ):
        assert grow_folds(settings) == expected
    assert sum_gradients_spy.call_count <= settings.trees * settings.depth
