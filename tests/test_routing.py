from unittest.mock import patch

import numpy as np
import pytest

from manyfit.learning import boosting
from manyfit.learning.settings import TreeSettings
from tests.one_shard import INPUTS, N_ROWS, grow_tree, packed


@pytest.mark.parametrize(("depth", "every"), [(1, 1), (3, 1), (9, 1), (9, 50)])
def test_batched_top_level_routing_matches_recursive_traversal(depth, every):
    tree = grow_tree(TreeSettings(depth=depth), depth)
    row_indices = np.arange(0, N_ROWS, every)
    splits = {split["node"]: split for split in tree.splits}
    left_categories = set(tree.categories.tolist())

    def traverse(row: np.ndarray, node: int = 1) -> float:
        split = splits[node]
        value = row[split["input_no"]]
        if split["input_no"] == 0:
            is_left = (node, np.inf if np.isnan(value) else value) in left_categories
        else:
            is_left = (
                split["missing_left"] if np.isnan(value) else value <= split["border"]
            )
        child = 2 * node + (not is_left)
        return traverse(row, child) if child in splits else split["value"][child % 2]

    inputs = boosting._unpack_shard(packed())[1]
    with patch.object(
        inputs, "_through_top", wraps=inputs._through_top
    ) as top_levels_spy:
        assert inputs.predict(tree, row_indices).tolist() == [
            traverse(row) for row in INPUTS[row_indices]
        ]
    assert len(top_levels_spy.call_args.args[0]) >= min(len(splits), 3)


@pytest.mark.parametrize("n_rows", [0, 100, N_ROWS])
def test_multi_tree_prediction_builds_routes_once_and_matches_per_tree_results(n_rows):
    trees = [
        grow_tree(TreeSettings(depth=depth, row_share=0.7, seed=depth), depth)
        for depth in (9, 1, 4, 8)
    ]
    inputs = boosting._unpack_shard(packed())[1]
    row_indices = np.arange(n_rows)
    expected = [inputs.predict(tree, row_indices).tolist() for tree in trees]
    with patch.object(inputs, "_routes", wraps=inputs._routes) as routes_spy:
        assert [
            values.tolist() for values in inputs.predictions(trees, row_indices)
        ] == expected
    assert routes_spy.call_count == 1
