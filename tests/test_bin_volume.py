from manyfit.learning.settings import TreeSettings
from tests.one_shard import INPUTS, grow_tree, report


def test_deep_tree_histogram_size_is_bounded_by_shard_cell_count():
    settings = TreeSettings(depth=12, borders=255)
    (update,) = report(settings, grow_tree(settings, 9), n_shards=2)
    assert len(update["sums"]) < 34 * INPUTS.size
