import io
from unittest.mock import patch

import numpy as np

from manyfit.learning import boosting
from manyfit.learning.settings import TreeSettings
from manyfit.learning.splitting import add_level, add_levels
from manyfit.learning.trees import Sums, Tree
from tests.one_shard import report


def test_single_shard_computes_borders_only_for_chosen_splits_and_matches_full_histogram():
    settings = TreeSettings(depth=7, row_share=0.7, split_noise=0.5)
    tree = None
    for _ in range(settings.depth):
        stream = io.BytesIO(report(settings, tree, n_shards=2)[0]["sums"])
        expected = add_level(
            tree or Tree(), 0, Sums(*(np.load(stream) for _ in Sums._fields)), settings
        )
        with patch.object(boosting, "add_levels", wraps=add_levels) as add_levels_spy:
            tree = Tree.unpack(report(settings, tree)[0])
        assert tree.pack() == expected.pack()
        assert not add_levels_spy.call_args.args[2].borders.size
