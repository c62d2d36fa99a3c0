from unittest.mock import patch

from manyfit.learning import splitting
from manyfit.learning.settings import TreeSettings
from tests.one_shard import grow_tree


def test_noise_is_sampled_only_for_bins_that_could_become_the_best_split():
    with patch.object(splitting, "_xxhash64", wraps=splitting._xxhash64) as hash_spy:
        noisy_tree = grow_tree(TreeSettings(borders=255, split_noise=1.0), 1)
    assert 0 < sum(call.args[-1].size for call in hash_spy.call_args_list) < 100
    assert (
        0
        <= grow_tree(TreeSettings(borders=255), 1).splits["gain"][0]
        - noisy_tree.splits["gain"][0]
        < 4
    )
