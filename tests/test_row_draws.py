from unittest.mock import patch

from manyfit.learning import shards
from manyfit.learning.settings import TreeSettings
from tests.one_shard import N_ROWS, report


def test_fits_with_same_seed_sample_rows_once_per_tree():
    settings = TreeSettings(row_share=0.6)
    with patch.object(
        shards, "random_bits", wraps=shards.random_bits
    ) as random_bits_spy:
        results = report(settings, n_fits=5)
    assert (
        sum(len(call.args[2]) == N_ROWS for call in random_bits_spy.call_args_list) == 1
    )
    assert [row["splits"] for row in results] == [report(settings)[0]["splits"]] * 5
