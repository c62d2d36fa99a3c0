from unittest.mock import patch

import numpy as np
import pandas as pd

from manyfit.learning import boosting
from manyfit.learning.trees import pack_complex, sum_gradients
from tests.one_shard import INPUTS, LABELS, N_ROWS, packed


def test_low_cardinality_sums_skip_per_row_binning_and_keep_zero_weight_bins():
    (shard, inputs), rows = boosting._unpack_shard(packed()), np.arange(N_ROWS)
    slots = rows % 2
    quantiles = boosting._get_input_arrays(shard, "quantiles")
    gradient_pairs = pack_complex(slots * LABELS, slots)
    with patch.object(
        inputs, "bins", side_effect=AssertionError("every row was binned")
    ):
        sums = sum_gradients(
            inputs, quantiles, np.array([1]), 2, 32, (rows, slots, gradient_pairs)
        )
    expected = (
        pd.Series(gradient_pairs)
        .groupby([slots, np.nan_to_num(INPUTS[:, 1], nan=-np.inf)])
        .sum()
    )
    assert sums.totals.tolist() == expected.tolist()
    assert sums.borders.tolist() == [value for _, value in expected.index]
