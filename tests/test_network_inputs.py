from unittest.mock import patch

import numpy as np
import pyarrow as pa

from manyfit.learning import network
from manyfit.learning.settings import NetSettings
from tests.test_learners import INPUTS, LABELS


def test_packed_gradients_reuse_encoded_inputs_regardless_of_part_order():
    settings = NetSettings(hidden=(3,))
    rng = np.random.default_rng(0)
    ones = np.ones(len(LABELS), int)
    rows = pa.table(
        {
            "problem": ones,
            "shard": ones,
            "row_no": ones.cumsum(),
            "label": LABELS,
            "inputs": list(INPUTS),
        }
    )
    input_specs = [
        [{"input_no": int(part == 0), "centre": float(part), "scale": 1.0}]
        for part in range(4)
    ]
    weights = [rng.normal(size=size) for size in (10, 3, 3, 3)]
    parts = pa.table(
        {"problem": [1] * 4, "part": range(4), "reads": input_specs, "weights": weights}
    )
    expected = network._compute_gradients(rows, parts, settings, 2)
    packed = pa.table(network._pack_examples(rows, parts))
    with patch.object(
        network, "_encoded", side_effect=AssertionError("the inputs were encoded again")
    ):
        actual = network._compute_packed_gradients(
            packed, parts.take([2, 0, 3, 1]), settings, 2
        )
    assert pa.table(actual) == pa.table(expected)
