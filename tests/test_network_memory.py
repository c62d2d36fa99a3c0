"""Check that computing a shard's gradients keeps only a small batch of activations in memory at a time."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from manyfit.learning import network
from manyfit.learning.settings import NetSettings


def test_large_shard_gradient_uses_bounded_memory_and_matches_sum_over_batches():
    rng, n_rows = np.random.default_rng(0), 30_000
    inputs = list(rng.normal(size=(n_rows, 1)))
    rows = pa.table(
        {
            "row_no": np.arange(n_rows),
            "label": rng.integers(2, size=n_rows),
            "inputs": inputs,
        }
    )
    input_specs = [{"input_no": 0, "centre": 0.0, "scale": 1.0}]
    weights = rng.normal(size=2 * 64 + 65 * 32 + 33) / 8
    parts = pa.table(
        {"problem": [1], "part": [0], "reads": [input_specs], "weights": [weights]}
    )

    def compute_gradient(batch: pa.Table) -> np.ndarray:
        return network._compute_gradients(batch, parts, NetSettings(), 1)["gradient"][0]

    expected = sum(
        compute_gradient(rows.slice(start, 300)) for start in range(0, n_rows, 300)
    )
    tracemalloc.start()
    try:
        actual = compute_gradient(rows)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert actual == pytest.approx(expected, abs=1e-7)
    assert peak_bytes < n_rows * 64 * 8
