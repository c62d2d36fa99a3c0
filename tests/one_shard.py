"""A single shard of synthetic rows for growing trees without Spark."""

import numpy as np
import pyarrow as pa

from manyfit.learning import boosting
from manyfit.learning.settings import N_QUANTILES, NO_FOLD, Fit, TreeSettings
from manyfit.learning.shards import AS_CATEGORY, pack
from manyfit.learning.trees import MISSING, PRIOR_TREE_NO, Tree

N_ROWS = 6000
_RNG = np.random.default_rng(0)
# Features: one categorical, one low-cardinality numeric and two continuous.
INPUTS = np.column_stack(
    [_RNG.integers(5, size=(N_ROWS, 2)), _RNG.normal(size=(N_ROWS, 2))]
)
LABELS = (np.sin(2 * INPUTS).sum(axis=1) + _RNG.logistic(size=N_ROWS) > 0).astype(int)
INPUTS[_RNG.random(INPUTS.shape) < 0.1] = np.nan


def packed() -> pa.Table:
    constant_columns = {"problem": 1, "shard": 0, "holdout": False}
    columns = {"row_no": np.arange(N_ROWS), "label": LABELS, "inputs": list(INPUTS)}
    columns["folds"] = [[row_no % 3] for row_no in range(N_ROWS)]
    rows = pa.table(
        columns | {name: [value] * N_ROWS for name, value in constant_columns.items()}
    )
    arrays = boosting._rank_inputs(rows)
    arrays["quantiles", 0] = np.full(len(arrays["values", 0]), AS_CATEGORY)
    for input_no in (1, 2, 3):
        n_values = len(arrays["values", input_no]) - 1
        arrays["quantiles", input_no] = np.append(
            MISSING, np.arange(n_values) * N_QUANTILES // n_values
        )
    return pa.table(pack(rows, arrays))


def report(
    settings: TreeSettings, tree: Tree | None = None, n_shards: int = 1, n_fits: int = 1
) -> list[dict]:
    """Return the shard's updates from one pass for the first tree of `n_fits` identical fits."""
    metadata = {"n_shards": n_shards, "n_fitting": N_ROWS, "prior": 0.0}
    trees = {PRIOR_TREE_NO: Tree()} | ({0: tree} if tree else {})
    rows = [
        metadata | {"fit": fit, "tree": tree_no} | trees[tree_no].pack()
        for fit in range(n_fits)
        for tree_no in trees
    ]
    fits = [Fit("model", 0, 0, NO_FOLD, settings)] * n_fits
    return list(
        boosting._compute_shard_updates(
            packed(), pa.Table.from_pylist(rows), fits, range(tree is None), 0
        )
    )


def grow_tree(settings: TreeSettings, n_levels: int) -> Tree:
    tree = None
    for _ in range(n_levels):
        tree = Tree.unpack(report(settings, tree)[0])
    return tree
