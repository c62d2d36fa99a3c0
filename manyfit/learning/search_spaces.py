"""Hyperparameter search spaces and seeded candidate sampling."""

import itertools
import random

Params = dict[str, float]

# Bounds are inclusive. Ranges with integer bounds are sampled as integers.
_DEPTHWISE_RANGES = {
    "n_estimators": (50, 299),
    "max_depth": (3, 9),
    "learning_rate": (0.01, 0.31),
    "subsample": (0.6, 1.0),
    "colsample_bytree": (0.6, 1.0),
    "gamma": (0.0, 5.0),
    "reg_alpha": (0.0, 1.0),
    "reg_lambda": (1.0, 3.0),
}
_SYMMETRIC_RANGES = {
    "depth": (3, 9),
    "learning_rate": (0.01, 0.31),
    "l2_leaf_reg": (1.0, 11.0),
}

PARAM_RANGES = {
    "a": _DEPTHWISE_RANGES,
    "b": _DEPTHWISE_RANGES | {"n_estimators": (100, 499)},
    "c": _DEPTHWISE_RANGES
    | {
        "n_estimators": (300, 699),
        "max_depth": (4, 11),
        "learning_rate": (0.01, 0.3),
        "gamma": (0.0, 0.5),
        "reg_lambda": (0.0, 1.0),
        "min_child_weight": (1, 9),
    },
    "d": _SYMMETRIC_RANGES
    | {"bagging_temperature": (0.0, 1.0), "random_strength": (0.0, 1.0)},
    "e": _SYMMETRIC_RANGES | {"iterations": (100, 499), "border_count": (32, 254)},
}
CANDIDATE_COUNTS = {"a": 50, "b": 50, "c": 50, "d": 100, "e": 50}

# Parameter grid for the search over leaf-limited trees.
GRID = {
    "lambda_l1": (0.0, 1.0, 2.0),
    "lambda_l2": (0.0, 1.0, 2.0),
    "learning_rate": (0.01, 0.05, 0.1),
    "num_leaves": (15, 30, 50),
}
GRID_SCHEMA = "lambda_l1 double, lambda_l2 double, learning_rate double, num_leaves int"
GRID_FOLDS = 5


def random_candidates(space: str, seed: int) -> list[Params]:
    """Sample candidates uniformly and independently from a search space. Deterministic for a given seed."""
    rng = random.Random(f"{seed} {space}")

    def sample(low: float, high: float) -> float:
        if isinstance(low, int):
            return low + int(rng.random() * (high - low + 1))
        return low + rng.random() * (high - low)

    return [
        {name: sample(*bounds) for name, bounds in PARAM_RANGES[space].items()}
        for _ in range(CANDIDATE_COUNTS[space])
    ]


def grid_candidates() -> list[Params]:
    """Return every parameter combination in the grid, with the last parameter varying fastest."""
    return [dict(zip(GRID, values)) for values in itertools.product(*GRID.values())]
