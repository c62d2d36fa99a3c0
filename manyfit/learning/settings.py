"""Hyperparameters for tree ensembles and neural networks."""

from dataclasses import dataclass
from typing import Literal, NamedTuple

NO_FOLD = -1

# Node IDs use binary heap indexing and must fit in 64 bits.
MAX_DEPTH = 61

# Numeric features are discretized into this many quantiles, from which each fit derives its bins.
N_QUANTILES = 256


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for trees grown level-wise to `depth`. `leaves` caps the leaf count, highest gains first.

    `borders` is the number of split thresholds per numeric feature; it defaults to twice the row count's cube root.
    With `overlap`, each tree starts one level after the previous one instead of waiting for it to finish, and fits
    the residuals of the partially grown ensemble. This takes `trees + depth` Spark passes instead of `trees * depth`.
    With `bagged`, trees fit bootstrap samples instead of residuals, and columns are sampled at every level.
    With `stop_on`, training stops early, `patience` trees after the best holdout score, and keeps the trees up to
    the best iteration.
    """

    trees: int = 100
    depth: int = 6
    leaves: int | None = None
    rate: float = 0.1
    row_share: float = 1.0
    column_share: float = 1.0
    split_penalty: float = 0.0
    min_leaf_weight: float = 1.0
    l1: float = 0.0
    l2: float = 1.0
    bagging_temperature: float = 0.0
    split_noise: float = 0.0
    borders: int | None = None
    overlap: bool = False
    bagged: bool = False
    stop_on: Literal["logloss", "auc"] | None = None
    patience: int = 10
    seed: int = 0

    def __post_init__(self):
        if (
            self.trees < 1
            or not 1 <= self.depth <= MAX_DEPTH
            or self.min_leaf_weight <= 0
        ):
            raise ValueError(
                f"trees and the leaf weight must be positive, and depth from 1 to {MAX_DEPTH}: {self}"
            )
        if self.borders is not None and not 1 <= self.borders < N_QUANTILES:
            raise ValueError(f"borders must be from 1 to {N_QUANTILES - 1}: {self}")

    @property
    def schedule(self) -> tuple:
        """Grouping key for fits that can share Spark passes."""
        return self.overlap, self.bagged, self.stop_on, self.patience


@dataclass(frozen=True)
class NetSettings:
    """Hyperparameters for a ReLU network with dropout, trained with one full-batch Adam update per pass.

    The learning rate `step` is scaled by the number of mini-batches of size `batch` in a pass, up to a cap.
    """

    hidden: tuple[int, ...] = (64, 32)
    dropout: float = 0.2
    passes: int = 50
    step: float = 0.001
    batch: int = 32
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.passes, self.batch, *self.hidden, len(self.hidden)) < 1
            or not 0 <= self.dropout < 1
        ):
            raise ValueError(f"sizes must be at least 1, and dropout below 1: {self}")


class Fit(NamedTuple):
    """One model candidate, trained with `held_fold` held out from the cross-validation scheme at index `scheme`."""

    model: str
    candidate: int
    scheme: int
    held_fold: int
    settings: TreeSettings
