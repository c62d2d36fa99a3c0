"""Model specifications, their hyperparameter searches, and the compute budget for a run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Literal, NamedTuple

from manyfit.learning.network import MAX_STEP
from manyfit.learning.search_spaces import (
    GRID_FOLDS,
    Params,
    grid_candidates,
    random_candidates,
)
from manyfit.learning.settings import MAX_DEPTH, NetSettings, TreeSettings
from manyfit.operators.ensembles import (
    DEPTHWISE,
    FOREST,
    LEAFWISE,
    NET,
    STACK,
    SYMMETRIC,
)

# Maps each search hyperparameter to its `TreeSettings` field.
PARAM_TO_SETTING = {
    "n_estimators": "trees",
    "iterations": "trees",
    "max_depth": "depth",
    "depth": "depth",
    "num_leaves": "leaves",
    "learning_rate": "rate",
    "subsample": "row_share",
    "colsample_bytree": "column_share",
    "gamma": "split_penalty",
    "min_child_weight": "min_leaf_weight",
    "reg_alpha": "l1",
    "lambda_l1": "l1",
    "reg_lambda": "l2",
    "lambda_l2": "l2",
    "l2_leaf_reg": "l2",
    "bagging_temperature": "bagging_temperature",
    "random_strength": "split_noise",
    "border_count": "borders",
}


@dataclass(frozen=True)
class Budget:
    """Optional limits on training cost, each of which is reported. Rows, features and categories are never limited.

    `candidates`, `trees` and network `passes` are upper limits per dataset. `overlap` grows boosted trees
    concurrently, as described in `TreeSettings`. `stretch` raises the learning rate to compensate for a capped
    tree count, which matters when predictions are thresholded into hard labels.
    """

    candidates: int | None = None
    trees: int | None = None
    passes: int | None = None
    overlap: bool = False
    stretch: bool = False

    def __post_init__(self):
        if any(
            limit is not None and limit < 1
            for limit in (self.candidates, self.trees, self.passes)
        ):
            raise ValueError(f"limits must be at least 1: {self}")


FULL_BUDGET = Budget()


class Folds(NamedTuple):
    """A stratified cross-validation scheme."""

    count: int
    shuffled: bool = True


class Adjustment(NamedTuple):
    """A setting that a run did not apply as requested."""

    model: str
    setting: str
    requested: str
    used: str


@dataclass(frozen=True)
class ModelSpec:
    """Specification of a named model that is trained separately for each problem.

    If `folds` is set, the `candidates` of a tree model are cross-validated and the best by `scoring` is selected.
    """

    name: str
    base: TreeSettings | NetSettings
    candidates: Sequence[Params] = field(default=({},), repr=False)
    folds: Folds | None = None
    scoring: Literal["mean_auc", "hard_auc"] = "mean_auc"
    is_grid: bool = False

    def __post_init__(self):
        if len(self.candidates) > 1 and not self.folds:
            raise ValueError(f"{self.name} needs folds to choose among its candidates")
        if self.folds and isinstance(self.base, NetSettings):
            raise ValueError(
                f"{self.name} is a network, and only trees can be searched"
            )

    def tried(self, budget: Budget) -> Mapping[int, Params]:
        """Return the candidates within budget by index: the first random samples, or evenly spaced grid points."""
        count = len(self.candidates)
        indices = range(min(count, budget.candidates or count))
        if self.is_grid:
            indices = [
                position * (count - 1) // max(len(indices) - 1, 1)
                for position in indices
            ]
        return {index: self.candidates[index] for index in indices}

    def settings(self, params: Params, budget: Budget) -> TreeSettings | NetSettings:
        requested = replace(
            self.base,
            **{PARAM_TO_SETTING[name]: value for name, value in params.items()},
        )
        if isinstance(requested, NetSettings):
            return replace(
                requested,
                passes=min(requested.passes, budget.passes or requested.passes),
            )
        n_trees = min(requested.trees, budget.trees or requested.trees)
        learning_rate = requested.rate
        if requested.bagged:
            learning_rate = 1 / n_trees
        elif budget.stretch and n_trees < requested.trees:
            learning_rate = 1 - (1 - learning_rate) ** (requested.trees / n_trees)
        return replace(
            requested,
            trees=n_trees,
            rate=learning_rate,
            overlap=requested.overlap or bool(budget.overlap),
        )

    def unapplied(self, params: Params, budget: Budget) -> list[str]:
        """Return the sorted names of the hyperparameters that the budget overrides."""
        effective = self.settings(params, budget)
        return sorted(
            name
            for name, value in params.items()
            if getattr(effective, PARAM_TO_SETTING[name]) != value
        )

    def adjustments(self, budget: Budget) -> list[Adjustment]:
        candidates = self.tried(budget).values()
        base = self.base
        changes = []
        if len(candidates) < len(self.candidates):
            changes.append(("candidates", len(self.candidates), len(candidates)))
        if isinstance(base, NetSettings):
            changes.append(("batch", base.batch, "all rows, with one update per pass"))
            changes.append(
                (
                    "step",
                    base.step,
                    f"that times the number of batches in a pass, up to {MAX_STEP}",
                )
            )
            if budget.passes and budget.passes < base.passes:
                changes.append(("passes", base.passes, budget.passes))
        else:
            max_trees = max(
                self.settings(params, FULL_BUDGET).trees for params in candidates
            )
            if budget.trees and budget.trees < max_trees:
                changes.append(
                    ("trees", f"up to {max_trees}", f"at most {budget.trees}")
                )
                if budget.stretch and not base.bagged:
                    changes.append(
                        ("rate", "as drawn", "raised to make up for the missing trees")
                    )
            if budget.overlap and not (base.overlap or base.bagged):
                changes.append(
                    (
                        "overlap",
                        "one tree after another",
                        "each tree starts one level after the last",
                    )
                )
            if base.leaves:
                changes.append(
                    ("growth", "best leaf first", "level by level, best gains first")
                )
            if self.name == SYMMETRIC:
                changes.append(
                    ("growth", "one split for a whole level", "a split for each node")
                )
        return [Adjustment(self.name, *map(str, change)) for change in changes]


def depthwise_search(
    seed: int, space: str = "c", folds: Folds = Folds(3), **settings
) -> ModelSpec:
    """Build a random search over depth-limited boosted trees that split each node independently."""
    return ModelSpec(
        DEPTHWISE,
        TreeSettings(seed=seed, **settings),
        random_candidates(space, seed),
        folds,
    )


def symmetric_search(
    seed: int, space: str = "d", folds: Folds = Folds(3), **settings
) -> ModelSpec:
    """Build a random search over symmetric boosting settings: strong L2, weighted bagging and split noise."""
    return ModelSpec(
        SYMMETRIC,
        TreeSettings(seed=seed, **settings),
        random_candidates(space, seed),
        folds,
    )


def leafwise_search(seed: int) -> ModelSpec:
    """Build a grid search over leaf-limited boosted trees, scored by hard-label AUC."""
    # This minimum leaf weight corresponds to about 20 rows.
    base = TreeSettings(leaves=31, depth=MAX_DEPTH, min_leaf_weight=4.0, seed=seed)
    return ModelSpec(
        LEAFWISE,
        base,
        grid_candidates(),
        Folds(GRID_FOLDS, shuffled=False),
        "hard_auc",
        is_grid=True,
    )


def network_spec(seed: int, **settings) -> ModelSpec:
    return ModelSpec(NET, NetSettings(seed=seed, **settings))


def stacker_spec(seed: int) -> ModelSpec:
    return ModelSpec(STACK, NetSettings(hidden=(64,), dropout=0.0, seed=seed))


def forest(seed: int, trees: int = 60, depth: int = 8) -> ModelSpec:
    base = TreeSettings(
        trees,
        depth,
        bagged=True,
        column_share=0.5,
        l2=0.0,
        min_leaf_weight=3.0,
        seed=seed,
    )
    return ModelSpec(FOREST, base)


def boosted_trees_spec(seed: int, name: str = DEPTHWISE, **settings) -> ModelSpec:
    """Build a boosted tree spec with fixed hyperparameters that suit most datasets."""
    defaults = {"trees": 20, "depth": 4, "rate": 0.2, "l2": 3.0, "overlap": True}
    return ModelSpec(name, TreeSettings(seed=seed, **(defaults | settings)))


def tuned_base_models(seed: int) -> list[ModelSpec]:
    return [
        network_spec(seed),
        depthwise_search(seed),
        leafwise_search(seed),
        symmetric_search(seed),
    ]


def fixed_base_models(seed: int) -> list[ModelSpec]:
    """Return the four base models with fixed hyperparameters, for stacked ensembles that refit them per fold."""
    return [
        network_spec(seed, passes=20, step=0.002),
        boosted_trees_spec(seed, DEPTHWISE, row_share=0.8, column_share=0.8),
        boosted_trees_spec(seed, LEAFWISE, leaves=7, min_leaf_weight=2.0),
        boosted_trees_spec(seed, SYMMETRIC, bagging_temperature=0.5, split_noise=0.5),
    ]
