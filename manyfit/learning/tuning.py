"""Cross-validated hyperparameter search and final refits for multiple models across all problems at once."""

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from manyfit.functions.arrays import collect_sorted, map_literal, struct_array_literal
from manyfit.learning.boosting import Ensembles, grow, compute_fold_aucs, score_trees
from manyfit.learning.models import FULL_BUDGET, Budget, Folds, ModelSpec
from manyfit.learning.network import fit_network, score_network
from manyfit.learning.problems import (
    Examples,
    FittedPreparation,
    HandledPreparation,
    assign_roles,
    labelled_rows,
)
from manyfit.learning.settings import NO_FOLD, Fit, NetSettings, TreeSettings
from manyfit.learning.shards import PROBLEM, Shards, problem_id
from manyfit.operators.partitioning import build_lookup_table
from manyfit.sources.datasets import Datasets
from manyfit.storage import materialize

_CANDIDATE = [*PROBLEM, "model", "candidate"]


def fold_schemes(specs: Sequence[ModelSpec]) -> list[Folds]:
    return list(dict.fromkeys(spec.folds for spec in specs if spec.folds))


@dataclass(frozen=True)
class Study:
    """Tunes and fits models on prepared examples. Each stage is computed lazily and cached.

    The examples' `folds` must match `fold_schemes(specs)`. Each candidate is fitted on the full training set in the
    same passes as its cross-validation folds, so the best one needs no extra passes. Set `refits=False` to run only the
    search. If `chosen` is given (`dataset`, `model`, `candidate`), only those candidates are fitted, without a search.
    """

    examples: Examples
    specs: Sequence[ModelSpec]
    budget: Budget = FULL_BUDGET
    refits: bool = True
    chosen: DataFrame | None = None

    @classmethod
    def prepare(
        cls,
        datasets: Datasets,
        preparation: FittedPreparation | HandledPreparation,
        specs: Sequence[ModelSpec],
        seed: int,
        budget: Budget = FULL_BUDGET,
        holdout: bool = False,
        refits: bool = True,
    ) -> "Study":
        """Create a study of the trainable datasets, optionally reserving a stratified holdout set."""
        roles = assign_roles(
            labelled_rows(datasets),
            seed,
            fold_schemes(specs),
            "stratified" if holdout else None,
        )
        return cls(preparation.examples(datasets, roles), specs, budget, refits)

    @cached_property
    def shards(self) -> Shards:
        # One pass for a network, or for four trees of a forest, costs about as much as one boosting pass.
        fit_costs = (
            max(fit.settings.trees // 4, 1) if fit.settings.bagged else 1
            for fit in self._fits
        )
        return Shards.deal(self.examples.rows, sum(fit_costs) + len(self._networks))

    @property
    def problems(self) -> DataFrame:
        return self.shards.problems.select(*PROBLEM)

    @cached_property
    def candidates(self) -> DataFrame:
        """Evaluated candidates with `params` and fold scores. `is_best` flags the highest mean (first on ties)."""
        # Sum in fold order so that identical candidates get exactly the same mean.
        cv_scores = (
            compute_fold_aucs(
                self.shards, self._trees.filter(f"held_fold != {NO_FOLD}")
            )
            .groupBy(*_CANDIDATE)
            .agg(collect_sorted("held_fold", "auc", "hard_auc").alias("folds"))
            .selectExpr(
                *_CANDIDATE,
                "folds.auc AS fold_aucs",
                "aggregate(folds, 0D, (total, fold) -> total + fold.auc) / size(folds) AS mean_auc",
                "aggregate(folds, 0D, (total, fold) -> total + fold.hard_auc) / size(folds) AS hard_auc",
            )
        )
        metadata = self._descriptions()[F.concat_ws("/", "model", "candidate")]
        cv_results = cv_scores.withColumn("about", metadata).select(
            *cv_scores.columns, "about.*"
        )
        metric = F.expr("IF(scoring = 'hard_auc', hard_auc, mean_auc)")
        rank_window = Window.partitionBy(*PROBLEM, "model").orderBy(
            metric.desc(), "candidate"
        )
        return materialize(
            cv_results.withColumn("is_best", F.row_number().over(rank_window) == 1)
        )

    @cached_property
    def winners(self) -> DataFrame:
        return self.candidates.filter("is_best").drop("is_best")

    @cached_property
    def final_trees(self) -> DataFrame:
        """The trees of each problem's final models, fitted on the full training set."""
        trees = self._trees.filter(f"held_fold = {NO_FOLD}")
        if self.chosen is not None or not fold_schemes(self.specs):
            return trees
        rejected_candidates = self.candidates.filter("NOT is_best").select(
            problem_id(), "model", "candidate"
        )
        return trees.join(rejected_candidates, rejected_candidates.columns, "left_anti")

    @property
    def curves(self) -> DataFrame:
        """Learning curves of early-stopping fits: `fit_loss`, `holdout_loss` and the running `best_tree` per `tree`."""
        curves = [
            ensembles.curves
            for ensembles in self._trained[0]
            if ensembles.curves is not None
        ]
        return reduce(DataFrame.unionByName, curves).join(
            self.shards.problems.select("problem", *PROBLEM), "problem"
        )

    def scores(self, in_sample: bool = False) -> DataFrame:
        """Return the final models' `score` for holdout and test rows, or for all rows if `in_sample` is set."""
        score_dfs = [
            score_network(
                self.shards, self._encodings, weights, spec.base, in_sample
            ).withColumn("model", F.lit(spec.name))
            for spec, weights in zip(self._networks, self._trained[1])
        ]
        if self._fits:
            score_dfs.append(
                score_trees(
                    self.shards, self.final_trees, "all" if in_sample else "unseen"
                )
            )
        return reduce(DataFrame.unionByName, score_dfs)

    @cached_property
    def _fits(self) -> list[Fit]:
        scheme_indices = {folds: i for i, folds in enumerate(fold_schemes(self.specs))}

        def get_validation_folds(spec: ModelSpec) -> list[int]:
            return [NO_FOLD] * self.refits + [
                *range(spec.folds.count if spec.folds and self.chosen is None else 0)
            ]

        return [
            Fit(
                spec.name,
                candidate_id,
                scheme_indices.get(spec.folds, 0),
                fold,
                spec.settings(params, self.budget),
            )
            for spec in self.specs
            if isinstance(spec.base, TreeSettings)
            for candidate_id, params in spec.tried(self.budget).items()
            for fold in get_validation_folds(spec)
        ]

    @property
    def _networks(self) -> list[ModelSpec]:
        return [spec for spec in self.specs if isinstance(spec.base, NetSettings)]

    @cached_property
    def _encodings(self) -> DataFrame | None:
        encodings = self.examples.encodings
        return (
            None
            if encodings is None
            else build_lookup_table(
                encodings.select(problem_id(), "input_no", "encoding")
            )
        )

    @cached_property
    def _trained(self) -> tuple[list[Ensembles], list[DataFrame]]:
        """The trained trees of each schedule and weights of each network. Training jobs are submitted concurrently."""
        shards = self.shards
        encodings = self._encodings
        schedules = {}
        for fit in self._fits:
            schedules.setdefault(fit.settings.schedule, []).append(fit)
        network_settings = [spec.settings({}, self.budget) for spec in self._networks]
        with ThreadPoolExecutor() as pool:
            tree_jobs = [
                pool.submit(grow, shards, encodings, fits, self._wanted(fits))
                for fits in schedules.values()
            ]
            network_jobs = [
                pool.submit(fit_network, shards, encodings, settings)
                for settings in network_settings
            ]
        return [future.result() for future in tree_jobs], [
            future.result() for future in network_jobs
        ]

    @property
    def _trees(self) -> DataFrame:
        """The trees of all schedules. Fit ids start at 0 in each schedule and are renumbered to avoid collisions."""
        results = self._trained[0]
        dfs = (
            result.trees.withColumn("fit", F.col("fit") * len(results) + i)
            for i, result in enumerate(results)
        )
        return reduce(DataFrame.unionByName, dfs)

    def _wanted(self, fits: Sequence[Fit]) -> DataFrame:
        rows = [
            {"fit": fit_id, "model": fit.model, "candidate": fit.candidate}
            for fit_id, fit in enumerate(fits)
        ]
        fits_df = self.shards.problems.select(
            "*",
            F.inline(
                struct_array_literal(rows, "fit int, model string, candidate int")
            ),
        )
        if self.chosen is not None:
            fits_df = fits_df.join(
                self.chosen, ["dataset", "model", "candidate"], "left_semi"
            )
        return fits_df.select("problem", "fit")

    def _descriptions(self) -> Column:
        descriptions = {
            f"{spec.name}/{candidate_id}": {
                "params": json.dumps(params),
                "unapplied": spec.unapplied(params, self.budget),
                "scoring": spec.scoring,
            }
            for spec in self.specs
            for candidate_id, params in spec.tried(self.budget).items()
        }
        return map_literal(
            descriptions,
            "struct<params string, unapplied array<string>, scoring string>",
        )
