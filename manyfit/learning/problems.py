"""Build training examples from raw datasets: select rows, assign holdouts and folds, and preprocess features."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manyfit.functions.arrays import struct_array_literal
from manyfit.learning.models import Folds
from manyfit.learning.settings import NO_FOLD
from manyfit.learning.shards import AS_CATEGORY, AS_ONEHOT, PROBLEM
from manyfit.operators.handlers import NATIVE, ONEHOT, Handlers, SplitPreparation
from manyfit.operators.kinds import (
    CATEGORICAL,
    declared_kinds,
    has_kind,
    inferred_kinds,
)
from manyfit.operators.partitioning import build_lookup_table, spread
from manyfit.operators.preprocessor import Preprocessor
from manyfit.operators.splits import (
    class_counts,
    in_holdout,
    is_trainable,
    line_up,
    holdout_size,
    with_ordered_folds,
)
from manyfit.sources.datasets import (
    TEST,
    TRAIN,
    Datasets,
    with_parsed_cells,
    with_training_labels,
)
from manyfit.storage import materialize

# View name for a dataset with a single preprocessing variant.
MAIN_VIEW = "main"

_HANDLER_TO_ENCODING = {ONEHOT: AS_ONEHOT, NATIVE: AS_CATEGORY}


@dataclass(frozen=True)
class Examples:
    """Example `rows` in the schema expected by `Shards.deal`, with the `encodings` of any categorical inputs."""

    rows: DataFrame
    encodings: DataFrame | None = None


def labelled_rows(datasets: Datasets) -> DataFrame:
    return with_training_labels(datasets.rows, datasets.label_rows).withColumn(
        "view", F.lit(MAIN_VIEW)
    )


def assign_roles(
    rows: DataFrame,
    seed: int,
    schemes: Sequence[Folds] = (),
    holdout: Literal["stratified", "plain"] | None = None,
) -> DataFrame:
    """Filter to the labelled training rows and all test rows of trainable problems, and assign holdouts and folds.

    Adds `holdout`, `folds` (one entry per scheme) and `split_size`. Folds cover the training rows outside the
    holdout. All assignments derive from a single seeded row ordering, except unshuffled folds, which use file order.
    If no random assignment is needed, the ordering is skipped and rows are only counted.
    """
    usable = rows.filter(f"split = '{TEST}' OR label IS NOT NULL")
    if holdout or any(scheme.shuffled for scheme in schemes):
        assigned = line_up(usable, seed, holdout != "plain", PROBLEM).withColumns(
            {
                "holdout": (
                    F.coalesce(in_holdout(), F.lit(False)) if holdout else F.lit(False)
                ),
                "position": F.col("position")
                - (holdout_size("position") if holdout else 0),
            }
        )
    else:
        counts = usable.groupBy(*PROBLEM).agg(
            *class_counts(), F.expr("count_if(label IS NULL) AS n_unlabelled")
        )
        assigned = usable.join(build_lookup_table(counts), PROBLEM).withColumn(
            "holdout", F.lit(False)
        )
    split_size = F.expr("IF(label IS NULL, n_unlabelled, n_positive + n_negative)")
    assigned = assigned.filter(is_trainable()).withColumn("split_size", split_size)
    ordered_fold_counts = {
        f"ordered_{scheme.count}": scheme.count
        for scheme in schemes
        if not scheme.shuffled
    }
    if ordered_fold_counts:
        assigned = with_ordered_folds(
            materialize(assigned), ordered_fold_counts, label="IF(holdout, NULL, label)"
        )
    folds = (
        f"position % {count}" if shuffled else f"ordered_{count}"
        for count, shuffled in schemes
    )
    folds = ", ".join(
        f"IF(holdout OR label IS NULL, {NO_FOLD}, {fold})" for fold in folds
    )
    return assigned.selectExpr(
        *rows.columns,
        "holdout",
        "split_size",
        f"CAST(array({folds}) AS array<int>) AS folds",
    )


@dataclass(frozen=True)
class FittedPreparation:
    """Builds model inputs with a `Preprocessor` fitted on each problem's training rows, excluding the holdout.

    If `declared` is set, the dataset's declared categorical features override the inferred kinds. `to_views` expands
    rows into several views, each with its own holdout and preprocessing; the rows are still materialized only once.
    """

    fill: Literal["median", "mean"] = "median"
    standardize: bool = True
    categories: Literal["onehot", "native"] = ONEHOT
    declared: bool = False
    to_views: Callable[[DataFrame], DataFrame] | None = None

    def fit(self, datasets: Datasets, rows: DataFrame) -> tuple[Preprocessor, Examples]:
        rows = spread(materialize(with_parsed_cells(rows)), "row_no")
        if self.to_views:
            rows = self.to_views(rows)
        feature_kinds = (
            declared_kinds(datasets) if self.declared else inferred_kinds(datasets)
        )
        train_rows = rows.filter(f"split = '{TRAIN}' AND NOT holdout")
        preprocessor = Preprocessor.fit(
            train_rows, feature_kinds, PROBLEM, self.fill, self.standardize
        )
        encodings = preprocessor.features.filter(has_kind(CATEGORICAL))
        encodings = encodings.selectExpr(
            *PROBLEM, "input_no", f"{_HANDLER_TO_ENCODING[self.categories]} AS encoding"
        )
        return preprocessor, Examples(preprocessor.model_inputs(rows), encodings)

    def examples(self, datasets: Datasets, rows: DataFrame) -> Examples:
        return self.fit(datasets, rows)[1]


@dataclass(frozen=True)
class HandledPreparation:
    """Builds model inputs for each pair of feature handlers, using the pair's name as the `view`."""

    pairs: Sequence[Handlers]

    def examples(self, datasets: Datasets, rows: DataFrame) -> Examples:
        preparation = SplitPreparation(datasets)
        prepared = preparation.model_inputs(rows.drop("view"), self.pairs)
        views = [
            {"view": pair.name, "encoding": _HANDLER_TO_ENCODING[pair.categorical]}
            for pair in self.pairs
            if pair.categorical in _HANDLER_TO_ENCODING
        ]
        if not views:
            return Examples(prepared)
        categoricals = preparation.kinds.filter(has_kind(CATEGORICAL)).selectExpr(
            "dataset", "col_no AS input_no"
        )
        return Examples(
            prepared,
            categoricals.select(
                "*", F.inline(struct_array_literal(views, "view string, encoding int"))
            ),
        )
