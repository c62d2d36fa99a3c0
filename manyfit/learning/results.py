"""Outputs shared by all training jobs: test row probabilities, prediction files and reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.functions.arrays import struct_array_literal
from manyfit.learning.models import Adjustment, Budget, ModelSpec
from manyfit.learning.tuning import Study
from manyfit.operators.metrics import auc, macro_average
from manyfit.operators.partitioning import build_lookup_table
from manyfit.sources.datasets import TEST, TRAIN, Datasets, in_split
from manyfit.sources.outputs import Output
from manyfit.sources.prediction_files import PROBABILITY_COL

log = logging.getLogger(__name__)


def select_test_scores(scores: DataFrame) -> DataFrame:
    """Select `dataset`, `row_no` and the probability from one model's test scores."""
    return scores.filter(in_split(TEST)).select(
        "dataset", "row_no", F.col("score").alias(PROBABILITY_COL)
    )


def join_to_test_rows(datasets: Datasets, *results: DataFrame) -> DataFrame:
    """Left-join per-row or per-dataset results onto all test rows. Rows of untrainable datasets get nulls."""
    rows = datasets.rows.filter(in_split(TEST)).select("dataset", "row_no")
    for result in results:
        rows = rows.join(
            result,
            [key for key in ("dataset", "row_no") if key in result.columns],
            "left",
        )
    return rows


def holdout_aucs(scores: DataFrame) -> DataFrame:
    """Compute the holdout `auc` per dataset from one model's scores."""
    return build_lookup_table(
        auc(scores.filter(in_split(TRAIN)), ["dataset"]).select("dataset", "auc")
    )


def report_aucs(
    output: Output, name: str, aucs: DataFrame, group_keys: Sequence[str] = ()
) -> None:
    """Report the `auc` of each dataset and the macro average grouped by `group_keys`."""
    output.report(name, aucs)
    output.report(f"mean_{name}", macro_average(aucs, group_keys))


def report_study(output: Output, study: Study, *extra_specs: ModelSpec) -> None:
    """Report the study's best candidates, and the adjusted settings of its models and any `extra_specs`."""
    if any(spec.folds for spec in study.specs):
        output.report("search_winners", study.winners)
    report_adjustments(
        study.examples.rows.sparkSession,
        output,
        [*study.specs, *extra_specs],
        study.budget,
    )


def report_adjustments(
    spark: SparkSession, output: Output, specs: Sequence[ModelSpec], budget: Budget
) -> None:
    """Log and report every setting that was capped or overridden."""
    adjustments = [
        adjustment for spec in specs for adjustment in spec.adjustments(budget)
    ]
    for adjustment in adjustments:
        log.warning("%s %s: requested %s, used %s", *adjustment)
    schema = ", ".join(f"{name} string" for name in Adjustment._fields)
    rows = struct_array_literal(
        [adjustment._asdict() for adjustment in adjustments], schema
    )
    output.report(
        "adjusted_settings", spark.range(1, numPartitions=1).select(F.inline(rows))
    )
