"""Binary classification metrics. Input rows need a `score` in [0, 1] and a `label` of 0 or 1."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manyfit.operators.ordering import (
    SLICE_COL,
    preceding_rows_window,
    with_range_slices,
)
from manyfit.operators.splits import class_counts

THRESHOLD = 0.5
MIN_PROBABILITY = 1e-15

RUN_SCHEMA = (
    "score double, n_positive long, n_negative long, lead double, tp long, tn long"
)


def auc(
    predictions: DataFrame, keys: Sequence[str], with_hard_auc: bool = False
) -> DataFrame:
    """Compute the exact ROC AUC, `n_positive` and `n_negative` per group. AUC is null if either class is absent.

    AUC is the fraction of positive-negative pairs that are concordant (`wins`), with ties counting as half. Pairs
    are never enumerated: tied scores are aggregated to counts, and merging runs of scores sums their concordant
    pairs plus each run's positives times the negatives below it. Runs are merged within slices of the score range
    and then across slices, so no task processes an entire group. `with_hard_auc` adds the hard-label AUC from
    the same pass.
    """
    score_counts = predictions.groupBy(*keys, "score").agg(*class_counts())
    runs = with_range_slices(score_counts, keys, ["score"]).selectExpr(
        "*",
        "double(n_positive) * n_negative / 2 AS wins",
        f"IF(score > {THRESHOLD}, n_positive, 0) AS tp",
        f"IF(score > {THRESHOLD}, 0, n_negative) AS tn",
    )
    totals = _auc_from_slices(runs, keys)
    return totals if with_hard_auc else totals.drop("hard_auc")


def compute_score_runs(scores: np.ndarray, labels: np.ndarray, is_whole: bool) -> dict:
    """Aggregate one task's scores for a group into `RUN_SCHEMA` columns.

    Returns one run per distinct score, or a single run if the task holds the entire group (`is_whole`).
    `lead` is a run's concordant pair count (ties count as half) minus half of its positive-negative pairs.
    """
    unique_scores, counts = np.unique(scores, return_counts=True)
    n_positive = np.diff(
        np.searchsorted(np.sort(scores[labels == 1]), unique_scores, "right"), prepend=0
    )
    n_negative = counts - n_positive
    above_threshold = unique_scores > THRESHOLD
    runs = {
        "n_positive": n_positive,
        "n_negative": n_negative,
        "tp": n_positive * above_threshold,
        "tn": n_negative * ~above_threshold,
    }
    if not is_whole:
        return runs | {"score": unique_scores, "lead": 0.0}
    excess_concordant = (
        n_positive @ (2 * n_negative.cumsum() - n_negative - n_negative.sum()) / 2
    )
    return {name: values.sum(keepdims=True) for name, values in runs.items()} | {
        "score": unique_scores[:1].copy(),
        "lead": excess_concordant,
    }


def auc_from_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the same result as `auc`, including `hard_auc`, from every task's `compute_score_runs` output."""
    sums = (
        F.sum(name).alias(name)
        for name in ("n_positive", "n_negative", "lead", "tp", "tn")
    )
    score_counts = with_range_slices(
        runs.groupBy(*keys, "score").agg(*sums), keys, ["score"]
    )
    return _auc_from_slices(
        score_counts.selectExpr(
            "*", "double(n_positive) * n_negative / 2 + lead AS wins"
        ),
        keys,
    )


def _auc_from_slices(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _merge_runs(
        _merge_runs(runs, [*keys, SLICE_COL], "score"), keys, SLICE_COL
    ).selectExpr(
        *keys,
        "n_positive",
        "n_negative",
        "try_divide(wins, double(n_positive) * n_negative) AS auc",
        "(try_divide(tp, n_positive) + try_divide(tn, n_negative)) / 2 AS hard_auc",
    )


def _merge_runs(runs: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    negatives_below = F.expr(
        f"sum(n_negative) {preceding_rows_window(keys, [order_by])}"
    )
    return (
        runs.withColumn("negatives_below", negatives_below)
        .groupBy(*keys)
        .agg(
            F.expr(
                "sum(wins + double(n_positive) * coalesce(negatives_below, 0)) AS wins"
            ),
            *(
                F.expr(f"sum({count_col}) AS {count_col}")
                for count_col in ("n_positive", "n_negative", "tp", "tn")
            ),
        )
    )


def approx_auc(
    predictions: DataFrame, keys: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Approximate AUC within an absolute `max_error`, using one mergeable quantile sketch per class instead of a sort.

    Each class is summarized by evenly spaced quantiles. The error bound is rank-based, so it holds even for tightly
    clustered scores: each class contributes a quarter of it from the spacing and a tenth from the sketch.
    """
    n_points = round(2 / max_error)
    percentiles_sql = f"array({', '.join(f'{(point + 0.5) / n_points}D' for point in range(n_points))})"
    accuracy = round(10 / max_error)
    quantiles = (
        F.expr(
            f"percentile_approx(IF(label = {y}, score, NULL), {percentiles_sql}, {accuracy})"
        )
        for y in (0, 1)
    )
    sketches = predictions.groupBy(*keys).agg(
        *class_counts(), F.array(*quantiles).alias("quantiles")
    )
    class_sizes = F.struct("n_positive", "n_negative").alias("sizes")
    class_quantiles = sketches.select(
        *keys, class_sizes, F.posexplode("quantiles").alias("label", "scores")
    )
    points = class_quantiles.select(
        *keys, "sizes", "label", F.explode("scores").alias("score")
    )
    return auc(points, [*keys, "sizes"]).select(*keys, "sizes.*", "auc")


def hard_label_auc(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts and `hard_auc` (balanced accuracy), predicting 1 above the threshold."""
    predicted = F.col("score") > THRESHOLD
    actual = F.col("label") == 1
    counts = predictions.groupBy(*keys).agg(
        F.count_if(predicted & actual).alias("tp"),
        F.count_if(predicted & ~actual).alias("fp"),
        F.count_if(~predicted & ~actual).alias("tn"),
        F.count_if(~predicted & actual).alias("fn"),
    )
    return counts.withColumn(
        "hard_auc", F.expr("(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2")
    )


def log_loss(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean `log_loss`. Tiny probabilities are clipped to keep it finite and counted in `n_clipped`."""
    true_class_prob = F.expr("IF(label = 1, score, 1 - score)")
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.count_if(true_class_prob < MIN_PROBABILITY).alias("n_clipped"),
        F.avg(-F.log(F.greatest(true_class_prob, F.lit(MIN_PROBABILITY)))).alias(
            "log_loss"
        ),
    )


def macro_average(
    aucs: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the unweighted `mean_auc` over the `n_datasets` rows with a non-null `auc`."""
    return aucs.groupBy(*keys).agg(
        F.count("auc").alias("n_datasets"), F.avg("auc").alias("mean_auc"), *extra_aggs
    )
