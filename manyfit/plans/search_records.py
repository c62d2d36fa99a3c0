"""Hyperparameter search planning and log analysis. These plans do not train models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.functions.arrays import struct_array_literal
from manyfit.learning.search_spaces import (
    GRID_FOLDS,
    GRID_SCHEMA,
    PARAM_RANGES,
    grid_candidates,
    random_candidates,
)
from manyfit.operators import search_logs
from manyfit.operators.splits import SEED
from manyfit.sources.datasets import training_labels
from manyfit.sources.tables import read_table


def sample_search_candidates(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Sample the same random candidates as the training jobs, for every dataset and all five search spaces."""
    sampled_params = [
        {
            "search_space": space,
            "candidate": candidate,
            "param": param,
            "param_value": value,
        }
        for space in PARAM_RANGES
        for candidate, params in enumerate(random_candidates(space, seed))
        for param, value in params.items()
    ]
    param_structs = struct_array_literal(
        sampled_params,
        "search_space string, candidate int, param string, param_value double",
    )
    return read_table(spark, data_dir, "dataset_headers").select(
        "dataset", F.inline(param_structs)
    )


def expand_search_grid(
    spark: SparkSession, data_dir: str, n_folds: int = GRID_FOLDS
) -> DataFrame:
    """Expand the grid to one row per dataset, candidate and fold, with training and validation row counts."""
    row_counts = (
        training_labels(read_table(spark, data_dir, "label_rows"))
        .groupBy("dataset")
        .agg(F.count("*").alias("n"))
    )
    return (
        row_counts.select(
            "*",
            F.posexplode(struct_array_literal(grid_candidates(), GRID_SCHEMA)).alias(
                "candidate", "params"
            ),
        )
        .withColumn("fold", F.explode(F.lit(list(range(n_folds)))))
        .withColumn("n_held", F.expr(f"n DIV {n_folds} + int(fold < n % {n_folds})"))
        .selectExpr(
            "dataset", "candidate", "fold", "params.*", "n - n_held AS n_fit", "n_held"
        )
    )


def rank_search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged candidate's mean fold score, standard deviation and rank within its search."""
    return search_logs.rank_candidates(*_read_search_logs(spark, data_dir))


def best_search_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best parameters of each logged search and their cross-validation score."""
    return search_logs.best_candidates(*_read_search_logs(spark, data_dir))


def resume_stopped_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fits that failed or never ran, so that a restarted search can skip completed work."""
    return search_logs.pending_fits(*_read_search_logs(spark, data_dir))


def early_stopping_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the early stopping round and best round of each logged boosting fit."""
    return search_logs.stopping_points(read_table(spark, data_dir, "boost_rounds"))


def _read_search_logs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "search_runs"), read_table(
        spark, data_dir, "search_trials"
    )
