"""Holdouts and cross-validation folds over the labelled training rows."""

from pyspark.sql import DataFrame, SparkSession

from manyfit.operators.splits import (
    SEED,
    STACKING_SEED,
    with_holdout,
    with_ordered_folds,
    with_shuffled_folds,
)
from manyfit.sources.datasets import training_labels
from manyfit.sources.tables import read_table

FOLDS = {"fold_of_3": 3, "fold_of_5": 5}


def stratified_holdout(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Hold out a random 20% of each dataset for validation, stratified by label."""
    return with_holdout(_read_training_labels(spark, data_dir), seed)


def plain_holdout(
    spark: SparkSession, data_dir: str, seed: int = STACKING_SEED
) -> DataFrame:
    """Hold out a random 20% of each dataset without stratification."""
    return with_holdout(_read_training_labels(spark, data_dir), seed, stratified=False)


def shuffled_stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Assign shuffled stratified folds for 3-fold and 5-fold cross-validation."""
    return with_shuffled_folds(_read_training_labels(spark, data_dir), seed, FOLDS)


def ordered_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stratified folds in file order for 3-fold and 5-fold cross-validation."""
    return with_ordered_folds(_read_training_labels(spark, data_dir), FOLDS)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_labels(read_table(spark, data_dir, "label_rows"))
