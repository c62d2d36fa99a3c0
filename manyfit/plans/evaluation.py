"""Evaluate the saved scores of the base models. Scores for training rows are held-out predictions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from manyfit.functions.scores import round_for_comparison
from manyfit.operators import metrics
from manyfit.operators.ensembles import SavedScores
from manyfit.operators.splits import with_ordered_folds
from manyfit.sources.datasets import TEST, TRAIN, in_split, training_labels

_DATASET_MODEL_KEYS = ["dataset", "model"]


def validation_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact validation ROC AUC per dataset and model."""
    return metrics.auc(
        SavedScores.read(spark, data_dir).graded(TRAIN), _DATASET_MODEL_KEYS
    )


def hard_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and balanced accuracy at a threshold of 0.5."""
    return metrics.hard_label_auc(
        SavedScores.read(spark, data_dir).graded(TRAIN), _DATASET_MODEL_KEYS
    )


def validation_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean validation log loss per dataset and model."""
    return metrics.log_loss(
        SavedScores.read(spark, data_dir).graded(TRAIN), _DATASET_MODEL_KEYS
    )


def macro_average_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's unweighted mean AUC across datasets and the dataset with its lowest AUC."""
    worst = F.min(
        F.when(
            F.col("auc").isNotNull(),
            F.struct(round_for_comparison(F.col("auc")), "dataset", "auc"),
        )
    )
    extra_aggs = (
        worst["dataset"].alias("worst_dataset"),
        worst["auc"].alias("worst_auc"),
    )
    return metrics.macro_average(
        validation_auc(spark, data_dir), ["model"], *extra_aggs
    )


def cross_validated_auc(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Compute each model's per-fold and mean AUC, using stratified folds assigned in file order."""
    saved_scores = SavedScores.read(spark, data_dir)
    folds = with_ordered_folds(
        training_labels(saved_scores.label_rows), {"fold": n_folds}
    )
    aucs = metrics.auc(
        saved_scores.usable(TRAIN).join(folds, ["dataset", "row_no"]),
        [*_DATASET_MODEL_KEYS, "fold"],
    )
    return aucs.select(
        *_DATASET_MODEL_KEYS,
        "fold",
        F.expr("n_positive + n_negative AS n_rows"),
        "auc",
        F.avg("auc").over(Window.partitionBy(*_DATASET_MODEL_KEYS)).alias("cv_auc"),
    )


def best_model_per_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's best model by validation AUC, its test AUC, and the best test AUC of any model."""
    aucs = metrics.auc(
        SavedScores.read(spark, data_dir).graded(TRAIN, TEST),
        [*_DATASET_MODEL_KEYS, "split"],
    )
    model_aucs = aucs.groupBy(*_DATASET_MODEL_KEYS).agg(
        F.max(F.when(in_split(TRAIN), F.col("auc"))).alias("validation_auc"),
        F.max(F.when(in_split(TEST), F.col("auc"))).alias("test_auc"),
    )
    sort_key = F.struct(
        -round_for_comparison(F.col("validation_auc")),
        "model",
        "validation_auc",
        "test_auc",
    )
    best_models = model_aucs.groupBy("dataset").agg(
        F.min(F.when(F.col("validation_auc").isNotNull(), sort_key)).alias("best"),
        F.max("test_auc").alias("best_test_auc"),
    )
    return best_models.filter("best IS NOT NULL").select(
        "dataset", "best.model", "best.validation_auc", "best.test_auc", "best_test_auc"
    )
