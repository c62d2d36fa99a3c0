"""Approximate statistics from mergeable sketches, for when an exact result does not justify a sort."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.functions.cells import MISSING_CATEGORY
from manyfit.operators.ensembles import SavedScores
from manyfit.operators.kinds import (
    CATEGORICAL,
    NUMERIC,
    infer_kinds_from_first_row,
    has_kind,
    inferred_kinds,
)
from manyfit.operators.metrics import approx_auc
from manyfit.operators.partitioning import build_lookup_table
from manyfit.sources.datasets import FEATURE_KEYS, TRAIN, Datasets

# Quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Distinct counts are exact up to 2 ** SKETCH_BITS values and have a standard error of 0.8% above that.
SKETCH_BITS = 14


def approx_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each numeric feature in the same pass that infers the feature kinds."""
    median = F.percentile_approx("number", 0.5, QUANTILE_ACCURACY).alias("fill_number")
    numeric_features = inferred_kinds(Datasets.read(spark, data_dir), median).filter(
        has_kind(NUMERIC)
    )
    return numeric_features.selectExpr(
        *FEATURE_KEYS, "n_numbers AS n_values", "n_missing", "fill_number"
    )


def approx_bin_borders(
    spark: SparkSession, data_dir: str, n_borders: int = 32
) -> DataFrame:
    """Estimate equal-frequency bin borders from each numeric feature's training values."""
    quantile_levels = [
        border_no / (n_borders + 1) for border_no in range(1, n_borders + 1)
    ]
    borders = F.percentile_approx("number", quantile_levels, QUANTILE_ACCURACY).alias(
        "borders"
    )
    numeric_features = inferred_kinds(Datasets.read(spark, data_dir), borders).filter(
        has_kind(NUMERIC)
    )
    return numeric_features.select(
        "*", F.posexplode("borders").alias("position", "border")
    ).selectExpr(
        *FEATURE_KEYS, "position + 1 AS border_no", "n_numbers AS n_values", "border"
    )


def approx_onehot_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of one-hot columns for each feature inferred as categorical from the first row."""
    datasets = Datasets.read(spark, data_dir)
    categorical_features = build_lookup_table(
        infer_kinds_from_first_row(datasets)
        .filter(has_kind(CATEGORICAL))
        .select(*FEATURE_KEYS, "feature")
    )
    # A theta sketch depends only on the set of distinct values, so row order and duplicates do not affect it.
    sketch = F.theta_sketch_agg(
        F.coalesce("text", F.lit(MISSING_CATEGORY)), SKETCH_BITS
    )
    return (
        datasets.cells.join(categorical_features, FEATURE_KEYS)
        .groupBy(*FEATURE_KEYS, "feature")
        .agg(
            F.count("*").alias("n_cells"),
            F.theta_sketch_estimate(sketch).alias("n_columns"),
        )
    )


def approx_validation_auc(
    spark: SparkSession, data_dir: str, error: float = 0.005
) -> DataFrame:
    """Estimate the validation AUC per dataset and model, with an absolute error of at most `error`."""
    return approx_auc(
        SavedScores.read(spark, data_dir).graded(TRAIN), ["dataset", "model"], error
    )
