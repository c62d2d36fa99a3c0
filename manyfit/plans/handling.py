"""Handler-based preprocessing: infer feature kinds from the first training row and fit each split independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.functions.cells import is_integer, number
from manyfit.operators.handlers import (
    MINMAX,
    NONE,
    STANDARDIZE,
    STANDARDIZED_ONEHOT,
    Handlers,
    SplitPreparation,
    handled,
    scalable,
)
from manyfit.operators.kinds import NUMERIC, has_kind
from manyfit.sources.datasets import FEATURE_KEYS, ROW_KEYS, Datasets


def numeric_handlers_per_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled, standardized and min-max scaled value of each numeric cell."""
    cells = SplitPreparation(Datasets.read(spark, data_dir)).cells
    return cells.filter(has_kind(NUMERIC)).select(
        *ROW_KEYS,
        "col_no",
        handled(NONE).alias("unscaled"),
        handled(STANDARDIZE).alias("standardized"),
        handled(MINMAX).alias("minmax"),
    )


def scale_coded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast integer-encoded categories to single-precision floats and scale them like numeric features."""
    preparation = SplitPreparation(Datasets.read(spark, data_dir))
    coded_features = preparation.kinds.filter(is_integer(number(F.col("first_cell"))))
    return preparation.cells.join(coded_features, FEATURE_KEYS, "left_semi").select(
        *ROW_KEYS,
        "col_no",
        scalable().cast("float").alias("code"),
        handled(MINMAX).alias("minmax"),
        handled(STANDARDIZE).alias("standardized"),
    )


def align_onehot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted column layout per dataset that includes the one-hot columns of both splits."""
    return SplitPreparation(Datasets.read(spark, data_dir)).columns.drop("width")


def preprocess_all_datasets(
    spark: SparkSession, data_dir: str, handlers: Handlers = STANDARDIZED_ONEHOT
) -> DataFrame:
    """Encode each row as a sparse vector using `handlers`, with the same columns for training and test rows."""
    return SplitPreparation(Datasets.read(spark, data_dir)).sparse_rows(handlers)
