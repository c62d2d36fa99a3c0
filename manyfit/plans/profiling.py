"""Plans that profile the datasets before any model is fitted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.functions.cells import is_integer
from manyfit.operators.kinds import (
    CATEGORICAL,
    NUMERIC,
    category_text,
    declared_kinds,
    infer_kinds_from_first_row,
    has_kind,
    inferred_kinds,
    split_blocks,
)
from manyfit.operators.partitioning import build_lookup_table
from manyfit.operators.splits import is_trainable
from manyfit.sources.datasets import (
    FEATURE_KEYS,
    ROW_KEYS,
    TEST,
    TRAIN,
    Datasets,
    explode_cells,
    in_split,
    with_training_labels,
)


def load_labelled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all datasets in long format, with a typed `num` or `cat` per row and feature, plus the training label."""
    datasets = Datasets.read(spark, data_dir)
    kinds = build_lookup_table(
        inferred_kinds(datasets).select(*FEATURE_KEYS, "feature", "kind")
    )
    cells = explode_cells(with_training_labels(datasets.rows, datasets.label_rows))
    return cells.join(kinds, FEATURE_KEYS).select(
        *ROW_KEYS,
        "col_no",
        "feature",
        "kind",
        F.when(has_kind(NUMERIC), F.col("number")).alias("num"),
        F.when(has_kind(CATEGORICAL), F.col("text")).alias("cat"),
        "label",
    )


def profile_feature_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's training cell counts, its inferred kind, and whether models use it."""
    datasets = Datasets.read(spark, data_dir)
    distinct_counts = datasets.training_cells.groupBy(*FEATURE_KEYS).agg(
        F.count_distinct("text").alias("n_distinct")
    )
    profile = (
        inferred_kinds(datasets)
        .join(distinct_counts, FEATURE_KEYS, "left")
        .fillna(0, ["n_distinct"])
    )
    is_used = has_kind(NUMERIC, CATEGORICAL).alias("used")
    return profile.select(
        *FEATURE_KEYS,
        "feature",
        "n_missing",
        "n_numbers",
        "n_texts",
        "n_distinct",
        "kind",
        is_used,
    )


def declared_feature_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's kind and number of model inputs after applying the declared categorical overrides."""
    datasets = Datasets.read(spark, data_dir)
    kinds = build_lookup_table(
        declared_kinds(datasets).select(
            *FEATURE_KEYS, "feature", "declared", "inferred_kind", "kind"
        )
    )
    cardinalities = (
        datasets.training_cells.join(kinds.filter(has_kind(CATEGORICAL)), FEATURE_KEYS)
        .groupBy(*FEATURE_KEYS)
        .agg(F.count_distinct(category_text()).alias("arity"))
    )
    n_inputs = F.coalesce("arity", has_kind(NUMERIC).cast("bigint"))
    return kinds.join(cardinalities, FEATURE_KEYS, "left").select(
        *kinds.columns, n_inputs.alias("n_inputs")
    )


def first_row_feature_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feature's kind from the first training row and flag whether the other rows contradict it."""
    datasets = Datasets.read(spark, data_dir)
    is_integral = is_integer(F.col("number"))
    counts = datasets.training_cells.groupBy(*FEATURE_KEYS).agg(
        F.count_if(is_integral).alias("n_whole"),
        F.count_if(~is_integral).alias("n_fractional"),
    )
    is_contradicted = F.expr(
        f"IF(kind = '{CATEGORICAL}', n_fractional > 0, n_fractional = 0 AND n_whole > 0)"
    )
    return (
        infer_kinds_from_first_row(datasets)
        .join(counts, FEATURE_KEYS, "left")
        .fillna(0)
        .withColumn("contradicted", is_contradicted)
    )


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each dataset's size, feature kinds, missing values, class balance and label coverage."""
    datasets = Datasets.read(spark, data_dir)
    feature_counts = (
        inferred_kinds(datasets)
        .groupBy("dataset")
        .agg(
            F.count_if(has_kind(NUMERIC)).cast("int").alias("n_numeric"),
            F.count_if(has_kind(CATEGORICAL)).cast("int").alias("n_categorical"),
            F.count_if(~has_kind(NUMERIC, CATEGORICAL)).cast("int").alias("n_dropped"),
            F.sum("n_missing").alias("n_missing"),
        )
    )
    rows = datasets.rows.selectExpr(*ROW_KEYS, "true AS has_features")
    coverage = (
        rows.join(datasets.label_rows.filter(in_split(TRAIN)), ROW_KEYS, "full")
        .groupBy("dataset")
        .agg(
            F.expr(f"count_if(has_features AND split = '{TRAIN}') AS n_train"),
            F.expr(f"count_if(split = '{TEST}') AS n_test"),
            F.expr("count_if(has_features AND label = 1) AS n_positive"),
            F.expr("count_if(has_features AND label = 0) AS n_negative"),
            F.expr("count_if(has_features IS NULL) AS n_orphan_labels"),
        )
    )
    summary = (
        datasets.headers.join(feature_counts, "dataset", "left")
        .join(coverage, "dataset", "left")
        .fillna(0)
    )
    return summary.select(
        "dataset",
        "n_train",
        "n_test",
        "n_numeric",
        "n_categorical",
        "n_dropped",
        F.expr("try_divide(n_missing, n_train * size(column_names)) AS missing_share"),
        "n_positive",
        "n_negative",
        F.expr("n_train - n_positive - n_negative AS n_unlabelled"),
        "n_orphan_labels",
        is_trainable().alias("trainable"),
    )


def split_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each row into numeric and categorical arrays, dropping unusable features."""
    datasets = Datasets.read(spark, data_dir)
    return split_blocks(datasets.rows, inferred_kinds(datasets))
