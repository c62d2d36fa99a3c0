"""Impute, scale and encode features using statistics fitted on training rows only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.functions.scaling import minmax, summary_stats, standardize
from manyfit.operators.categories import count_categories, summarize_categories
from manyfit.operators.kinds import CATEGORICAL, NUMERIC, has_kind, inferred_kinds
from manyfit.operators.partitioning import build_lookup_table
from manyfit.operators.preprocessor import Preprocessor
from manyfit.operators.quantiles import exact_medians
from manyfit.operators.splits import with_ordered_folds
from manyfit.operators.vectors import dense_entries
from manyfit.sources.datasets import (
    FEATURE_KEYS,
    ROW_KEYS,
    TEST,
    Datasets,
    explode_cells,
    in_split,
    training_labels,
)
from manyfit.sources.outputs import Output
from manyfit.storage import materialize


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the feature's training mean."""
    datasets = Datasets.read(spark, data_dir)
    return _impute_cells(
        datasets.cells.join(_numeric_moments(datasets), FEATURE_KEYS),
        "number",
        "stats.mean",
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the feature's exact training median."""
    datasets = Datasets.read(spark, data_dir)
    numeric_cells = datasets.training_cells.join(
        _features_of_kind(datasets, NUMERIC), FEATURE_KEYS
    )
    medians = build_lookup_table(
        exact_medians(numeric_cells, FEATURE_KEYS, "number", {"median": "true"})
    )
    return _impute_cells(datasets.cells.join(medians, FEATURE_KEYS), "number", "median")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values with the feature's most frequent training value."""
    datasets = Datasets.read(spark, data_dir)
    categorical_cells = datasets.training_cells.join(
        _features_of_kind(datasets, CATEGORICAL), FEATURE_KEYS
    )
    modes = summarize_categories(
        count_categories(
            categorical_cells.withColumnRenamed("text", "category"), FEATURE_KEYS
        ),
        FEATURE_KEYS,
    )
    return _impute_cells(
        datasets.cells.join(build_lookup_table(modes), FEATURE_KEYS),
        "text",
        "fill_text",
    )


def standardize_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-impute numeric values and standardize them with the training mean and standard deviation."""
    datasets = Datasets.read(spark, data_dir)
    scaled = standardize(F.col("number"), F.col("stats"))
    return datasets.cells.join(_numeric_moments(datasets), FEATURE_KEYS).select(
        *ROW_KEYS, "col_no", scaled.alias("scaled")
    )


def minmax_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale numeric values so the training range maps to [0, 1]. Missing values remain null."""
    datasets = Datasets.read(spark, data_dir)
    scaled = minmax(F.col("number"), F.col("stats"))
    return datasets.cells.join(_numeric_moments(datasets), FEATURE_KEYS).select(
        *ROW_KEYS, "col_no", scaled.alias("scaled")
    )


def onehot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training category with its index and the position and name of its one-hot column."""
    datasets = Datasets.read(spark, data_dir)
    encoder = _fit_onehot(datasets)
    feature_lookup = build_lookup_table(
        encoder.features.join(datasets.features, FEATURE_KEYS)
    )
    return encoder.vocabulary.join(feature_lookup, FEATURE_KEYS).selectExpr(
        *FEATURE_KEYS,
        "category",
        "category_no",
        "first_slot + category_no AS slot",
        "concat(feature, '_', category) AS output_name",
        "n_rows",
    )


def onehot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's active one-hot indices after mode imputation. Unseen categories are counted, not encoded."""
    datasets = Datasets.read(spark, data_dir)
    rows = _fit_onehot(datasets).sparse_rows(datasets.rows)
    return rows.drop("entries").withColumnRenamed("slots", "hot_slots")


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map mode-imputed categories to stable indices in [0, arity). Unseen categories map to `arity`."""
    datasets = Datasets.read(spark, data_dir)
    preprocessor = Preprocessor.fit_datasets(datasets, fill="mean")
    return preprocessor.index_categories(datasets.rows).selectExpr(
        *ROW_KEYS,
        "col_no",
        "input_no",
        "coalesce(category_no, n_slots) AS category_no",
        "n_slots AS arity",
    )


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse vector per row: median-imputed, standardized numeric features, then one-hot categories."""
    datasets = Datasets.read(spark, data_dir)
    return (
        Preprocessor.fit_datasets(datasets).sparse_rows(datasets.rows).drop("n_unseen")
    )


def dense_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dense vectors: mean-imputed, standardized numeric features, then inferred and declared categories."""
    datasets = Datasets.read(spark, data_dir)
    rows = Preprocessor.fit_datasets(datasets, fill="mean", declared=True).sparse_rows(
        datasets.rows
    )
    return rows.select(*ROW_KEYS, "n_slots", dense_entries().alias("features"))


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each dataset's imputation, scaling, vocabulary and layout, and return the saved statistics."""
    datasets = Datasets.read(spark, data_dir)
    path = Output.at(spark, output_dir).path("preprocessor")
    Preprocessor.fit_datasets(datasets).save(path)
    return Preprocessor.load(spark, path).features.select(
        *FEATURE_KEYS,
        "kind",
        "fill_number",
        "centre",
        "divisor",
        "fill_text",
        "n_slots",
        "first_slot",
    )


def fit_scope_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much min-max scaled test values change when fitting on the test split instead of training."""
    datasets = Datasets.read(spark, data_dir)
    value = F.col("number")
    test_cells = datasets.cells.filter(in_split(TEST))
    test_stats = (
        test_cells.groupBy(*FEATURE_KEYS)
        .agg(summary_stats("number").alias("own"))
        .filter("own.n > 0")
    )
    ranges = build_lookup_table(
        test_stats.join(_numeric_moments(datasets), FEATURE_KEYS)
    )
    abs_diff = F.abs(minmax(value, F.col("stats")) - minmax(value, F.col("own")))
    range_cols = {
        "train_min": "stats.low",
        "train_max": "stats.high",
        "test_min": "own.low",
        "test_max": "own.high",
    }
    return (
        test_cells.join(ranges, FEATURE_KEYS)
        .groupBy(*FEATURE_KEYS)
        .agg(
            *(F.first(source).alias(name) for name, source in range_cols.items()),
            F.avg(abs_diff).alias("mean_gap"),
            F.max(abs_diff).alias("max_gap"),
            F.expr(
                "count_if(number NOT BETWEEN stats.low AND stats.high) AS n_outside"
            ),
        )
    )


def fold_fit_statistics(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Compute imputation and scaling statistics for each fold (assigned in file order), excluding that fold's rows.

    Folds are kept in wide format until the last step to avoid duplicating each cell per fold.
    """
    datasets = Datasets.read(spark, data_dir)
    numeric_features = _features_of_kind(datasets, NUMERIC)
    folds = materialize(
        with_ordered_folds(training_labels(datasets.label_rows), {"fold": n_folds})
    )
    cells = explode_cells(
        datasets.training_rows.join(folds, ["dataset", "row_no"])
    ).join(numeric_features, FEATURE_KEYS)
    train_filters = [f"fold <> {fold}" for fold in range(n_folds)]

    medians = exact_medians(
        cells,
        FEATURE_KEYS,
        "number",
        {f"median_{fold}": condition for fold, condition in enumerate(train_filters)},
    )
    medians = medians.select(
        *FEATURE_KEYS, F.array(*medians.drop(*FEATURE_KEYS).columns).alias("medians")
    )
    fold_aggs = (
        summary_stats(f"IF({condition}, number, NULL)") for condition in train_filters
    )
    stats = cells.groupBy(*FEATURE_KEYS).agg(F.array(*fold_aggs).alias("stats"))
    return (
        numeric_features.join(stats, FEATURE_KEYS, "left")
        .join(medians, FEATURE_KEYS, "left")
        .withColumn("fold", F.explode(F.lit(list(range(n_folds)))))
        .selectExpr(
            *FEATURE_KEYS,
            "fold",
            "coalesce(stats[fold].n, 0) AS n_values",
            "stats[fold].mean AS fit_mean",
            "medians[fold] AS fit_median",
            "stats[fold].std AS fit_std",
        )
    )


def _features_of_kind(datasets: Datasets, kind: str) -> DataFrame:
    return build_lookup_table(
        inferred_kinds(datasets).filter(has_kind(kind)).select(*FEATURE_KEYS)
    )


def _numeric_moments(datasets: Datasets) -> DataFrame:
    profile = inferred_kinds(datasets, summary_stats("number").alias("stats"))
    return build_lookup_table(
        profile.filter(has_kind(NUMERIC)).select(*FEATURE_KEYS, "stats")
    )


def _fit_onehot(datasets: Datasets) -> Preprocessor:
    return Preprocessor.fit(
        datasets.training_rows,
        inferred_kinds(datasets).filter(has_kind(CATEGORICAL)),
        fill="mean",
    )


def _impute_cells(cells: DataFrame, value_col: str, fill_col: str) -> DataFrame:
    return cells.select(
        *ROW_KEYS,
        "col_no",
        F.coalesce(value_col, fill_col).alias("filled"),
        F.isnull(value_col).alias("was_missing"),
    )
