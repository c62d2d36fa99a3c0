"""Imputation, scaling and encoding, fitted once on training rows and then applied to any rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.functions.arrays import collect_sorted, index_range
from manyfit.functions.cells import hash_category
from manyfit.functions.scaling import scaling_after_imputation, summary_stats
from manyfit.operators.categories import number_categories, summarize_categories
from manyfit.operators.kinds import (
    CATEGORICAL,
    NUMERIC,
    to_category,
    category_text,
    declared_kinds,
    has_kind,
    inferred_kinds,
)
from manyfit.operators.partitioning import build_lookup_table
from manyfit.operators.quantiles import medians_from_counts
from manyfit.sources.datasets import (
    FEATURE_KEYS,
    PARSED_CELLS_COL,
    Datasets,
    cell_numeric_value,
    explode_cells,
)
from manyfit.storage import materialize

# Categories sort numerically for features with numeric values, and lexicographically otherwise.
_SORT_COLS = ("value", "category")


@dataclass(frozen=True)
class Preprocessor:
    """Fitted preprocessing parameters for each group of `keys`.

    `features` has one row per selected feature: its `kind`; `fill_number`, `centre` and `divisor`, or `fill_text`;
    and its output position, as `input_no` and as `n_slots` one-hot slots starting at `first_slot`. Numeric features
    come first, then categorical ones, each in header order. `categories` lists each feature's categories.
    """

    keys: tuple[str, ...]
    features: DataFrame
    categories: DataFrame

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        kinds: DataFrame,
        keys: Sequence[str] = ("dataset",),
        fill: Literal["median", "mean"] = "median",
        standardize: bool = True,
    ) -> "Preprocessor":
        """Fit on `rows` only, using the features that `kinds` marks as numeric or categorical.

        One pass computes value counts for categories and, with median imputation, for numeric values. A second
        computes the numeric moments, unless `kinds` already provides them as `stats` from the same rows.
        """
        if fill not in ("median", "mean"):
            raise ValueError(f"unknown fill {fill!r}")
        selected_features = build_lookup_table(
            kinds.filter(has_kind(NUMERIC, CATEGORICAL))
        )
        selected_kinds = selected_features.select(
            *FEATURE_KEYS, "kind", "inferred_kind"
        )
        cells = explode_cells(rows).join(selected_kinds, FEATURE_KEYS)
        feature_keys = [*keys, "col_no"]
        keys_with_kinds = [*feature_keys, "kind", "inferred_kind"]

        def with_kinds(totals: DataFrame) -> DataFrame:
            """Join kinds after aggregating. They depend only on the feature, so they need not be hashed per cell."""
            return totals.join(selected_kinds, FEATURE_KEYS).select(
                *keys_with_kinds, *totals.columns[len(feature_keys) :]
            )

        category = F.when(has_kind(CATEGORICAL), category_text()).alias("category")
        value = F.when(F.col("inferred_kind") == NUMERIC, F.col("number")).alias(
            "value"
        )
        cells_to_count = (
            cells if fill == "median" else cells.filter(has_kind(CATEGORICAL))
        )
        counts = materialize(
            with_kinds(
                cells_to_count.groupBy(*feature_keys, value, category).agg(
                    F.count("*").alias("n_rows")
                )
            )
        )
        categories = counts.filter("category IS NOT NULL")

        if "stats" in selected_features.columns:
            numeric = selected_features.filter(has_kind(NUMERIC)).select(
                *keys_with_kinds, "stats"
            )
        else:
            numeric = with_kinds(
                cells.filter(has_kind(NUMERIC))
                .groupBy(*feature_keys)
                .agg(summary_stats("number").alias("stats"))
            )
        if fill == "median":
            value_counts = counts.filter(
                has_kind(NUMERIC) & F.isnotnull("value")
            ).withColumnRenamed("n_rows", "fill_number")
            value_counts = value_counts.select(*feature_keys, "value", "fill_number")
            numeric = numeric.join(
                medians_from_counts(
                    value_counts, feature_keys, "value", ["fill_number"]
                ),
                feature_keys,
            )
        else:
            numeric = numeric.withColumn("fill_number", F.col("stats.mean"))
        scaling = (
            scaling_after_imputation(F.col("stats"), F.col("fill_number"))
            if standardize
            else (F.lit(0.0), F.lit(1.0))
        )
        numeric = numeric.withColumns(dict(zip(("centre", "divisor"), scaling))).drop(
            "stats"
        )

        features = numeric.unionByName(
            summarize_categories(categories, keys_with_kinds, _SORT_COLS),
            allowMissingColumns=True,
        )
        return cls(
            tuple(keys),
            build_lookup_table(_assign_feature_slots(features, keys)),
            categories.drop("kind", "inferred_kind"),
        )

    @classmethod
    def fit_datasets(
        cls,
        datasets: Datasets,
        fill: Literal["median", "mean"] = "median",
        declared: bool = False,
    ) -> "Preprocessor":
        """Fit on all training rows in two passes. If `declared`, categorical declarations override inferred kinds."""
        kinds = (declared_kinds if declared else inferred_kinds)(
            datasets, summary_stats("number").alias("stats")
        )
        return cls.fit(datasets.training_rows, kinds, fill=fill)

    def save(self, path: str) -> None:
        self.features.write.mode("overwrite").parquet(f"{path}/features")
        self.categories.write.mode("overwrite").parquet(f"{path}/categories")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        features, categories = (
            spark.read.parquet(f"{path}/{name}") for name in ("features", "categories")
        )
        keys = features.columns[: features.columns.index("col_no")]
        return cls(tuple(keys), build_lookup_table(features), categories)

    @cached_property
    def vocabulary(self) -> DataFrame:
        """Lookup table mapping each category to its `category_no`."""
        return build_lookup_table(
            number_categories(self.categories, [*self.keys, "col_no"], _SORT_COLS)
        )

    def index_categories(self, rows: DataFrame) -> DataFrame:
        """Return the imputed categorical cells of `rows` with their feature layout and `category_no` (null if unseen)."""
        return self._indexed(explode_cells(rows)).filter(has_kind(CATEGORICAL))

    def sparse_rows(self, rows: DataFrame) -> DataFrame:
        """Replace `cells` with a sparse encoding of size `n_slots`: ascending `slots` and their `entries`.

        Categories unseen during fitting set no slot and are counted in `n_unseen`. Only categorical cells need a
        vocabulary lookup. The first cell is always kept, to hold the numeric inputs and to preserve rows that
        have no categorical features.
        """
        is_first_cell = "coalesce(col_no, 0) = 0"
        with_numeric_inputs = self._with_inputs(
            rows, self.features.filter(has_kind(NUMERIC))
        )
        keys = rows.drop("cells", PARSED_CELLS_COL).columns
        aggregated = (
            self._indexed(explode_cells(with_numeric_inputs, keep_empty_rows=True))
            .filter(has_kind(CATEGORICAL) | F.expr(is_first_cell))
            .withColumn("inputs", F.expr(f"IF({is_first_cell}, inputs, NULL)"))
            .groupBy(*keys)
            .agg(
                F.expr("flatten(collect_list(inputs)) AS numbers"),
                F.expr(
                    "sort_array(collect_list(first_slot + category_no)) AS hot_slots"
                ),
                F.expr("coalesce(sum(n_slots), 0) AS n_categories"),
                F.expr("int(count(kind) - count(category_no)) AS n_unseen"),
            )
        )
        return aggregated.select(
            *keys,
            F.expr("int(size(numbers) + n_categories) AS n_slots"),
            F.concat(index_range(F.size("numbers")), "hot_slots").alias("slots"),
            F.expr("concat(numbers, array_repeat(1D, size(hot_slots))) AS entries"),
            "n_unseen",
        )

    def model_inputs(self, rows: DataFrame) -> DataFrame:
        """Replace `cells` with `inputs`: an imputed and scaled value, or a category hash, per selected feature.

        Rows are transformed in place without joining the vocabulary, which can be as large as the data.
        """
        return self._with_inputs(rows, self.features).drop("cells", PARSED_CELLS_COL)

    def _indexed(self, cells: DataFrame) -> DataFrame:
        feature_keys = [*self.keys, "col_no"]
        return (
            cells.join(
                self.features.filter(has_kind(CATEGORICAL)), feature_keys, "left"
            )
            .withColumn(
                "category",
                F.when(has_kind(CATEGORICAL), F.coalesce(category_text(), "fill_text")),
            )
            .join(self.vocabulary, [*feature_keys, "category"], "left")
        )

    def _with_inputs(self, rows: DataFrame, features: DataFrame) -> DataFrame:
        def encode_feature(feature: Column) -> Column:
            cell = F.get("cells", feature["col_no"])
            imputed = F.coalesce(
                cell_numeric_value(rows, cell, feature["col_no"]),
                feature["fill_number"],
            )
            scaled = (imputed - feature["centre"]) / feature["divisor"]
            category = F.coalesce(
                to_category(cell, feature["inferred_kind"]), feature["fill_text"]
            )
            return F.when(feature["kind"] == NUMERIC, scaled).otherwise(
                hash_category(category)
            )

        param_cols = (
            "col_no",
            "kind",
            "inferred_kind",
            "fill_number",
            "centre",
            "divisor",
            "fill_text",
        )
        plans = features.groupBy(*self.keys).agg(
            collect_sorted("input_no", *param_cols).alias("plan")
        )
        inputs = F.coalesce(F.transform("plan", encode_feature), F.array())
        return (
            rows.join(build_lookup_table(plans), list(self.keys), "left")
            .withColumn("inputs", inputs)
            .drop("plan")
        )


def _assign_feature_slots(features: DataFrame, keys: Sequence[str]) -> DataFrame:
    window_spec = (
        f"PARTITION BY {', '.join(keys)} ORDER BY kind = '{CATEGORICAL}', col_no"
    )
    with_slot_counts = features.withColumn(
        "n_slots", F.expr("coalesce(arity, 1)")
    ).drop("arity")
    return with_slot_counts.selectExpr(
        "*",
        f"row_number() OVER ({window_spec}) - 1 AS input_no",
        f"int(sum(n_slots) OVER ({window_spec}) - n_slots) AS first_slot",
    )
