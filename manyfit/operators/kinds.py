"""Type inference rules that classify features as numeric, categorical or unusable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manyfit.functions.cells import (
    BOOLEAN_STRINGS,
    is_integer,
    number,
    number_as_category,
    is_in,
    nullify_missing,
)
from manyfit.operators.partitioning import build_lookup_table
from manyfit.sources.datasets import FEATURE_KEYS, ROW_KEYS, Datasets, explode_cells

NUMERIC = "numeric"
CATEGORICAL = "categorical"
BOOLEAN = "boolean"
EMPTY = "empty"


def has_kind(*kinds: str) -> Column:
    return is_in("kind", kinds)


def cell_counts() -> list[Column]:
    """Return the `n_missing`, `n_numbers` and `n_texts` aggregates, which sum to the total cell count."""
    return [
        F.expr("count(*) - count(text) AS n_missing"),
        F.expr("count(number) AS n_numbers"),
        F.expr("count(text) - count(number) AS n_texts"),
    ]


def inferred_kinds(datasets: Datasets, *statistics: Column) -> DataFrame:
    """Return each feature with its cell counts and the `kind` inferred from all of its training cells.

    A single non-numeric value makes a column categorical, as does a missing value in a boolean column. Pass
    additional aggregates of the training cells as `statistics` to compute them in the same scan.
    """
    n_booleans = F.count_if(F.col("text").isin(*BOOLEAN_STRINGS)).alias("n_booleans")
    counts = datasets.training_cells.groupBy(*FEATURE_KEYS).agg(
        *cell_counts(), n_booleans, *statistics
    )
    kind = F.expr(f"""CASE WHEN n_numbers + n_texts = 0 THEN '{EMPTY}'
                 WHEN n_texts = 0 THEN '{NUMERIC}'
                 WHEN n_booleans = n_missing + n_numbers + n_texts THEN '{BOOLEAN}'
                 ELSE '{CATEGORICAL}' END""")
    features = datasets.features.join(counts, FEATURE_KEYS, "left").fillna(
        0, ["n_missing", "n_numbers", "n_texts"]
    )
    return features.withColumns({"inferred_kind": kind, "kind": kind}).drop(
        "n_booleans"
    )


def declared_kinds(datasets: Datasets, *statistics: Column) -> DataFrame:
    """Infer feature kinds, overriding them for non-empty features that the dataset owner declared categorical."""
    is_overridden = F.col("declared") & ~has_kind(EMPTY)
    kind = F.when(is_overridden, CATEGORICAL).otherwise(F.col("kind"))
    return inferred_kinds(datasets, *statistics).withColumn("kind", kind)


def to_category(cell: Column, inferred_kind: Column) -> Column:
    """Return a cell's category: its exact text, or its parsed value for a numeric feature declared categorical."""
    return F.when(inferred_kind == NUMERIC, number_as_category(number(cell))).otherwise(
        nullify_missing(cell)
    )


def category_text() -> Column:
    """Apply `to_category` to exploded cells that have been joined with their feature kinds."""
    return to_category(F.col("text"), F.col("inferred_kind"))


def infer_kinds_from_first_row(datasets: Datasets) -> DataFrame:
    """Return each feature with its `first_cell` and the `kind` inferred from that cell.

    The column type cannot distinguish integer-encoded categories from numeric values. This heuristic treats
    an integer or non-numeric text in the first training row as categorical, and anything else as numeric.
    """
    training_rows = datasets.training_rows
    first_row_keys = build_lookup_table(
        training_rows.groupBy("dataset").agg(F.min("row_no").alias("row_no"))
    )
    cells = explode_cells(training_rows.join(first_row_keys, ["dataset", "row_no"]))
    is_numeric = F.col("text").isNull() | ~is_integer(F.col("number"))
    return datasets.features.join(cells, FEATURE_KEYS, "left").select(
        *FEATURE_KEYS,
        "feature",
        F.col("text").alias("first_cell"),
        F.when(is_numeric, NUMERIC).otherwise(CATEGORICAL).alias("kind"),
    )


def split_blocks(rows: DataFrame, kinds: DataFrame) -> DataFrame:
    """Project each row into a `numeric_block` and a `categorical_block`, without exploding it."""

    def collect_column_indices(kind: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(has_kind(kind), F.col("col_no")))
        ).alias(kind)

    layout = build_lookup_table(
        kinds.groupBy("dataset").agg(
            collect_column_indices(NUMERIC), collect_column_indices(CATEGORICAL)
        )
    )
    numeric_values = F.transform(NUMERIC, lambda col_no: number(F.get("cells", col_no)))
    categorical_values = F.transform(
        CATEGORICAL, lambda col_no: nullify_missing(F.get("cells", col_no))
    )
    return rows.join(layout, "dataset", "left").select(
        *ROW_KEYS,
        F.coalesce(numeric_values, F.array()).alias("numeric_block"),
        F.coalesce(categorical_values, F.array()).alias("categorical_block"),
    )
