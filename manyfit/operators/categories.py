"""Vocabularies of categorical features. A feature's cardinality may be as high as its dataset's row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manyfit.operators.ordering import with_positions


def count_categories(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows (`n_rows`) for each non-null `category` of each feature."""
    return (
        cells.filter(F.col("category").isNotNull())
        .groupBy(*keys, "category")
        .agg(F.count("*").alias("n_rows"))
    )


def number_categories(
    counts: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("category",)
) -> DataFrame:
    """Add `category_no`, the zero-based index of each category within its feature, sorted by `order_by`."""
    indexed = with_positions(counts, keys, order_by)
    return indexed.select(
        *counts.columns, F.col("position").cast("int").alias("category_no")
    )


def summarize_categories(
    counts: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("category",)
) -> DataFrame:
    """Return each feature's cardinality (`arity`) and mode (`fill_text`), breaking ties by ascending `order_by`."""
    return counts.groupBy(*keys).agg(
        F.count("*").cast("int").alias("arity"),
        F.min(F.struct(-F.col("n_rows"), *order_by))["category"].alias("fill_text"),
    )
