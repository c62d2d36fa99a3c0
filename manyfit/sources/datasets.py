"""A single keyed representation of all datasets, regardless of their schemas.

Records are kept as string arrays until an operator explodes them into cells, one row per record and feature. In that
long format, a single aggregation computes a statistic for every feature of every dataset.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from manyfit.functions.cells import pad_or_truncate, number, is_in, nullify_missing
from manyfit.operators.partitioning import build_lookup_table, spread
from manyfit.sources.tables import read_table

TRAIN, TEST = "train", "test"
ROW_KEYS = ["dataset", "split", "row_no"]
FEATURE_KEYS = ["dataset", "col_no"]
PARSED_CELLS_COL = "cell_numbers"


@dataclass(frozen=True)
class Datasets:
    """The `dataset_headers`, `feature_rows` and `label_rows` tables, and the derived views that operators use."""

    headers: DataFrame
    feature_rows: DataFrame
    label_rows: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Datasets":
        return cls(
            *(
                read_table(spark, data_dir, name)
                for name in ("dataset_headers", "feature_rows", "label_rows")
            )
        )

    @cached_property
    def features(self) -> DataFrame:
        """One row per header column: `dataset`, `col_no`, `feature` and whether it is `declared` categorical."""
        exploded_headers = self.headers.select(
            "*", F.posexplode("column_names").alias("col_no", "name")
        )
        return exploded_headers.selectExpr(
            *FEATURE_KEYS,
            "coalesce(name, '') AS feature",
            "array_contains(declared_categorical, coalesce(name, '')) IS TRUE AS declared",
        )

    @cached_property
    def rows(self) -> DataFrame:
        """Training and test rows of the datasets in `headers`, each with exactly one cell per feature."""
        return conform_rows(spread(self.feature_rows, *ROW_KEYS), self.headers)

    @cached_property
    def training_rows(self) -> DataFrame:
        return self.rows.filter(in_split(TRAIN))

    @cached_property
    def cells(self) -> DataFrame:
        return explode_cells(self.rows)

    @cached_property
    def training_cells(self) -> DataFrame:
        return self.cells.filter(in_split(TRAIN))


def in_split(*splits: str) -> Column:
    return is_in("split", splits)


def conform_rows(feature_rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Keep training and test rows of the datasets in `headers`, padding or truncating `cells` to the header width.

    Supports streaming DataFrames.
    """
    widths = build_lookup_table(
        headers.select("dataset", F.size("column_names").alias("width"))
    )
    matched_rows = feature_rows.filter(in_split(TRAIN, TEST)).join(widths, "dataset")
    return matched_rows.select(
        *ROW_KEYS, pad_or_truncate(F.col("cells"), F.col("width")).alias("cells")
    )


def with_parsed_cells(df: DataFrame) -> DataFrame:
    """Add the parsed numeric values of `cells`, so that later passes over the stored rows can skip parsing."""
    return df.withColumn(PARSED_CELLS_COL, F.transform("cells", number))


def cell_numeric_value(df: DataFrame, cell: Column, col_no: Column) -> Column:
    """Return the numeric value of the `cell` at `col_no`, reusing the parsed values if `df` has them."""
    return (
        F.get(PARSED_CELLS_COL, col_no)
        if PARSED_CELLS_COL in df.columns
        else number(cell)
    )


def explode_cells(df: DataFrame, keep_empty_rows: bool = False) -> DataFrame:
    """Explode `cells` into one row per cell, with `col_no`, `text` (null if missing) and `number`."""
    explode = F.posexplode_outer if keep_empty_rows else F.posexplode
    cell = F.col("cell")
    return (
        df.select("*", explode("cells").alias("col_no", "cell"))
        .withColumns(
            {
                "text": nullify_missing(cell),
                "number": cell_numeric_value(df, cell, F.col("col_no")),
            }
        )
        .drop("cells", "cell", PARSED_CELLS_COL)
    )


def labelled(label_rows: DataFrame, *splits: str) -> DataFrame:
    """Return the rows in the given splits whose label is 0 or 1."""
    return label_rows.filter(in_split(*splits) & F.col("label").isin(0, 1))


def training_labels(label_rows: DataFrame) -> DataFrame:
    return labelled(label_rows, TRAIN).select("dataset", "row_no", "label")


def with_training_labels(df: DataFrame, label_rows: DataFrame) -> DataFrame:
    """Add a `label` column, leaving it null on test rows to prevent label leakage downstream."""
    return df.join(
        labelled(label_rows, TRAIN).select(*ROW_KEYS, "label"), ROW_KEYS, "left"
    )
