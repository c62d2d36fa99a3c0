"""Seeded holdout and cross-validation splits with exact sizes.

Rows are sorted by a hash of seed, dataset and row number and then assigned by position. The result is independent
of partitioning and storage order, and deterministic across task retries. Rows need a `dataset`, a `row_no` and a
`label` of 0 or 1; rows with a null label pass through without being counted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manyfit.operators.ordering import ROW_SLICE_EXPR, with_running_aggregates

FIT, VALIDATION = "fit", "validation"
HOLDOUT_PERCENT = 20

# The default seeds: one for stacked models and one for everything else.
SEED, STACKING_SEED = 42, 200

# Minimum rows per class needed for cross-validation.
MIN_CLASS_ROWS = 10


def class_counts() -> list[Column]:
    """Return the `n_positive` and `n_negative` aggregates."""
    return [
        F.expr("count_if(label = 1) AS n_positive"),
        F.expr("count_if(label = 0) AS n_negative"),
    ]


def is_trainable() -> Column:
    return F.expr(f"least(n_positive, n_negative) >= {MIN_CLASS_ROWS}")


def line_up(
    rows: DataFrame,
    seed: int,
    stratified: bool = True,
    keys: Sequence[str] = ("dataset",),
) -> DataFrame:
    """Add a random `position` among the group's labelled rows, ordering by class first if `stratified`.

    Also adds the group's `n_positive`, `n_negative` and `n_unlabelled` counts.
    """
    # Use several slices per shuffle partition, even if one dataset holds all rows.
    slice_bits = (
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    row_hash = f"xxhash64({seed:d}L, dataset, row_no)"
    order_by = [row_hash, "row_no"]
    slice_by = f"shiftright({row_hash}, {64 - slice_bits})"
    if stratified:
        order_by = ["label", *order_by]
        slice_by = f"shiftleft(coalesce(label, -1), {slice_bits}) + {slice_by}"
    sums = {
        "labelled": "int(label IS NOT NULL)",
        "positive": "coalesce(label, 0)",
        "unlabelled": "int(label IS NULL)",
    }
    return with_running_aggregates(
        rows, keys, order_by, sums, slice_by=slice_by
    ).selectExpr(
        *rows.columns,
        "IF(label IS NULL, NULL, labelled_before) AS position",
        "positive_total AS n_positive",
        "labelled_total - positive_total AS n_negative",
        "unlabelled_total AS n_unlabelled",
    )


def holdout_size(n_rows: str, percent: int = HOLDOUT_PERCENT) -> Column:
    """Return the number of holdout rows among the first `n_rows` positions: `percent` of them, rounded up."""
    return F.expr(f"(({n_rows}) * {percent:d} + 99) DIV 100")


def in_holdout(percent: int = HOLDOUT_PERCENT) -> Column:
    """Select rows at evenly spaced positions, which samples each class proportionally to within one row."""
    return holdout_size("position + 1", percent) > holdout_size("position", percent)


def with_holdout(
    rows: DataFrame, seed: int, stratified: bool = True, percent: int = HOLDOUT_PERCENT
) -> DataFrame:
    """Add `subset`: 'validation' for `percent` of each dataset, rounded up, and 'fit' for the rest."""
    subset = F.when(in_holdout(percent), VALIDATION).otherwise(FIT)
    return line_up(rows, seed, stratified).select(*rows.columns, subset.alias("subset"))


def with_shuffled_folds(
    rows: DataFrame, seed: int, fold_counts: Mapping[str, int]
) -> DataFrame:
    """Add a fold column per entry in `fold_counts`. Fold sizes differ by at most one row, overall and per class."""
    fold_exprs = (f"int(position % {k:d}) AS {name}" for name, k in fold_counts.items())
    return line_up(rows, seed).selectExpr(*rows.columns, *fold_exprs)


def with_ordered_folds(
    rows: DataFrame, fold_counts: Mapping[str, int], label: str = "label"
) -> DataFrame:
    """Add a stratified fold column per entry in `fold_counts`, preserving file order within each class.

    Per-class fold sizes are allocated round-robin, starting with the class of the first row and continuing with
    the other. Each class then fills its quota in fold 0 with its earliest rows, its quota in fold 1 with the next,
    and so on. `label` is the SQL expression for the class.
    """
    sums = {"ones": f"int({label} <=> 1)", "zeros": f"int({label} <=> 0)"}
    mins = {"leader": f"IF({label} IS NULL, NULL, struct(row_no, {label} AS label))"}
    ranked_rows = with_running_aggregates(
        rows, ["dataset"], ["row_no"], sums, mins, ROW_SLICE_EXPR
    ).selectExpr(
        *rows.columns,
        f"CASE {label} WHEN 1 THEN ones_before WHEN 0 THEN zeros_before END AS class_position",
        f"IF({label} = 1, ones_total, zeros_total) AS class_size",
        f"CASE {label} WHEN leader_total.label THEN 0 WHEN 1 THEN zeros_total ELSE ones_total END AS first_place",
    )
    return ranked_rows.selectExpr(
        *rows.columns,
        *(f"{_ordered_fold_sql(k)} AS {name}" for name, k in fold_counts.items()),
    )


def _ordered_fold_sql(k: int) -> str:
    def count_assigned_sql(n_positions: str, n_folds: int) -> str:
        """Build SQL counting how many of the first `n_positions` go round-robin to the first `n_folds` folds."""
        return f"(({n_positions}) DIV {k} * {n_folds} + least(({n_positions}) % {k}, {n_folds}))"

    fold_boundaries = (
        f"{count_assigned_sql('first_place + class_size', n)} - {count_assigned_sql('first_place', n)}"
        for n in range(1, k + 1)
    )
    return " + ".join(
        f"int(class_position >= {boundary})" for boundary in fold_boundaries
    )
