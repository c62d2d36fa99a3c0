"""Running aggregates over ordered groups of any size.

A window partitioned by group processes each entire group in a single task. To avoid that, each group is split
into consecutive slices. One window runs within each slice, a second runs over the small table of slice totals,
and the results are combined. Sort keys, values and slices are given as SQL expressions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manyfit.storage import materialize

SLICE_COL = "slice_no"

# Row numbers are positions in a file, so this buckets a split into slices of at most 16,384 rows.
ROW_SLICE_EXPR = "shiftright(row_no, 14)"


def preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[str], frame_end: str = "1 PRECEDING"
) -> str:
    """Build an OVER clause from the start of the group to `frame_end`, which defaults to the previous row."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition by `keys` and `order_by` into numbered slices of similar size, whatever the value distribution.

    Spark samples the range boundaries on each execution, so the result must be materialized if it is read twice.
    """
    return df.repartitionByRange(*keys, *order_by).withColumn(
        SLICE_COL, F.spark_partition_id()
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, str] | None = None,
    mins: Mapping[str, str] | None = None,
    slice_by: str | None = None,
) -> DataFrame:
    """Add each named sum or minimum over the group's preceding rows (`<name>_before`) and all rows (`<name>_total`).

    Passing `slice_by` saves a shuffle but reads `df` twice. The expression must be non-decreasing in `order_by`
    and split every group into small slices.
    """
    sums, mins = sums or {}, mins or {}
    if slice_by is None:
        sliced = materialize(with_range_slices(df, keys, order_by))
    else:
        sliced = df.withColumn(SLICE_COL, F.expr(slice_by))
    agg_specs = [("sum", *item) for item in sums.items()] + [
        ("min", *item) for item in mins.items()
    ]
    slice_keys = [*keys, SLICE_COL]

    preceding_slices = preceding_rows_window(keys, [SLICE_COL])
    all_slices = preceding_rows_window(keys, [SLICE_COL], "UNBOUNDED FOLLOWING")
    slice_totals = (
        sliced.groupBy(*slice_keys)
        .agg(
            *(
                F.expr(f"{agg_func}({expr}) AS {name}")
                for agg_func, name, expr in agg_specs
            )
        )
        .selectExpr(
            *slice_keys,
            *(
                f"{agg_func}({name}) {preceding_slices} AS {name}_carry"
                for agg_func, name, _ in agg_specs
            ),
            *(
                f"{agg_func}({name}) {all_slices} AS {name}_total"
                for agg_func, name, _ in agg_specs
            ),
        )
    )
    local_window = preceding_rows_window(slice_keys, order_by)
    local_aggs = sliced.selectExpr(
        "*",
        *(
            f"{agg_func}({expr}) {local_window} AS {name}_local"
            for agg_func, name, expr in agg_specs
        ),
    )
    # The window already partitions the rows by slice, so this join only shuffles the totals.
    return local_aggs.join(slice_totals.hint("merge"), slice_keys).selectExpr(
        *df.columns,
        *(
            f"coalesce({name}_carry, 0) + coalesce({name}_local, 0) AS {name}_before"
            for name in sums
        ),
        *(f"least({name}_carry, {name}_local) AS {name}_before" for name in mins),
        *(f"{name}_total" for _, name, _ in agg_specs),
    )


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: str | None = None,
) -> DataFrame:
    """Add each row's consecutive, zero-based `position` within its group, and the `group_size`."""
    running_counts = with_running_aggregates(
        df, keys, order_by, sums={"n": "1"}, slice_by=slice_by
    )
    return running_counts.withColumnsRenamed(
        {"n_before": "position", "n_total": "group_size"}
    )
