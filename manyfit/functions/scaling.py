"""Summary statistics and feature scaling for numeric columns.

Spark ML's scalers differ from the usual conventions for this task (sample standard deviation, 0.5 for constant columns)
and need one schema per fit, so scaling is implemented as plain expressions over a `summary_stats` struct instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def summary_stats(expr: str) -> Column:
    """Aggregate a SQL expression into a struct of `n`, `n_missing`, `mean`, `std`, `low`, `high` and `divisor`.

    `std` is the population standard deviation of the non-null values. `divisor` is the standard deviation after
    mean imputation, or 1 for a constant column.
    """
    is_constant = f"min({expr}) = max({expr})"
    # Integer parts sum exactly, which keeps the mean accurate for large values with low variance.
    mean = f"avg(rint({expr})) + avg({expr} - rint({expr}))"
    # If squaring would overflow, use scaled-down values. Smaller values are negligible and are treated as zero.
    rescaled_std = f"stddev_pop({expr} * IF(abs({expr}) > 1e100, 1e-170, 0)) * 1e170"
    std = f"IF(greatest(max({expr}), -min({expr})) > 1e140, {rescaled_std}, stddev_pop({expr}))"
    return F.expr(f"""struct(
            count({expr}) AS n,
            count(*) - count({expr}) AS n_missing,
            IF({is_constant}, min({expr}), {mean}) AS mean,
            {std} AS std,
            min({expr}) AS low,
            max({expr}) AS high,
            IF({is_constant} OR {std} = 0, 1, {std} * sqrt(count({expr}) / count(*))) AS divisor
        )""")


def scaling_after_imputation(
    stats: Column, fill_value: Column
) -> tuple[Column, Column]:
    """Return a column's mean and divisor after imputing with `fill_value`, without another pass over the data."""
    missing_rate = stats["n_missing"] / (stats["n"] + stats["n_missing"])
    delta = fill_value - stats["mean"]
    return stats["mean"] + missing_rate * delta, F.hypot(
        stats["divisor"], F.sqrt(missing_rate * (1 - missing_rate)) * delta
    )


def standardize(value: Column, stats: Column) -> Column:
    """Impute nulls with the mean, then center and divide by the standard deviation of the imputed column."""
    return (F.coalesce(value, stats["mean"]) - stats["mean"]) / stats["divisor"]


def minmax(value: Column, stats: Column) -> Column:
    """Scale the fitted range to [0, 1] without clipping. Constant columns map to 0 and nulls are preserved."""
    data_range = stats["high"] - stats["low"]
    return F.when(data_range != 0, (value - stats["low"]) / data_range).when(
        value.isNotNull(), 0.0
    )
