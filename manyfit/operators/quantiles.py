"""Exact medians for groups of any size.

Spark's `median` holds all distinct values of a group in one task's memory. Using cumulative value counts
gives the same result while keeping every step distributed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from manyfit.operators.ordering import with_running_aggregates


def exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, subsets: Mapping[str, str]
) -> DataFrame:
    """Compute the median of `value_col` per group and subset. `subsets` maps names to SQL filter conditions.

    For an even count, the median is the mean of the two middle values. All subsets share one sort.
    """
    # Keep nulls with a count of 0: a filter would be pushed down and evaluate `value_col` a second time.
    counts = df.groupBy(*keys, value_col).agg(
        *(
            F.expr(f"count_if({value_col} IS NOT NULL AND ({condition})) AS {name}")
            for name, condition in subsets.items()
        )
    )
    return medians_from_counts(counts, keys, value_col, list(subsets))


def medians_from_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Compute exact medians from one row per group and distinct value, with one count column per subset."""
    running_counts = with_running_aggregates(
        counts, keys, [value_col], sums={name: name for name in count_cols}
    )

    def compute_median(count_col: str) -> Column:
        is_middle_value = f"{count_col} > 0 AND {count_col}_total BETWEEN 2 * {count_col}_before AND 2 * ({count_col}_before + {count_col})"
        return F.expr(f"avg(IF({is_middle_value}, {value_col}, NULL)) AS {count_col}")

    return running_counts.groupBy(*keys).agg(*map(compute_median, count_cols))
