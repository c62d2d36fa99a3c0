"""Column expressions for positive-class probabilities."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metrics and votes are compared at this precision so that floating-point summation error cannot break a tie.
TIE_DECIMALS = 9


def is_valid(score: Column) -> Column:
    """Check that the score is in [0, 1]. NaN fails because Spark orders it above every number."""
    return score.between(0.0, 1.0)


def nullify_invalid(score: Column) -> Column:
    return F.when(is_valid(score), score)


def round_for_comparison(value: Column) -> Column:
    """Round a value in [0, 1] half up, avoiding the slow per-row decimal string conversion in Spark's `round`."""
    return F.floor(value * 10**TIE_DECIMALS + 0.5) / 10**TIE_DECIMALS


def soft_vote(weights: Mapping[str, Column | float]) -> Column:
    """Return the weighted mean of the named score columns, or null if any score is null."""
    return sum(F.col(name) * weight for name, weight in weights.items()) / sum(
        weights.values()
    )
