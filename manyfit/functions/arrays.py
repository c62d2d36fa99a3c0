"""Expressions that build arrays and maps."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def index_range(count: Column) -> Column:
    """Return the indices 0 to count - 1, or an empty array if count < 1 (where `sequence` would count down)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def struct_array_literal(records: Sequence[Mapping], schema: str) -> Column:
    """Build a literal array of structs from `records`, e.g. to explode settings against each row of a DataFrame."""
    return F.from_json(F.lit(json.dumps(records)), f"array<struct<{schema}>>")


def map_literal(values: Mapping[str, object], value_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"map<string, {value_type}>")


def collect_sorted(sort_col: str, *values: Column | str) -> Column:
    """Collect rows into an array of structs sorted by `sort_col`, skipping rows with a null sort key.

    Use only for groups of bounded size, such as the cells of one row or the features of one header.
    """
    return F.sort_array(
        F.collect_list(F.when(F.isnotnull(sort_col), F.struct(sort_col, *values)))
    )
