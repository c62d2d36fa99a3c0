"""Expressions for parsing and normalizing raw string cells."""

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent missing values in CSV exports.
NULL_STRINGS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
BOOLEAN_STRINGS = ("True", "TRUE", "true", "False", "FALSE", "false")

# Used when missing values are treated as their own category instead of being imputed.
MISSING_CATEGORY = "nan"

# A decimal number with optional surrounding spaces. Possessive quantifiers keep matching linear on long digit strings.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)

# The common case: plain decimal notation with too few digits to overflow a double.
_PLAIN_NUMBER_PATTERN = r"\A-?+[0-9]{1,300}+(?:\.[0-9]*+)?+\z"


def is_in(column: str, values: Iterable[str]) -> Column:
    return F.expr(f"{column} IN ({', '.join(map(repr, values))})")


def nullify_missing(cell: Column) -> Column:
    """Replace missing-value strings with null."""
    return F.when(~cell.isin(*NULL_STRINGS), cell)


def is_finite(value: Column) -> Column:
    return F.abs(value) <= sys.float_info.max


def number(cell: Column) -> Column:
    """Parse the cell as a finite double, or return null. Stricter than a cast, which accepts '1d' and 'Infinity'."""
    value = cell.try_cast("double")
    # Spark casts once for the finiteness check and again for the result, so skip the check for plain numbers.
    return F.when(
        cell.rlike(_PLAIN_NUMBER_PATTERN)
        | (cell.rlike(_NUMBER_PATTERN) & is_finite(value)),
        value,
    )


def is_integer(value: Column) -> Column:
    return value == F.rint(value)


def to_float32(value: Column) -> Column:
    """Cast to the nearest 32-bit float, returning null on overflow."""
    rounded = value.cast("float")
    return F.when(is_finite(rounded), rounded)


def number_as_category(value: Column) -> Column:
    """Convert a number to a canonical string, so that '3' and '3.0', or '0' and '-0', map to the same category."""
    return (value + 0.0).cast("string")


def hash_category(category: Column) -> Column:
    """Hash a category to a code that is stable across splits and batches. Uses 53 bits to fit exactly in a double."""
    return F.shiftright(F.xxhash64(category), 11).cast("double")


def parse_binary_label(cell: Column) -> Column:
    """Parse the cell as a numeric 0/1 label, returning null for any other value."""
    value = number(cell)
    return F.when(value == 0, 0).when(value == 1, 1)


def pad_or_truncate(cells: Column, width: Column) -> Column:
    """Return exactly `width` cells, padding short records with nulls and truncating long ones."""
    padding = F.array_repeat(F.lit(None).cast("string"), width - F.size(cells))
    return F.when(F.size(cells) == width, cells).otherwise(
        F.slice(F.concat(cells, padding), 1, width)
    )
