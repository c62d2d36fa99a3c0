"""Size-based join strategy selection and repartitioning."""

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from manyfit.session import BROADCAST_BYTES
from manyfit.storage import materialize_with_metrics

_SMALL_SPLIT_COUNT = 4


def build_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a table of fitted values and add a hint for joining it to a large table.

    Its size is estimated during the write. Tables within the broadcast threshold are broadcast, which avoids
    shuffling the large side and is unaffected by key skew. Larger tables, such as the vocabulary of an identifier
    column, use a sort-merge join in which adaptive query execution splits skewed partitions.
    """
    return build_lookup_table_with_metrics(df)[0]


def build_lookup_table_with_metrics(
    df: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Return the `build_lookup_table` result and the named SQL aggregates collected while materializing it."""
    row_bytes_sql = " + ".join(
        _estimate_bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    table, metrics = materialize_with_metrics(
        df, f"coalesce(sum({row_bytes_sql}), 0) AS n_bytes", *metric_exprs
    )
    can_broadcast = metrics["n_bytes"] <= BROADCAST_BYTES.read(df.sparkSession)
    return table.hint("broadcast" if can_broadcast else "merge"), metrics


def _estimate_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates the in-memory size of `expr` in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _estimate_bytes_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({expr}, 8L, (total, item) -> total + {_estimate_bytes_sql('item', data_type.elementType)}), 8)"
    return "8L"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores if the input has only a few partitions.

    Larger inputs are returned unchanged so that aggregations can reduce them before the first shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if df.rdd.getNumPartitions() <= min(parallelism // 2, _SMALL_SPLIT_COUNT)
        else df
    )
