"""Parquet tables written incrementally across runs or batches."""

from pyspark.sql import DataFrame, SparkSession

from manyfit.storage import Folder


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the table at `path`, or return an empty DataFrame if nothing has been written yet."""
    if Folder(spark, path).has("*"):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema).limit(0)


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions present in `df`. Large partitions are written in parallel."""
    writer = df.hint("rebalance", partition_col).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(partition_col).mode("overwrite").parquet(path)
