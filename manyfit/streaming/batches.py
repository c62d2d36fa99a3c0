"""Micro-batch processing helpers built on `foreachBatch`.

On restart, Spark replays the uncommitted batch with the same batch ID. Every batch handler in this package is
idempotent, so a restart neither loses nor duplicates rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from manyfit.sources.stored_tables import read_or_empty


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    path: str,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `handler` on each micro-batch and checkpoints under `path`.

    If `every` is a trigger interval such as '1 minute', the query runs until stopped. Otherwise, it processes all
    available data and terminates.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{path}/progress")
        .foreachBatch(handler)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def append_batch(path: str, rows: DataFrame, batch_no: int) -> None:
    """Append a batch idempotently by writing it to its own partition, which a replay overwrites."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_no={batch_no}")


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return read_or_empty(spark, path, schema).drop("batch_no")
