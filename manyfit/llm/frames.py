"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from manyfit.llm.arrays import run_start_mask
from manyfit.session import changed_settings
from manyfit.storage import scratch_folder

# Texts are processed in chunks of about this size, so task memory usage is independent of partition size.
BATCH_BYTES = 2**19

# Per-row overhead added to the text size, which also bounds the number of rows in a chunk.
_ROW_BYTES = 256

# Shuffle files are never reread once a table is materialized, so remove them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]


class PassthroughColumns:
    """Input columns passed through an operator under internal aliases to avoid name collisions."""

    def __init__(self, names: Iterable[str]):
        self._names = list(names)
        self.aliases = [f"carried_{i}" for i in range(len(self._names))]

    def columns(self) -> list[Column]:
        return [
            F.col(f"`{name.replace('`', '``')}`").alias(alias)
            for name, alias in zip(self._names, self.aliases)
        ]

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Select the passthrough columns under their original names, followed by `result_cols`.

        A result column replaces any passthrough column with the same name.
        """
        pairs = zip(self._names, self.aliases)
        return df.select(
            *(
                F.col(alias).alias(name)
                for name, alias in pairs
                if name.lower() not in result_cols
            ),
            *result_cols,
        )


def row_key() -> Column:
    """Build a document key that handles null or duplicate ids. Rows with the same id and text share a key."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.StringArray], Sequence],
    schema: str,
    keep: Sequence[str] = (),
    piece_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `func` to batches of full texts and return the `keep` columns followed by its `schema` columns.

    Null texts are treated as empty strings. If `keep` is empty, `func` may return any number of rows.
    """
    passthrough = PassthroughColumns(keep)
    result_schema = StructType.fromDDL(schema)
    input_df = docs.select(*passthrough.columns(), sanitized_text())
    output_cols = passthrough.aliases + result_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_text_batches(batches, piece_bytes):
            yield pa.record_batch(
                [*chunk.columns[:-1], *func(chunk["text"])], output_cols
            )

    result_df = input_df.mapInArrow(
        process_batches, StructType(input_df.schema.fields[:-1] + result_schema.fields)
    )
    return passthrough.restore(result_df, *result_schema.names)


def sanitized_text() -> Column:
    """Return the `text` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], piece_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `piece_bytes`. The last column must be `text`."""
    for batch in batches:
        for chunk in split_batch(
            batch, pc.binary_length(batch["text"]).to_numpy(), piece_bytes
        ):
            yield chunk.set_column(
                chunk.num_columns - 1, "text", chunk["text"].cast(pa.string())
            )


def split_batch(
    batch: pa.RecordBatch, row_bytes: np.ndarray, piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries. A chunk exceeds `piece_bytes` by at most the size of its first row."""
    starts = np.flatnonzero(
        run_start_mask(np.cumsum(row_bytes + _ROW_BYTES, dtype=np.int64) // piece_bytes)
    )
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function that checkpoints a DataFrame to Parquet in the shared folder. Tables are deleted on exit.

    Besides truncating lineage, checkpointing an aggregate lets Spark split skewed keys when it is joined back to
    its source rows; a join that reuses the aggregate's partitioning cannot be split.
    """
    with scratch_folder(spark, purpose) as folder:

        def checkpoint(df: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            with changed_settings(spark, _SHUFFLE_CLEANUP_CONF):
                df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield checkpoint
