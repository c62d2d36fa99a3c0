"""Partition examples into bounded-size shards, so that training shuffles models instead of data.

A problem is one `view` of one `dataset`, such as one handler pair or one outer fold. Rows are hash-partitioned by row
number, and a dataset that holds a third of all rows gets a third of all shards. Random sampling also hashes row
numbers, and sums are exact, so no model depends on how its rows are sharded.

Individual rows are shuffled only once. After that they are stored and shuffled as compressed blocks, one for each of a
shard's fitting, holdout and test sets.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from manyfit.operators.partitioning import build_lookup_table_with_metrics
from manyfit.session import SHARD_CELLS, rebind_to_session, create_sibling_session
from manyfit.sources.datasets import TRAIN
from manyfit.storage import materialize

PROBLEM = ["dataset", "view"]
SHARD = ["problem", "shard"]
IS_FITTING = f"split = '{TRAIN}' AND NOT holdout"

# Encodings for categorical inputs. They are negative because they are stored in place of the input's quantile.
AS_ONEHOT, AS_CATEGORY = -2, -3

# A packed shard has one row per serialized array, so transferring it to Python is a plain byte copy.
PACKED_SCHEMA = (
    "problem long, shard long, name string, number int, dtype string, data binary"
)

# Columns that are constant within a block, and per-row columns stored as Parquet in its `data` column.
_SHARED_SCHEMA = "problem long, shard long, dataset string, view string, split string, holdout boolean"
_OWN_SCHEMA = "row_no long, label int, folds array<int>, inputs array<double>"
_BLOCK_SCHEMA = f"{_SHARED_SCHEMA}, n_rows long, n_inputs int, n_labelled long, n_positive long, data binary"

# Maximum Arrow batch size when returning decoded blocks to Spark.
_ROWS_PER_BATCH = 10_000

# Memory estimates: per-row overhead measured in input cells, and the copies of a row needed to process it.
_ROW_OVERHEAD_CELLS, _WORKING_COPIES = 4, 16

# Task sizing: the work per task (in fits on a full shard) that justifies one task per core, the work that justifies
# several, and the maximum number of shards per task.
_LEAST_WORK = 2**-7
_AMPLE_WORK = 0.25
_MOST_SHARDS = 4
_TASKS_PER_CORE = 3

_MIXERS = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def problem_id() -> Column:
    """Hash the dataset and view names into a numeric ID, which is cheaper to shuffle."""
    return F.xxhash64(*PROBLEM).alias("problem")


@dataclass(frozen=True)
class Shards:
    """Materialized `blocks` keyed by `problem`, `shard`, `split` and `holdout`, with size statistics in `problems`.

    `work` is the total data size, measured in full shards.
    """

    blocks: DataFrame
    problems: DataFrame
    n_tasks: int
    work: float

    @classmethod
    def deal(cls, examples: DataFrame, n_fits: int = 1) -> "Shards":
        """Shard rows with the problem keys, `split`, `split_size`, `row_no`, `label`, `holdout`, `folds`, `inputs`."""
        spark = examples.sparkSession
        shards_per_cell = _WORKING_COPIES / SHARD_CELLS.read(spark)
        n_shards = F.ceil(
            F.col("split_size")
            * ((F.size("inputs") + _ROW_OVERHEAD_CELLS) * shards_per_cell)
        )
        # Replace empty inputs with a single null input so that every model falls back to the class prior.
        inputs = F.expr("IF(size(inputs) = 0, array(double(NULL)), inputs)")
        columns = {
            "problem": problem_id(),
            "shard": F.pmod(F.xxhash64("row_no"), n_shards),
            "inputs": inputs,
        }
        rows = examples.withColumns(columns).select(
            *_spark_schema(f"{_SHARED_SCHEMA}, {_OWN_SCHEMA}").names
        )
        schema = arrow_schema(_BLOCK_SCHEMA)
        payload_schema = arrow_schema(_OWN_SCHEMA)

        def to_blocks(shard: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                list(_shard_to_blocks(shard, payload_schema)), schema
            )

        blocks = materialize(
            rows.groupBy(*SHARD).applyInArrow(to_blocks, _BLOCK_SCHEMA)
        )
        problem_stats = blocks.groupBy("problem", *PROBLEM).agg(
            F.expr("max(shard) + 1 AS n_shards"),
            F.expr("max(n_inputs) AS n_inputs"),
            (
                F.expr(f"sum(n_rows * (n_inputs + {_ROW_OVERHEAD_CELLS}))")
                * shards_per_cell
            ).alias("full_shards"),
            F.expr(f"sum(IF({IS_FITTING}, n_rows, 0)) AS n_fitting"),
            F.try_divide(
                F.expr(f"sum(IF({IS_FITTING}, n_positive, 0))"),
                F.expr(f"sum(IF({IS_FITTING}, n_labelled, 0))"),
            ).alias("positive_share"),
        )
        problems, metrics = build_lookup_table_with_metrics(
            problem_stats, "coalesce(sum(full_shards), 0) AS work"
        )
        work = metrics["work"]
        cores = spark.sparkContext.defaultParallelism
        waves = min(int(work * n_fits / _AMPLE_WORK / cores), _TASKS_PER_CORE)
        n_tasks = max(
            min(cores, work * n_fits / _LEAST_WORK),
            waves * cores,
            work / _MOST_SHARDS,
            1,
        )
        return cls(blocks, problems, math.ceil(n_tasks), work)

    def for_passes(self) -> "Shards":
        """Rebind the shards to a session tuned for running the same query plan many times.

        Shard keys have no skew by construction, so adaptive query execution would only add replanning to every stage.
        Each pass materializes its result, so its shuffle files can be cleaned up as soon as it ends.
        """
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
            "spark.sql.shuffle.partitions": str(self.n_tasks),
            "spark.sql.ui.explainMode": "simple",
        }
        session = create_sibling_session(self.blocks.sparkSession, settings)
        return Shards(
            rebind_to_session(session, self.blocks),
            rebind_to_session(session, self.problems),
            self.n_tasks,
            self.work,
        )

    def adopt(self, df: DataFrame) -> DataFrame:
        return rebind_to_session(self.blocks.sparkSession, df)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition `rows` by shard with an explicit partition count, as byte size is a poor proxy for CPU cost."""
        return rows.repartition(max(self.n_tasks, math.ceil(2 * self.work)), *SHARD)

    def rows(self, blocks: DataFrame) -> DataFrame:
        """Decode `blocks` into individual rows, grouped by shard and ordered by row number within each block."""
        ddl = f"{_SHARED_SCHEMA}, {_OWN_SCHEMA}"
        schema = arrow_schema(ddl)

        def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                yield from _blocks_to_rows(block).select(schema.names).cast(
                    schema
                ).to_batches(_ROWS_PER_BATCH)

        return self.spread(blocks).sortWithinPartitions(*SHARD).mapInArrow(to_rows, ddl)

    def packed(
        self, blocks: DataFrame, to_arrays: Callable[[pa.Table], Mapping]
    ) -> DataFrame:
        """Apply `to_arrays` to each shard's rows and serialize the resulting arrays, keyed by name and number."""
        schema = arrow_schema(PACKED_SCHEMA)

        def pack_shard(shard: pa.Table) -> pa.Table:
            return pa.table(
                pack(shard, to_arrays(_blocks_to_rows(shard).sort_by("row_no"))), schema
            )

        return (
            self.spread(blocks).groupBy(*SHARD).applyInArrow(pack_shard, PACKED_SCHEMA)
        )

    @contextmanager
    def pinned(
        self, rows: DataFrame, keys: Sequence[str] = SHARD
    ) -> Iterator[DataFrame]:
        """Cache `rows` partitioned and sorted by `keys`, so that repeated passes avoid a shuffle and a sort."""
        cached = (
            rows.repartition(self.n_tasks, *keys).sortWithinPartitions(*keys).persist()
        )
        try:
            cached.count()
            yield cached
        finally:
            cached.unpersist()

    def to_all(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every `shard` of its `problem`, adding `n_shards` and `n_fitting`."""
        with_sizes = df.join(
            self.problems.select("problem", "n_shards", "n_fitting"), "problem"
        )
        return with_sizes.selectExpr(
            "*", "explode(sequence(0L, n_shards - 1)) AS shard"
        )


def _shard_to_blocks(shard: pa.Table, payload_schema: pa.Schema) -> Iterator[dict]:
    for key in (
        shard.group_by(["split", "holdout"], use_threads=False)
        .aggregate([])
        .to_pylist()
    ):
        mask = pc.and_(
            *(
                pc.is_in(shard[name], pa.array([value], shard[name].type))
                for name, value in key.items()
            )
        )
        rows = shard.filter(mask)
        sink = pa.BufferOutputStream()
        payload = (
            rows.select(payload_schema.names).cast(payload_schema).sort_by("row_no")
        )
        encodings = {
            "use_dictionary": ["inputs.list.element"],
            "column_encoding": {"row_no": "DELTA_BINARY_PACKED"},
        }
        pq.write_table(
            payload,
            sink,
            compression="zstd",
            write_statistics=False,
            store_schema=False,
            **encodings,
        )
        first_row = rows.slice(0, 1).to_pylist()[0]
        yield first_row | {
            "n_rows": len(rows),
            "n_inputs": len(first_row["inputs"]),
            "n_labelled": pc.count(rows["label"]).as_py(),
            "n_positive": pc.sum(rows["label"]).as_py(),
            "data": sink.getvalue().to_pybytes(),
        }


def _blocks_to_rows(blocks: pa.Table | pa.RecordBatch) -> pa.Table:
    tables = []
    for i, data in enumerate(blocks["data"]):
        rows = pq.ParquetFile(data.as_buffer()).read(use_threads=False)
        for name in (*SHARD, *PROBLEM, "split", "holdout"):
            rows = rows.append_column(name, pa.repeat(blocks[name][i], len(rows)))
        tables.append(rows)
    return pa.concat_tables(tables)


def wrap_row_function(compute: Callable) -> Callable:
    """Wrap `compute` for `meet` so that it receives a shard's decoded rows instead of its blocks."""
    return lambda blocks, model: compute(_blocks_to_rows(blocks), model)


def meet(
    rows: DataFrame,
    model: DataFrame,
    compute: Callable[[pa.Table, pa.Table], dict | Iterable[dict]],
    schema: str,
    keys: Sequence[str] = SHARD,
) -> DataFrame:
    """Cogroup `rows` and `model` by `keys`, and apply `compute` to each group that is present on both sides.

    `compute` returns a dict of columns or yields partial results, in which a scalar represents a constant column.
    """
    output_schema = arrow_schema(schema)

    def process_cogroup(left: pa.Table, right: pa.Table) -> pa.Table:
        result = compute(left, right) if len(left) and len(right) else []
        return pa.table(
            (
                result
                if isinstance(result, dict)
                else _concat_results(list(result), output_schema)
            ),
            output_schema,
        )

    cogrouped = rows.groupBy(*keys).cogroup(model.toDF(*model.columns).groupBy(*keys))
    return cogrouped.applyInArrow(process_cogroup, _spark_schema(schema))


def _concat_results(parts: Sequence[dict], schema: pa.Schema) -> dict:
    array_names = [
        name
        for name in schema.names
        if parts and isinstance(parts[0][name], np.ndarray)
    ]
    scalar_fields = (field for field in schema if field.name not in array_names)
    scalars = {
        field.name: pa.array([part[field.name] for part in parts], field.type)
        for field in scalar_fields
    }
    if array_names:
        part_idx = np.repeat(
            np.arange(len(parts)), [len(part[array_names[0]]) for part in parts]
        )
        scalars = {name: values.take(part_idx) for name, values in scalars.items()}
    return scalars | {
        name: np.concatenate([part[name] for part in parts]) for name in array_names
    }


@cache
def _spark_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(_spark_schema(schema))


def pack(
    rows: pa.Table,
    arrays: Mapping[tuple[str, int], np.ndarray],
    keys: Sequence[str] = SHARD,
) -> dict:
    """Serialize flat arrays into `PACKED_SCHEMA` columns, taking the key values from the shard's `rows`."""
    return {key: [rows[key][0].as_py()] * len(arrays) for key in keys} | {
        "name": [name for name, _ in arrays],
        "number": [number for _, number in arrays],
        "dtype": [array.dtype.str for array in arrays.values()],
        "data": [array.tobytes() for array in arrays.values()],
    }


def unpack(rows: pa.Table) -> dict[tuple[str, int], np.ndarray]:
    entries = zip(
        *(rows[name].to_pylist() for name in ("name", "number", "dtype")), rows["data"]
    )
    return {
        (name, number): np.frombuffer(data.as_py(), dtype)
        for name, number, dtype, data in entries
    }


def as_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list. Nulls become NaN."""
    return (
        lists.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), -1)
    )


def hash_uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Hash the integer `keys`, broadcast together, to deterministic pseudorandom numbers in (0, 1)."""
    return ((random_bits(*keys) >> 12).view(np.int64) + 0.5) / 2**52


def random_bits(*keys: np.ndarray | int) -> np.ndarray:
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = state + 1 + np.asarray(key, np.int64).view(np.uint64)
        state *= _MIXERS[0]
        state ^= state >> 32
        state *= _MIXERS[1]
        state ^= state >> 32
    return state


def is_sampled(fraction: float, states: np.ndarray, units: np.ndarray) -> np.ndarray:
    """Test `hash_uniform(*keys, unit) < fraction` for each of the `units`, where `states` is `random_bits(*keys)`.

    The first multiplication is distributed over states and units. The final xorshift only matters where the upper
    32 bits equal those of the threshold, so it uses the threshold's bits.
    """
    threshold = math.ceil(fraction * 2**52 - 0.5) << 12
    bits = ((states + 1) * _MIXERS[0])[:, None] + units.astype(np.uint64) * _MIXERS[0]
    bits ^= bits >> 32
    bits *= _MIXERS[1]
    bits ^= threshold >> 32
    return bits < threshold


def to_fixed_point(values: np.ndarray, bits: int = 20) -> np.ndarray:
    """Round values to `bits` fractional bits, so that sums do not depend on Spark's aggregation order."""
    scaled = values * 2.0**bits
    return np.multiply(np.rint(scaled, out=scaled), 2.0**-bits, out=scaled)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    result = np.tanh(margins * 0.5)
    result += 1
    result *= 0.5
    return result
