"""Near-duplicate vector detection using a pivot-permutation index.

Similar vectors rank a set of reference points (pivots) in nearly the same order by distance. Each vector is
encoded as a permutation of its nearest pivots and added to the inverted lists of the first few. Vectors in the
same list become candidate pairs if their permutations share enough pivots, and candidates are verified by exact
cosine similarity. There are no false positives; a true match is missed only if the index does not retrieve it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manyfit.llm.arrays import (
    from_list_array,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from manyfit.llm.frames import scratch_tables
from manyfit.llm.links import (
    TILE_RESULT_SCHEMA,
    group_exact_duplicates,
    build_tile_result,
    split_tile,
    with_components,
)
from manyfit.operators.partitioning import build_lookup_table
from manyfit.storage import materialize

_VALID_VECTOR_CONDITION = "forall(vector, x -> nvl(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)"
_INVERTED_LIST_KEY = ["label", "n_dimensions", "pivot"]
_ROWS_PER_MATMUL = 256


@dataclass(frozen=True)
class PivotIndex:
    """Index configuration. Increasing `lists` or decreasing `min_shared` improves recall at a higher cost.

    Pivots are a seeded sample of the distinct vectors. The sample size grows with the square root of the vector
    count, up to `max_pivots`. Each permutation holds `nearest` pivots, and the vector is indexed under the first
    `lists` of them. Inverted lists with more than `block_rows` vectors are split into blocks, and each pair of
    blocks (a tile) is one unit of work.
    """

    max_pivots: int = 16_384
    nearest: int = 16
    lists: int = 6
    min_shared: int = 4
    block_rows: int = 1_024
    seed: int = 0


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = "label",
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Link rows that have the same `within` value and an `embedding` cosine similarity of at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (number of other directly linked ids), `component_id`
    (smallest id in the connected component) and `kept` (whether `vec_id` equals `component_id`). Other columns are
    ignored, and empty input produces empty output.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite element, or has a null
    `within` value. Vectors of different dimensions are never linked to each other. Rows with the same id are treated
    as one item, represented by one of their vectors, and get the same result. A row with a null id has no links and
    a null `component_id`.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    label = F.col(within) if within else F.lit(0)
    fingerprint = F.struct(
        *(
            F.xxhash64(F.lit(field), "label", "vector").alias(field)
            for field in ("high", "low")
        )
    )
    items = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        label.alias("label"),
        F.col("embedding").alias("vector"),
    ).withColumn(
        "fingerprint",
        F.when(
            F.col("label").isNotNull() & F.expr(_VALID_VECTOR_CONDITION), fingerprint
        ),
    )

    with scratch_tables(vectors.sparkSession, "vector-dedup") as checkpoint:
        fingerprints = checkpoint(items.select("id", "fingerprint"))
        duplicate_groups = group_exact_duplicates(fingerprints, checkpoint)
        representatives = items.join(
            duplicate_groups.filter("id = leader"), ["id", "fingerprint"]
        ).dropDuplicates(["id", "fingerprint"])
        representatives = checkpoint(
            representatives.select("leader", "n_copies", "label", "vector")
        )
        encoded = checkpoint(
            _with_pivot_permutation(
                representatives,
                _choose_pivots(representatives, threshold, index),
                index.nearest,
            )
        )
        tile_results = checkpoint(_search_inverted_lists(encoded, threshold, index))
        components = with_components(
            fingerprints, duplicate_groups, tile_results, checkpoint
        )
        return materialize(
            components.selectExpr(
                "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
            )
        )


def _choose_pivots(
    representatives: DataFrame, threshold: float, index: PivotIndex
) -> np.ndarray:
    """Sample pivots separated by more than twice the angle corresponding to `threshold`.

    Without this spacing, a large cluster of near-duplicates would supply many pivots, which its members would rank
    inconsistently.
    """
    sample_size = min(
        index.max_pivots, index.lists * math.isqrt(representatives.count())
    )
    sample = (
        representatives.orderBy(F.xxhash64("leader", F.lit(index.seed)))
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    candidates = _normalize_vectors(sample["vector"]).astype(np.float32)
    pivots, n_pivots = np.empty_like(candidates), 0
    for candidate in candidates:
        if (pivots[:n_pivots] @ candidate < 2 * threshold**2 - 1).all():
            pivots[n_pivots] = candidate
            n_pivots += 1
    return pivots[:n_pivots]


def _with_pivot_permutation(
    representatives: DataFrame, pivots: np.ndarray, n_nearest: int
) -> DataFrame:
    """Add a `permutation` column with the indices of each vector's nearest pivots, nearest first."""
    k = min(n_nearest, len(pivots))

    def add_permutations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_MATMUL):
                chunk = batch.slice(start, _ROWS_PER_MATMUL)
                unit_vectors = _normalize_vectors(chunk["vector"]).astype(np.float32)[
                    :, : pivots.shape[1]
                ]
                distances = -unit_vectors @ pivots[:, : unit_vectors.shape[1]].T
                top_k = np.argpartition(distances, k - 1)[:, :k]
                sorted_top_k = np.take_along_axis(
                    top_k, np.take_along_axis(distances, top_k, 1).argsort(), 1
                )
                permutations = to_list_array(
                    sorted_top_k.ravel().astype(np.int32), k * np.arange(len(chunk) + 1)
                )
                yield chunk.append_column("permutation", permutations)

    return representatives.mapInArrow(
        add_permutations, f"{representatives.schema.toDDL()}, permutation array<int>"
    )


def _search_inverted_lists(
    encoded: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    postings = encoded.withColumn("n_dimensions", F.size("vector")).withColumn(
        "pivot", F.explode(F.slice("permutation", 1, index.lists))
    )
    block_counts = postings.groupBy(*_INVERTED_LIST_KEY).agg(
        F.ceil(F.count("*") / index.block_rows).alias("n_blocks")
    )
    tiles = (
        postings.join(
            build_lookup_table(block_counts.filter("n_blocks > 1")),
            _INVERTED_LIST_KEY,
            "left",
        )
        .fillna({"n_blocks": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(leader), n_blocks) AS block",
            "explode(sequence(0, n_blocks - 1)) AS other",
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("n_blocks", "other")
    )
    return tiles.groupBy(*_INVERTED_LIST_KEY, "low", "high").applyInArrow(
        lambda tile: _search_tile(tile, threshold, index), TILE_RESULT_SCHEMA
    )


def _search_tile(tile: pa.Table, threshold: float, index: PivotIndex) -> pa.Table:
    left, right, candidates = split_tile(tile)
    permutations = (
        from_list_array(tile["permutation"])[0].to_numpy().reshape(len(tile), -1)
    )
    pivots, col_indices = np.unique(permutations, return_inverse=True)

    def count_shared_pivots(prefix_length: int, pivot_range: slice) -> np.ndarray:
        indicators = np.zeros((len(tile), len(pivots)), np.float32)
        np.put_along_axis(
            indicators,
            col_indices.reshape(permutations.shape)[:, :prefix_length],
            1,
            axis=1,
        )
        return indicators[left, pivot_range] @ indicators[right, pivot_range].T

    candidates &= count_shared_pivots(index.nearest, slice(None)) >= min(
        index.min_shared, permutations.shape[1]
    )
    # Deduplicate pairs that appear in several inverted lists: keep each only in the list of its lowest shared pivot.
    candidates &= (
        count_shared_pivots(
            index.lists, slice(np.searchsorted(pivots, tile["pivot"][0].as_py()))
        )
        == 0
    )

    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    left, right, unit_vectors = (
        left[left_mask],
        right[right_mask],
        _normalize_vectors(tile["vector"]),
    )
    left_idx, right_idx = np.nonzero(
        candidates[left_mask][:, right_mask]
        & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
    )
    return build_tile_result(tile, left[left_idx], right[right_idx])


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the L2-normalized vectors in double precision, zero-padded to the largest dimension."""
    values, offsets = from_list_array(vectors)
    matrix = np.zeros((len(vectors), np.diff(offsets).max(initial=1)))
    matrix[parent_indices(offsets), concat_ranges(0, np.diff(offsets))] = (
        values.to_numpy()
    )
    # Scaling by a power of two is exact and prevents overflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
