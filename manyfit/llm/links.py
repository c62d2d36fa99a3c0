"""Shared helpers for near-duplicate detection: grouping exact duplicates and clustering verified pairs.

Only one representative (`leader`) of each exact-duplicate group is compared, in tiles of bounded size. Matching pairs
stay local to their tile. For each leader, a tile outputs the number of rows linked to it and the smallest leader
reachable from it within the tile, which is enough to compute exact link counts and connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manyfit.llm.components import connected_components, label_components
from manyfit.llm.frames import Materializer

TILE_RESULT_SCHEMA = "leader long, n_links long, root long"


def group_exact_duplicates(df: DataFrame, materialize: Materializer) -> DataFrame:
    """Group ids by `fingerprint`, returning each `id` with its `n_rows` and its group's `leader` and `n_copies`.

    Rows with a null id or fingerprint are ignored. An id with multiple fingerprints uses the smallest.
    """
    valid = df.filter("id IS NOT NULL AND fingerprint IS NOT NULL")
    ids = materialize(
        valid.groupBy("id").agg(
            F.min("fingerprint").alias("fingerprint"), F.count("*").alias("n_rows")
        )
    )
    leaders = ids.groupBy("fingerprint").agg(
        F.min("id").alias("leader"), F.count("*").alias("n_copies")
    )
    return materialize(ids.join(materialize(leaders), "fingerprint"))


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of the tile's `low` and `high` blocks, and a mask that selects each pair once."""
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    return left, right, (left[:, None] < right) | (low != high)


def build_tile_result(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Compute link counts and component roots for a tile in which rows `left[i]` and `right[i]` are linked."""
    leaders = tile["leader"].to_numpy()
    n_copies = tile["n_copies"].to_numpy()
    n_links = np.bincount(left, n_copies[right], len(tile)) + np.bincount(
        right, n_copies[left], len(tile)
    )
    sorted_leaders, rank = np.unique(leaders, return_inverse=True)
    roots = sorted_leaders[label_components(len(tile), rank[left], rank[right])[rank]]
    linked = n_links > 0
    return pa.table(
        {
            "leader": leaders[linked],
            "n_links": n_links[linked].astype(np.int64),
            "root": roots[linked],
        }
    )


def with_components(
    df: DataFrame, groups: DataFrame, tile_results: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add `n_links` and `component_id`, given the `group_exact_duplicates` output and all materialized tile results."""
    components = connected_components(
        tile_results.select("leader", "root"), materialize
    ).toDF("leader", "component")
    link_counts = tile_results.groupBy("leader").agg(F.sum("n_links").alias("n_others"))
    assignments = (
        groups.join(
            materialize(link_counts.join(components, "leader", "left")),
            "leader",
            "left",
        )
        .selectExpr(
            "id",
            "n_copies - 1 + nvl(n_others, 0) AS n_links",
            "nvl(component, leader) AS component_id",
        )
        .filter("n_links > 0")
    )
    return df.join(assignments, "id", "left").withColumns(
        {
            "n_links": F.coalesce("n_links", F.lit(0)),
            "component_id": F.coalesce("component_id", "id"),
        }
    )
