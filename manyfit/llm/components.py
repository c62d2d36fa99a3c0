"""Distributed connected components for graphs of any size.

Each edge points from a node to a smaller one, its parent. Two steps alternate until the graph is a star forest: each
edge is redirected to its parent's smallest parent, and each task contracts its local edges into stars. These are the
large-star and small-star steps of Kiveris et al. (2014), with the latter extended by a local union-find. Neither step
adds edges or requires collecting a whole component, or all children of a node, in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manyfit.llm.arrays import from_list_array, parent_indices
from manyfit.llm.frames import Materializer

# Each task contracts its edges in chunks of about this size.
_BATCH_BYTES = 2**24


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Return each `node` with its `component`, the smallest node reachable from it. That root node itself is omitted.

    `edges` must have two columns, both numeric or both strings. Self-loops, duplicate edges and edges with a null
    endpoint are ignored.
    """
    edges = edges.toDF("node", "parent").filter("node != parent")
    schema = edges.schema.toNullable()
    edges = edges.select("node", F.array("parent").alias("parents")).mapInArrow(
        _contract_partition, schema
    )
    while True:
        # After a contraction, a node has at most one parent per chunk.
        adjacency = edges.groupBy("node").agg(F.collect_set("parent").alias("parents"))
        edges = materializer(adjacency.mapInArrow(_contract_partition, schema))
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        grandparents = materializer(
            edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges = edges.join(grandparents, "parent", "left").selectExpr(
            "node", "nvl(grandparent, parent) AS parent"
        )


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each zero-indexed node with the smallest node in its component, given edges `(left[i], right[i])`."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count_if("is_child").alias("n_parents"), F.count("*").alias("n_edges")
    )
    return degrees.filter("n_parents > 0 AND n_edges > 1").count() == 0


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered_batch.nbytes for buffered_batch in buffer) >= _BATCH_BYTES:
            yield _contract_to_stars(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _contract_to_stars(pa.Table.from_batches(buffer))


def _contract_to_stars(adjacency: pa.Table) -> pa.RecordBatch:
    children = adjacency["node"].combine_chunks()
    parents, offsets = from_list_array(adjacency["parents"])
    nodes = pc.unique(pa.concat_arrays([children, parents])).sort()
    left = pc.index_in(children, nodes).to_numpy()[parent_indices(offsets)]
    right = pc.index_in(parents, nodes).to_numpy()
    roots = label_components(len(nodes), left, right)
    return pa.record_batch({"node": nodes, "parent": nodes.take(roots)}).filter(
        roots != np.arange(len(nodes))
    )
