"""Distributed connected components over an edge list.

Edges point from a ``node`` to a ``parent`` with a lower ID. Two steps alternate until each
component is a star centered on its minimum node, which takes a logarithmic number of iterations in
practice (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). Edges are grouped
only by their higher endpoint, so the members of a huge star are never collected into one task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelbook.operators.joins import lookup
from panelbook.scratch import stage

Pairs = tuple[np.ndarray, np.ndarray]


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge edges into a union-find array that maps each index to its component's minimum index."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def as_stars(left: np.ndarray, right: np.ndarray) -> Pairs:
    """Reduce edges to a spanning forest that links each node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        union_roots(
            np.arange(len(nodes)), endpoints[: len(left)], endpoints[len(left) :]
        )
    ]
    return nodes[roots < nodes], roots[roots < nodes]


def build_group_edges(
    pairs_df: DataFrame,
    edge_func: Callable[[np.ndarray, np.ndarray], Pairs],
    chunk_rows: int = 1 << 17,
) -> DataFrame:
    """Group two long columns by the first and build edges with ``edge_func``.

    ``edge_func`` receives chunks that are sorted by key and never split a group.
    """

    def build_edge_batch(chunk: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(list(edge_func(*chunk)), names=["node", "parent"])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [column.to_numpy() for column in batch.columns]]
            )
            if buffer.shape[1] >= chunk_rows:
                last_group_start = np.searchsorted(buffer[0], buffer[0, -1])
                yield build_edge_batch(buffer[:, :last_group_start])
                buffer = buffer[:, last_group_start:]
        yield build_edge_batch(buffer)

    partition_key = pairs_df.columns[0]
    partitioned_df = pairs_df.repartition(partition_key).sortWithinPartitions(
        partition_key
    )
    return partitioned_df.mapInArrow(process_partition, "node long, parent long")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return every ``node`` that has an edge, with its component's minimum node as ``root``.

    Each iteration is checkpointed to shared storage, so losing an executor only requires
    recomputing the current one.
    """
    while True:
        edges_df = stage(edges_df, "links")
        endpoints_df = edges_df.select(
            F.explode(F.array("node", "parent")).alias("node"), "parent"
        )
        # In a star, each member has exactly one parent and the center's only parent is itself.
        is_converged = F.min("parent") == F.max("parent")
        nodes_df = endpoints_df.groupBy("node").agg(
            F.min("parent").alias("root"), is_converged.alias("settled")
        )
        nodes_df = stage(nodes_df, "nodes")
        if nodes_df.filter(~F.col("settled")).isEmpty():
            return nodes_df.drop("settled")
        grandparents_df = nodes_df.select(F.col("node").alias("parent"), "root")
        compressed_df = lookup(edges_df, grandparents_df, ["parent"]).select(
            "node", "root"
        )
        edges_df = build_group_edges(compressed_df, as_stars)
