"""Distributed connected components for graphs that may not fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.llm.workers import batch_by_size
from coursecast.operators.joins import LookupTable
from coursecast.runtime import checkpoint

EDGE_SCHEMA = "node long, parent long"


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each `left` and `right` pair, labelling every component with its smallest index."""
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def build_star_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    """Return an edge from every non-root node to the root of its component."""
    is_non_root = labels != np.arange(len(labels))
    return pa.record_batch(
        {"node": nodes[is_non_root], "parent": nodes[labels[is_non_root]]}
    )


def connected_components(
    edges: DataFrame, edges_per_batch: int = 1_000_000
) -> DataFrame:
    """Return every non-root `node` with its `root`, given edges between `node` and `parent`.

    A component's root is its smallest node. Each iteration halves path lengths: a node's edge to
    its smallest parent is redirected to its grandparent, and its other edges are reassigned to that
    parent. Tasks also contract their local edges in batches of `edges_per_batch`, which eliminates
    most iterations.
    """
    node, parent, min_parent, grandparent = (
        F.col(name) for name in ("node", "parent", "best", "above")
    )
    while True:
        edges = checkpoint(
            _contract_local_components(edges.distinct(), edges_per_batch)
        )
        parents = LookupTable(
            edges.groupBy("node").agg(F.min("parent").alias("best")), ["node"]
        )
        by_parent = (
            parents.attach(edges)
            .select(parent, node, min_parent)
            .toDF("node", "child", "own")
        )
        joined = parents.attach(by_parent, "left").toDF(
            "parent", "node", "best", "above"
        )
        if not joined.where((parent != min_parent) | grandparent.isNotNull()).count():
            return parents.table.toDF("node", "root")
        edges = joined.select(
            F.when(parent == min_parent, node).otherwise(min_parent).alias("node"),
            F.coalesce(grandparent, parent).alias("parent"),
        )


def _contract_local_components(edges: DataFrame, edges_per_batch: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_group in batch_by_size(batches, len, edges_per_batch):
            table = pa.Table.from_batches(batch_group)
            endpoints = np.concatenate(
                [table["node"].to_numpy(), table["parent"].to_numpy()]
            )
            nodes, indices = np.unique(endpoints, return_inverse=True)
            yield build_star_edges(
                nodes, merge_labels(np.arange(len(nodes)), *np.split(indices, 2))
            )

    return edges.mapInArrow(contract_partition, EDGE_SCHEMA)
