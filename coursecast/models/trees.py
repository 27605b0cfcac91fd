"""Fitted trees as flat arrays, for feature attributions and scores that MLlib does not provide."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.runtime import new_scratch_path

NODE_SCHEMA = (
    "tree int, node int, feature int, threshold double, left int, right int, "
    "value double, weight double"
)
# The subset of MLlib's saved tree ensemble schema that this module reads.
SAVED_ENSEMBLE_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurityStats: array<double>, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>
    >
"""
# Matches a split or a leaf in an MLlib ensemble's debug string, which lists nodes depth first.
_DEBUG_STRING_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Trees:
    """Parallel arrays with one entry per node, ordered by tree. Hyperparameters bound the size.

    A row goes `left` if its `feature` is at most `threshold`. A leaf's child indices point to
    itself. `weight` is the training weight that reached a node, and `gain` is the impurity
    decrease at its split; both are 0 when unknown.
    """

    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    weight: np.ndarray
    gain: np.ndarray

    @classmethod
    def from_nodes(cls, nodes_df: DataFrame) -> Trees:
        """Build from `NODE_SCHEMA` rows. Node IDs start at 0 per tree; leaves have child ID -1."""
        table = nodes_df.toArrow().sort_by(
            [("tree", "ascending"), ("node", "ascending")]
        )
        columns = {name: table[name].to_numpy() for name in table.column_names}
        node_indices = np.arange(len(table))
        root_indices = node_indices - columns.pop("node")
        is_leaf = columns["left"] < 0
        for side in ("left", "right"):
            columns[side] = np.where(
                is_leaf, node_indices, root_indices + columns[side]
            )
        columns["feature"] = np.where(is_leaf, 0, columns["feature"])
        columns["gain"] = np.where(is_leaf, 0.0, columns.get("gain", 0.0))
        return cls(**columns)

    @classmethod
    def from_mllib(cls, spark: SparkSession, ensemble: MLWritable) -> Trees:
        """Build from a regression tree ensemble by saving it and reading back its nodes."""
        path = new_scratch_path(spark, "ensemble")
        ensemble.write().session(spark).save(path)
        saved_df = spark.read.schema(SAVED_ENSEMBLE_SCHEMA).parquet(f"{path}/data")
        column_exprs = {
            "tree": "treeID",
            "node": "nodeData.id",
            "feature": "nodeData.split.featureIndex",
            "threshold": "get(nodeData.split.leftCategoriesOrThreshold, 0)",
            "left": "nodeData.leftChild",
            "right": "nodeData.rightChild",
            "value": "nodeData.prediction",
            "weight": "nodeData.impurityStats[0]",
            "gain": "nodeData.gain",
        }
        return cls.from_nodes(
            saved_df.select(
                [F.expr(expr).alias(name) for name, expr in column_exprs.items()]
            )
        )

    @classmethod
    def from_description(cls, debug_string: str) -> Trees:
        """Parse splits and leaf values from an ensemble's `toDebugString`, without a Spark job."""
        nodes = []
        right = []
        parent_stack = []
        tree_id = 0
        for i, (feature, threshold, value) in enumerate(
            _DEBUG_STRING_NODE_PATTERN.findall(debug_string)
        ):
            right.append(i)
            if feature:
                nodes.append((tree_id, int(feature), float(threshold), i + 1, 0.0))
                parent_stack.append(i)
                continue
            nodes.append((tree_id, 0, 0.0, i, float(value)))
            if parent_stack:
                right[parent_stack.pop()] = i + 1
            else:
                tree_id += 1
        *splits, values = map(np.array, zip(*nodes, strict=True))
        return cls(
            *splits, np.array(right), values, np.zeros(len(nodes)), np.zeros(len(nodes))
        )

    @property
    def roots(self) -> np.ndarray:
        return np.flatnonzero(np.diff(self.tree, prepend=-1))

    @property
    def is_leaf(self) -> np.ndarray:
        return self.left == self.right

    def first(self, num_trees: int) -> Trees:
        return Trees(*[column[self.tree < num_trees] for column in astuple(self)])

    def with_values(self, values: np.ndarray) -> Trees:
        return replace(self, value=values)

    def leaf_values(self, matrix: np.ndarray) -> np.ndarray:
        """Return each tree's leaf value for each row of a feature matrix."""
        node_indices = np.tile(self.roots, (len(matrix), 1))
        is_leaf = self.is_leaf
        while not is_leaf[node_indices].all():
            node_indices = self._one_level_down(matrix, node_indices)
        return self.value[node_indices]

    def totals_at(self, depths: Sequence[int], matrix: np.ndarray) -> np.ndarray:
        """Return each row's summed tree predictions, with the trees truncated at each depth."""
        node_indices = np.tile(self.roots, (len(matrix), 1))
        totals = []
        for _ in range(max(depths) + 1):
            totals.append(self.value[node_indices].sum(1))
            node_indices = self._one_level_down(matrix, node_indices)
        return np.array(totals)[list(depths)].T

    def _one_level_down(
        self, matrix: np.ndarray, node_indices: np.ndarray
    ) -> np.ndarray:
        goes_left = (
            np.take_along_axis(matrix, self.feature[node_indices], 1)
            <= self.threshold[node_indices]
        )
        return np.where(goes_left, self.left[node_indices], self.right[node_indices])
