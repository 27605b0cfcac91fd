"""Isolation forests: outliers take fewer random splits to isolate (Liu, Ting and Zhou, 2008)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.functions.matrix import map_matrix
from coursecast.functions.probability import random_uniform
from coursecast.models.trees import NODE_SCHEMA, Trees
from coursecast.operators.ranking import top_k_per_group
from coursecast.settings import SEED

OUTLIER = -1
INLIER = 1
OUTLIER_SCORE_THRESHOLD = 0.5


def expected_path_length(num_rows: int) -> float:
    """Return the average number of splits needed to isolate one of `num_rows` rows."""
    if num_rows <= 2:
        return float(max(num_rows - 1, 0))
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def _grow(sample: np.ndarray, tree_id: int, seed: int) -> pd.DataFrame:
    """Build one isolation tree as `NODE_SCHEMA` rows. A leaf's value is its rows' path length."""
    rng = np.random.default_rng([abs(seed), tree_id])
    max_depth = math.ceil(math.log2(max(len(sample), 2)))
    queue, nodes = [(sample, 0)], []
    while len(nodes) < len(queue):
        rows, depth = queue[len(nodes)]
        splittable_features = np.flatnonzero(np.ptp(rows, axis=0))
        split = (-1, 0.0, -1, -1)
        if len(splittable_features) and depth < max_depth:
            feature_idx = rng.choice(splittable_features)
            values = rows[:, feature_idx]
            low, high = values.min(), values.max()
            threshold = min(rng.uniform(low, high), np.nextafter(high, low))
            split = (feature_idx, threshold, len(queue), len(queue) + 1)
            queue += [
                (rows[values <= threshold], depth + 1),
                (rows[values > threshold], depth + 1),
            ]
        path_length = depth + expected_path_length(len(rows))
        nodes.append((tree_id, len(nodes), *split, path_length, float(len(rows))))
    return pd.DataFrame(nodes)


@dataclass(frozen=True)
class IsolationForest:
    """Trains isolation trees in parallel, each on a random sample of up to `sample_size` users."""

    num_trees: int = 100
    sample_size: int = 256
    seed: int = SEED

    def fit(self, df: DataFrame, features: Sequence[str]) -> FittedIsolationForest:
        num_rows = df.count()
        seed = self.seed
        feature_cols = list(features)
        if not num_rows:
            raise ValueError("there are no learners to train on")

        def build_tree(key: tuple, sample_pdf: pd.DataFrame) -> pd.DataFrame:
            return _grow(sample_pdf[feature_cols].to_numpy(float), int(key[0]), seed)

        nodes_df = (
            self.samples(df, num_rows)
            .groupBy("tree")
            .applyInPandas(build_tree, NODE_SCHEMA)
        )
        expected_length = expected_path_length(min(self.sample_size, num_rows))
        return FittedIsolationForest(
            Trees.from_nodes(nodes_df), tuple(features), expected_length
        )

    def samples(self, df: DataFrame, num_rows: int) -> DataFrame:
        """Draw each tree's sample from the `num_rows` rows of `df`, adding a `tree` column.

        A single scan downsamples the input to a pool large enough for all trees. Each tree then
        oversamples by about 2x and keeps the rows with the smallest random draws.
        """
        candidates_per_tree = 2 * self.sample_size + 100
        pool_size = min(num_rows, self.num_trees * candidates_per_tree)
        # The samples are so small that Spark would otherwise coalesce them into one partition.
        num_tasks = min(self.num_trees, df.sparkSession.sparkContext.defaultParallelism)
        candidates_df = (
            df.where(random_uniform(self.seed, "user_id") < pool_size / num_rows)
            .withColumn(
                "tree", F.explode(F.sequence(F.lit(0), F.lit(self.num_trees - 1)))
            )
            .withColumn("draw", random_uniform(self.seed, "tree", "user_id"))
            .where(F.col("draw") < candidates_per_tree / pool_size)
            .repartition(num_tasks, "tree")
        )
        return top_k_per_group(
            candidates_df, ["tree"], ["draw", "user_id"], self.sample_size
        )


@dataclass(frozen=True)
class FittedIsolationForest:
    trees: Trees
    features: tuple[str, ...]
    expected_length: float

    def score(self, df: DataFrame) -> DataFrame:
        """Add `anomaly_score` (0 to 1) and `verdict` (-1 for outliers, 1 for inliers) columns."""
        trees = self.trees
        mean_path_length = map_matrix(
            lambda x: trees.leaf_values(x).mean(1, keepdims=True), self.features
        )[0]
        normalized_length = (
            mean_path_length / self.expected_length
            if self.expected_length
            else F.lit(1.0)
        )
        prediction = F.when(
            F.col("anomaly_score") > OUTLIER_SCORE_THRESHOLD, OUTLIER
        ).otherwise(INLIER)
        scored_df = df.withColumn("anomaly_score", F.pow(2.0, -normalized_length))
        return scored_df.withColumn("verdict", prediction)
