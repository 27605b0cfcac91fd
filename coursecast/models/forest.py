"""Class-balanced random forests."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions.matrix import map_matrix
from coursecast.models.training import (
    FEATURES_COL,
    FitFn,
    ModelSpec,
    TrainingSet,
    with_feature_vector,
)
from coursecast.models.trees import Trees
from coursecast.operators.tables import create_local_df
from coursecast.runtime import cached
from coursecast.schema import LABEL, PROBABILITY
from coursecast.settings import SEED
from coursecast.sources.folders import publishing

MAX_MLLIB_TREE_DEPTH = 30
# Deeper trees are too large to send to every task at every level. For those, MLlib caches each
# row's current node ID instead, and checkpoints that cache every few levels to truncate its lineage.
DEEPEST_SHIPPED_TREE = 8
CHECKPOINT_INTERVAL = 5
# Multiples of this sum exactly in floating point, so a fit is independent of task completion order.
WEIGHT_STEP = 2**-10
# Expected fraction of distinct rows in a bootstrap sample.
TREE_SUBSAMPLING_RATE = 1 - 1 / math.e
FEATURE_LIST_SCHEMA = "features array<string>"


class _Ensemble(RandomForestRegressionModel):
    # PySpark 4.1 populates this cached property for every new model, costing ~50 JVM calls per tree.
    trees = None


class _Regressor(RandomForestRegressor):
    def _create_model(self, java_model: object) -> _Ensemble:
        return _Ensemble(java_model)


def balanced_class_weight(class_sizes: tuple[int, int]) -> Column:
    """Return a `weight` column that gives both classes the same total weight."""
    weight_steps = [
        round(sum(class_sizes) / (2 * max(size, 1)) / WEIGHT_STEP)
        for size in class_sizes
    ]
    return F.expr(
        f"if({LABEL} = 0, {weight_steps[0]}, {weight_steps[1]}) * {WEIGHT_STEP}D AS weight"
    )


@dataclass(frozen=True)
class Forest(ModelSpec):
    """A random forest that considers sqrt(number of features) features at each split.

    Each tree samples rows without replacement, matching the number of distinct rows in a bootstrap
    sample. MLlib counts bootstrap duplicates towards leaf size, which would allow leaves with fewer
    distinct rows than the minimum.

    The forest is trained as a regressor on the 0/1 label, where variance selects the same splits
    as Gini impurity and a leaf's mean is its probability. MLlib's classifier would merge sibling
    leaves that predict the same class, losing the ranking that ROC-AUC measures.

    Attributes:
        max_depth: Maximum tree depth. None grows until the leaves are pure or too small to split.
        min_leaf: Minimum number of sampled rows per leaf.
        min_split: Minimum number of sampled rows to split a node, enforced by requiring half as
            many in each child.
        max_users: Maximum number of labelled users to train on. Larger inputs are downsampled
            with a seeded, stratified sample. This bounds model size; all users are still scored.
            None disables the limit.
    """

    num_trees: int = 100
    max_depth: int | None = None
    min_leaf: int = 10
    min_split: int = 2
    max_users: int | None = 200_000
    seed: int = SEED

    def fitter(self, data: TrainingSet, subsets: Sequence[Column]) -> FitFn:
        class_sizes = data.class_sizes(subsets)
        quotas = list(map(self._quotas, class_sizes))
        sampled_subsets = {
            i: (subsets[i], quota)
            for i, quota in enumerate(quotas)
            if quota != class_sizes[i]
        }
        pool = data
        if len(sampled_subsets) > 1:
            pool = data.pool(*zip(*sampled_subsets.values(), strict=True), self.seed)

        def fit_subset(subset_idx: int) -> FittedForest:
            if subset_idx not in sampled_subsets:
                return self._grow(
                    data.where(subsets[subset_idx]),
                    class_sizes[subset_idx],
                    self.seed + subset_idx,
                )
            sample = pool.where(subsets[subset_idx]).sample(
                quotas[subset_idx], self.seed
            )
            with cached(sample.rows):
                return self._grow(sample, quotas[subset_idx], self.seed + subset_idx)

        return fit_subset

    def learners(self, data: TrainingSet) -> TrainingSet:
        """Return the rows that `fit` trains on, downsampled if they exceed `max_users`."""
        (class_sizes,) = data.class_sizes([F.lit(True)])
        quotas = self._quotas(class_sizes)
        return data if quotas == class_sizes else data.sample(quotas, self.seed)

    def _quotas(self, class_sizes: tuple[int, int]) -> tuple[int, int]:
        if self.max_users is None or sum(class_sizes) <= self.max_users:
            return class_sizes
        num_positives = round(self.max_users * class_sizes[1] / sum(class_sizes))
        return self.max_users - num_positives, num_positives

    def _grow(
        self, data: TrainingSet, class_sizes: tuple[int, int], seed: int
    ) -> FittedForest:
        max_depth = MAX_MLLIB_TREE_DEPTH if self.max_depth is None else self.max_depth
        is_deep = max_depth > DEEPEST_SHIPPED_TREE
        estimator = _Regressor(
            labelCol=LABEL,
            weightCol="weight",
            predictionCol=PROBABILITY,
            numTrees=self.num_trees,
            maxDepth=max_depth,
            cacheNodeIds=is_deep,
            checkpointInterval=CHECKPOINT_INTERVAL,
            minInstancesPerNode=max(self.min_leaf, math.ceil(self.min_split / 2)),
            bootstrap=False,
            subsamplingRate=TREE_SUBSAMPLING_RATE,
            featureSubsetStrategy=str(math.isqrt(len(data.features))),
            seed=seed,
        )
        with (
            data.alike_together(sum(class_sizes)) if is_deep else nullcontext(data)
        ) as train_data:
            weighted_df = train_data.vectors().select(
                "*", balanced_class_weight(class_sizes)
            )
            return FittedForest(estimator.fit(weighted_df), data.features)

    def unbounded(self) -> Forest:
        return replace(self, max_users=None)


@dataclass(frozen=True)
class FittedForest:
    ensemble: RandomForestRegressionModel
    features: tuple[str, ...]

    def score(self, df: DataFrame) -> DataFrame:
        return self.ensemble.transform(with_feature_vector(df, self.features)).drop(
            FEATURES_COL
        )

    def importances(self) -> dict[str, float]:
        feature_importances = self.ensemble.featureImportances.toArray().tolist()
        return dict(zip(self.features, feature_importances, strict=True))

    def additive_trees(self, spark: SparkSession) -> Trees:
        """Return the trees, scaled so that a row's leaf values sum to its predicted probability."""
        trees = Trees.from_mllib(spark, self.ensemble)
        return trees.with_values(trees.value / len(trees.roots))

    def at_depths(self, spark: SparkSession, depths: Sequence[int]) -> Column:
        """Return an array column of probabilities from the forest truncated at each depth."""
        return map_matrix(
            partial(self.additive_trees(spark).totals_at, depths), self.features
        )

    def save(self, spark: SparkSession, path: str) -> None:
        with publishing(spark, path) as staging_dir:
            self.ensemble.write().session(spark).save(f"{staging_dir}/ensemble")
            feature_names_df = create_local_df(
                spark, [(self.features,)], FEATURE_LIST_SCHEMA
            )
            feature_names_df.write.json(f"{staging_dir}/features")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedForest:
        ensemble = (
            RandomForestRegressionModel.read().session(spark).load(f"{path}/ensemble")
        )
        feature_names = (
            spark.read.json(f"{path}/features", FEATURE_LIST_SCHEMA).first().features
        )
        return cls(ensemble, tuple(feature_names))
