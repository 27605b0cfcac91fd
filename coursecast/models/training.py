"""Training data with holdout and cross-validation splits, and the model interfaces."""

from __future__ import annotations

import math
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from fractions import Fraction
from typing import Protocol

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursecast.functions.matrix import to_double_array
from coursecast.functions.probability import random_sort_key
from coursecast.operators.features import get_feature_columns
from coursecast.operators.ranking import with_running_total
from coursecast.operators.tables import explode_by_conditions
from coursecast.runtime import cached, checkpoint, map_concurrently
from coursecast.schema import LABEL
from coursecast.settings import PARTITION_USERS, SEED

NUM_FOLDS = 10
HOLDOUT_FRACTION = 0.1
SPLIT_COLUMNS = ("is_holdout", "fold_no", "draw")
# Use small partitions up to the target count, then larger ones: at every tree level, each
# partition costs two tasks and shuffles statistics for all open nodes, regardless of its size.
LARGE_PARTITION_ROWS = 50_000
TARGET_NUM_PARTITIONS = 4
# Rows sorted by feature values are faster to process, so partitions can be larger.
ORDERED_PARTITION_ROWS = 64_000
# Sampling splits the users' random sort key into 2^10 range slices.
SLICE_BITS = 10
# Name of MLlib's input vector column.
FEATURES_COL = "features"


def assign_splits(
    labeled_df: DataFrame,
    seed: int = SEED,
    num_folds: int = NUM_FOLDS,
    holdout_fraction: float = HOLDOUT_FRACTION,
) -> DataFrame:
    """Add exactly stratified `is_holdout` and `fold_no` columns, and `draw` for nested subsampling.

    Each class is sorted in a seeded random order. Folds are contiguous ranges of that order,
    holdout rows are evenly spaced across it, and `draw` runs from 0 to 1 within each fold. The
    three columns are therefore independent of each other, the user IDs and the input order.
    """
    if num_folds < 2 or not 0 < holdout_fraction < 1:
        raise ValueError("need at least two folds and a holdout share between 0 and 1")
    ranked_df = with_running_total(
        labeled_df, [LABEL], [random_sort_key(seed, "user_id"), "user_id"], F.lit(1)
    )
    num_rows, num_positives = ranked_df.agg(
        F.count("*"), F.count_if(F.col(LABEL) == 1)
    ).first()
    holdout_size = math.ceil(num_rows * Fraction(str(holdout_fraction)))
    holdout_positives = round(Fraction(holdout_size * num_positives, num_rows or 1))

    quota = F.when(F.col(LABEL) == 1, holdout_positives).otherwise(
        holdout_size - holdout_positives
    )
    position = F.col("before")
    class_size = F.col("total")
    return ranked_df.select(
        *labeled_df.columns,
        (position.cast("decimal(19)") * quota % class_size < quota).alias("is_holdout"),
        F.floor(position * num_folds / class_size).cast("int").alias("fold_no"),
        (position * num_folds % class_size / class_size).alias("draw"),
    )


@dataclass(frozen=True)
class TrainingSet:
    """Labeled users with their split assignments, and the feature columns to train on."""

    rows: DataFrame
    features: tuple[str, ...]
    num_folds: int = 0
    partition_users: int = PARTITION_USERS

    @classmethod
    def prepare(
        cls,
        labeled_df: DataFrame,
        seed: int = SEED,
        num_folds: int = NUM_FOLDS,
        holdout_fraction: float = HOLDOUT_FRACTION,
        partition_users: int = PARTITION_USERS,
    ) -> TrainingSet:
        """Assign the holdout and folds. All columns except the user key and label are features."""
        assigned_df = assign_splits(labeled_df, seed, num_folds, holdout_fraction)
        training_set = cls.undivided(assigned_df, partition_users)
        return replace(
            training_set, features=get_feature_columns(labeled_df), num_folds=num_folds
        )

    @classmethod
    def undivided(
        cls, labeled_df: DataFrame, partition_users: int = PARTITION_USERS
    ) -> TrainingSet:
        """Create a training set without a holdout or folds, for a single fit."""
        if not (num_rows := labeled_df.count()):
            raise ValueError("there are no learners to train on")
        df = checkpoint(
            _repartition_deterministically(
                labeled_df, _num_partitions(num_rows, partition_users)
            )
        )
        return cls(df, get_feature_columns(labeled_df), partition_users=partition_users)

    def with_table(self, features_df: DataFrame) -> TrainingSet:
        """Replace the features, preserving each user's label and split assignments."""
        splits_df = self.rows.select("user_id", LABEL, *SPLIT_COLUMNS)
        joined_df = features_df.drop(LABEL).join(splits_df, "user_id")
        df = checkpoint(
            _repartition_deterministically(joined_df, self.rows.rdd.getNumPartitions())
        )
        return replace(self, rows=df, features=get_feature_columns(features_df))

    def class_sizes(self, subsets: Sequence[Column]) -> list[tuple[int, int]]:
        """Count the users with label 0 and label 1 that match each subset condition."""
        subsets_df = explode_by_conditions(
            self.rows, "subset_no", dict(enumerate(subsets))
        )
        sizes = {
            row[:2]: row[2]
            for row in subsets_df.groupBy("subset_no", LABEL).count().collect()
        }
        return [
            (sizes.get((i, 0), 0), sizes.get((i, 1), 0)) for i in range(len(subsets))
        ]

    def sample(self, quotas: tuple[int, int], seed: int) -> TrainingSet:
        """Take a seeded stratified sample, with `quotas` giving the sizes for labels 0 and 1.

        Selects the first users of each class in a random order. Per-slice counts locate each
        quota's cutoff, so users in later slices are never shuffled. The result is not persisted.
        """
        sort_key = _sampling_sort_key(seed)
        label = F.col(LABEL)
        sliced_df = self.rows.withColumn("_slice", _slice_id(sort_key))
        counts_df = sliced_df.where(label.isNotNull()).groupBy(LABEL, "_slice").count()
        remaining = list(quotas)
        cutoff_slices = [0, 0]
        cutoff_quotas = [0, 0]
        for class_id, slice_id, size in sorted(counts_df.collect()):
            if remaining[class_id] > 0:
                cutoff_slices[class_id], cutoff_quotas[class_id] = (
                    slice_id,
                    remaining[class_id],
                )
                remaining[class_id] -= size

        cutoff_slice = F.lit(cutoff_slices)[label]
        slice_window = Window.partitionBy(LABEL, "_slice")
        cutoff_quota = F.lit(cutoff_quotas)[label]
        sampled_df = (
            sliced_df.where((cutoff_quota > 0) & (F.col("_slice") <= cutoff_slice))
            .withColumn(
                "_place", F.row_number().over(slice_window.orderBy(sort_key, "user_id"))
            )
            .where((F.col("_slice") < cutoff_slice) | (F.col("_place") <= cutoff_quota))
            .drop("_slice", "_place")
        )
        num_partitions = _num_partitions(sum(quotas), self.partition_users)
        return replace(
            self, rows=_repartition_deterministically(sampled_df, num_partitions)
        )

    def pool(
        self, subsets: Sequence[Column], quotas: Sequence[tuple[int, int]], seed: int
    ) -> TrainingSet:
        """Checkpoint the slices needed to `sample` any of the subsets as one shared pool.

        Sampling a subset with its quotas gives the same rows from the pool as from the full set.
        """
        slice_col = _slice_id(_sampling_sort_key(seed))
        grouped = self.rows.where(F.isnotnull(LABEL)).groupBy(LABEL, slice_col)
        remaining = [list(quota) for quota in quotas]
        cutoff_slices = [-(2**SLICE_BITS)] * 2
        for class_id, slice_id, *sizes in sorted(
            grouped.agg(*map(F.count_if, subsets)).collect()
        ):
            for subset_remaining, size in zip(remaining, sizes, strict=True):
                if subset_remaining[class_id] > 0:
                    cutoff_slices[class_id] = slice_id
                    subset_remaining[class_id] -= size
        pool_df = self.rows.where(slice_col <= F.lit(cutoff_slices)[F.col(LABEL)])
        num_partitions = _num_partitions(max(map(sum, quotas)), self.partition_users)
        return replace(
            self,
            rows=checkpoint(_repartition_deterministically(pool_df, num_partitions)),
        )

    @contextmanager
    def alike_together(self, num_rows: int) -> Iterator[TrainingSet]:
        """Cache all `num_rows` rows in large partitions, each sorted by feature values.

        Adjacent rows then follow the same path through a tree, which improves CPU cache locality.
        Data that fits in a few small partitions gains little and is yielded unchanged.
        """
        if num_rows <= TARGET_NUM_PARTITIONS * self.partition_users:
            yield self
            return
        sort_cols = [f"`{name}`" for name in (*self.features, LABEL, "user_id")]
        num_partitions = math.ceil(
            num_rows / max(ORDERED_PARTITION_ROWS, self.partition_users)
        )
        repartitioned_df = self.rows.repartition(num_partitions, "user_id")
        with cached(repartitioned_df.sortWithinPartitions(sort_cols)) as sorted_df:
            yield replace(self, rows=sorted_df)

    def vectors(self) -> DataFrame:
        """Return the label and feature vector columns that MLlib expects."""
        return with_feature_vector(self.rows, self.features).select(LABEL, FEATURES_COL)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def folds(self) -> list[Column]:
        """One filter condition per fold."""
        return [F.expr(f"fold_no = {fold_no}") for fold_no in range(self.num_folds)]

    def where(self, condition: Column) -> TrainingSet:
        return replace(self, rows=self.rows.where(condition))

    def without_holdout(self) -> TrainingSet:
        return self.where(~F.col("is_holdout"))

    def using(self, features: Sequence[str]) -> TrainingSet:
        return replace(self, features=tuple(features))

    def dropping(self, *features: str) -> TrainingSet:
        return self.using([name for name in self.features if name not in features])


def _sampling_sort_key(seed: int) -> Column:
    # Hash twice so that sampling is independent of the folds, which use the first hash.
    return F.xxhash64(random_sort_key(seed, "user_id"))


def _slice_id(sort_key: Column) -> Column:
    return F.shiftright(sort_key, 64 - SLICE_BITS)


def _num_partitions(num_rows: int, partition_users: int) -> int:
    min_partitions = min(math.ceil(num_rows / partition_users), TARGET_NUM_PARTITIONS)
    return max(
        min_partitions, math.ceil(num_rows / max(LARGE_PARTITION_ROWS, partition_users))
    )


def _repartition_deterministically(df: DataFrame, num_partitions: int) -> DataFrame:
    """Partition and sort by user ID only, as MLlib sampling depends on partition and row order."""
    return df.repartition(num_partitions, "user_id").sortWithinPartitions("user_id")


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the features into MLlib's input vector column."""
    return df.withColumn(FEATURES_COL, array_to_vector(to_double_array(features)))


class Model(Protocol):
    """A fitted model."""

    features: tuple[str, ...]

    def score(self, df: DataFrame) -> DataFrame:
        """Add `p_complete`, the probability of completing the course."""

    def importances(self) -> dict[str, float]:
        """Return normalized feature importances, or an empty dict if the model has none."""


FitFn = Callable[[int], Model]


class ModelSpec(ABC):
    """Base class for model hyperparameters. Subclasses are frozen dataclasses."""

    # Whether the training data must include the holdout, which the fit then splits off itself.
    needs_holdout = False

    @abstractmethod
    def fitter(self, data: TrainingSet, subsets: Sequence[Column]) -> FitFn:
        """Return a function that takes a subset index and fits a model on the matching rows."""

    def timed_fits(
        self, data: TrainingSet, subsets: Sequence[Column]
    ) -> list[tuple[Model, float]]:
        """Fit one model per subset concurrently and return each with its fit time in seconds."""
        fit = self.fitter(data, subsets)

        def fit_with_timing(subset_index: int) -> tuple[Model, float]:
            start_time = time.perf_counter()
            return fit(subset_index), time.perf_counter() - start_time

        return map_concurrently(data.spark, fit_with_timing, range(len(subsets)))

    def fit_each(self, data: TrainingSet, subsets: Sequence[Column]) -> list[Model]:
        return [model for model, _ in self.timed_fits(data, subsets)]

    def fit(self, data: TrainingSet) -> Model:
        return self.fit_each(data, [F.lit(True)])[0]

    def unbounded(self) -> ModelSpec:
        """Return the same spec with no limit on the number of training rows."""
        return self

    def with_setting(self, name: str, value: object) -> ModelSpec:
        return replace(self, **{name: value})
