"""Skew-aware joins for data where one learner, step or value accounts for a large share of the rows."""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.runtime import checkpoint, stash, stash_in_buckets
from coursecast.settings import BROADCAST_ROWS, HOT_KEY_ROWS, TASK_ROWS

MAX_HOT_KEYS = 10_000
# Above this many partitions, Spark has to buffer and sort rows to write a shuffle.
MAX_STREAMED_PARTITIONS = 200

FilterFn = Callable[[DataFrame], DataFrame]


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Estimate a partition count from the row count, as logs compress too well to size by bytes.

    The result exceeds `MAX_STREAMED_PARTITIONS` only if `spark.sql.shuffle.partitions` does.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    estimated = min(
        math.ceil(num_rows / TASK_ROWS.get(spark)),
        max(configured, MAX_STREAMED_PARTITIONS),
    )
    return max(estimated, min(configured, spark.sparkContext.defaultParallelism))


def find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], load: str = "count"
) -> DataFrame:
    """Return keys with too many rows for one task, capped at `MAX_HOT_KEYS` for safe broadcasting.

    A key excluded by the cap holds less than 1 / `MAX_HOT_KEYS` of the rows. It is processed
    as a regular key, so the cap never changes a result.
    """
    hot_keys = key_counts.where(
        F.col(load) >= HOT_KEY_ROWS.get(key_counts.sparkSession)
    )
    return checkpoint(
        hot_keys.orderBy(F.desc(load), *keys).limit(MAX_HOT_KEYS).select(*keys)
    )


class LookupTable:
    """A narrow table with one row per key, checkpointed once and joined to much larger tables.

    Args:
        table: the lookup data.
        keys: the join key columns.
        load: a column with each key's row count in the larger table, used to avoid recounting.

    Attributes:
        has_gathered: whether the last materialized `attach_and_cut` result is bucketed by key.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], load: str | None = None
    ) -> None:
        self.table = checkpoint(table)
        self.size = self.table.count()
        self.keys = list(keys)
        self.load = load
        self.has_gathered = False

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast, so that joining it needs no shuffle."""
        return self.size <= BROADCAST_ROWS.get(self.table.sparkSession)

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Add the lookup columns to `rows` with an inner or left join.

        A small lookup table is broadcast in full. Otherwise only the entries for hot keys are
        broadcast, so their rows avoid the shuffle, and the remaining rows use a shuffle join.
        """
        if self.is_small:
            return rows.join(F.broadcast(self._entries), self.keys, how)
        if (hot_keys := self._hot_keys(rows)) is None:
            return self._shuffled(rows, how)
        shuffled = self._shuffled(rows.join(hot_keys, self.keys, "left_anti"), how)
        return shuffled.unionByName(self._in_place(rows, hot_keys, how))

    def attach_and_cut(
        self,
        rows: DataFrame,
        filter_fn: FilterFn,
        store: bool = False,
        fill_defaults: FilterFn | None = None,
    ) -> DataFrame:
        """Compute `filter_fn(attach(rows))` for a row-wise filter that preserves the schema.

        The most frequent keys are filtered before the shuffle to reduce its size. If each of them
        then fits in one task, their remaining rows are shuffled with the other keys, and grouping
        the result by key needs no further shuffle.

        With `store`, the result is materialized for reuse, preserving any partitioning by key.
        `fill_defaults` fills in missing lookup values so that the filter retains every row that
        could pass it. Frequent and regular keys can then be read in a single scan.
        """
        filtered, is_colocated = self._cut(rows, filter_fn, fill_defaults)
        if not store:
            return filtered
        self.has_gathered = is_colocated
        return (
            stash_in_buckets(filtered, self.keys, self._num_tasks)
            if is_colocated
            else stash(filtered)
        )

    def _cut(
        self, rows: DataFrame, filter_fn: FilterFn, fill_defaults: FilterFn | None
    ) -> tuple[DataFrame, bool]:
        """Return the joined, filtered rows and whether they are partitioned by key."""
        if self.is_small or not self.load:
            return filter_fn(self.attach(rows)), False
        if (frequent_keys := self._busiest_keys(rows)) is None:
            return filter_fn(self._shuffled(rows)), True
        regular_rows = rows.join(frequent_keys, self.keys, "left_anti")
        filtered_frequent_rows = filter_fn(self._in_place(rows, frequent_keys))
        if not self._leaves_keys_small(rows, filter_fn):
            return (
                filter_fn(self._shuffled(regular_rows)).unionByName(
                    filtered_frequent_rows
                ),
                False,
            )
        if fill_defaults is None:
            return (
                filter_fn(
                    self._shuffled(
                        regular_rows.unionByName(
                            filtered_frequent_rows.select(rows.columns)
                        )
                    )
                ),
                True,
            )
        prefiltered = filter_fn(
            fill_defaults(rows.join(self._entries_of(frequent_keys), self.keys, "left"))
        )
        return filter_fn(self._shuffled(prefiltered.select(rows.columns))), True

    def _leaves_keys_small(self, rows: DataFrame, filter_fn: FilterFn) -> bool:
        """Check whether each key fits in one task after filtering. Only oversized keys are recounted."""
        row_limit = max(
            HOT_KEY_ROWS.get(rows.sparkSession), self._total_load // self._num_tasks
        )
        if all(row_count < row_limit for row_count, _ in self._keys_by_load):
            return True
        oversized = self.table.where(F.col(self.load) >= row_limit).drop(self.load)
        # Oversized keys cannot outnumber tasks, and collecting them enables predicate pushdown.
        key_filter = F.col(self.keys[0]).isin(
            [key for (key,) in oversized.select(self.keys[0]).collect()]
        )
        key_counts = (
            filter_fn(rows.where(key_filter).join(F.broadcast(oversized), self.keys))
            .groupBy(self.keys)
            .count()
        )
        return key_counts.where(F.col("count") >= row_limit).isEmpty()

    @property
    def _entries(self) -> DataFrame:
        return self.table.drop(self.load) if self.load else self.table

    @cached_property
    def _keys_by_load(self) -> list[tuple[int, int]]:
        """Descending (row count, number of keys) pairs. A billion rows yield at most 45,000 pairs."""
        return sorted(
            self.table.groupBy(self.load).agg(F.count("*")).collect(), reverse=True
        )

    @property
    def _total_load(self) -> int:
        return sum(row_count * num_keys for row_count, num_keys in self._keys_by_load)

    @property
    def _num_tasks(self) -> int:
        """The shuffle partition count, large enough for each lookup partition to fit in memory."""
        spark = self.table.sparkSession
        return max(
            estimate_num_partitions(spark, self._total_load),
            self.size // TASK_ROWS.get(spark),
        )

    def _hot_keys(self, rows: DataFrame) -> DataFrame | None:
        key_counts = self.table if self.load else rows.groupBy(*self.keys).count()
        hot_keys = find_hot_keys(key_counts, self.keys, self.load or "count")
        return None if hot_keys.isEmpty() else F.broadcast(hot_keys)

    def _busiest_keys(self, rows: DataFrame) -> DataFrame | None:
        """Return the most frequent keys that fit the broadcast limit, or at least the hot keys."""
        broadcast_budget = BROADCAST_ROWS.get(rows.sparkSession)
        for row_count, num_keys in self._keys_by_load:
            if (broadcast_budget := broadcast_budget - num_keys) < 0:
                if row_count < HOT_KEY_ROWS.get(rows.sparkSession):
                    return F.broadcast(
                        self.table.where(F.col(self.load) > row_count).select(self.keys)
                    )
                break
        return self._hot_keys(rows)

    def _entries_of(self, hot_keys: DataFrame) -> DataFrame:
        return F.broadcast(self._entries.join(hot_keys, self.keys, "left_semi"))

    def _in_place(
        self, rows: DataFrame, hot_keys: DataFrame, how: str = "inner"
    ) -> DataFrame:
        hot_rows = (
            rows if how == "inner" else rows.join(hot_keys, self.keys, "left_semi")
        )
        return hot_rows.join(self._entries_of(hot_keys), self.keys, how)

    def _shuffled(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table, using a shuffle hash join to avoid a sort when row counts are known."""
        if not self.load:
            return rows.join(self._entries, self.keys, how)
        entries = self._entries.repartition(self._num_tasks, *self.keys).hint(
            "shuffle_hash"
        )
        return rows.repartition(self._num_tasks, *self.keys).join(
            entries, self.keys, how
        )


def exclude_users(table: DataFrame, *exclusion_lists: DataFrame) -> DataFrame:
    """Remove the listed users from a per-learner table. Duplicate or unknown IDs have no effect."""
    remaining = table
    for ids in exclusion_lists:
        remaining = remaining.join(ids.select("user_id"), "user_id", "left_anti")
    return remaining.select(table.columns)


def flag_users(table: DataFrame, ids: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether the learner appears in `ids`."""
    flagged_users = ids.select("user_id").distinct().withColumn(flag_col, F.lit(True))
    joined = table.join(flagged_users, "user_id", "left")
    return joined.select(*table.columns, F.col(flag_col).isNotNull().alias(flag_col))
