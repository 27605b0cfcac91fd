"""Ranks and running totals over groups of any size.

A window function sorts each group in a single task, which does not scale to groups such as "all
learners with label 0". These operators range-partition the groups and combine the partial results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursecast.runtime import checkpoint

Ordering = Sequence[Column | str]


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, weight: Column
) -> DataFrame:
    """Add `before`, the sum of `weight` over the group's preceding rows, and `total`, the group sum.

    `order_by` must uniquely order the rows of each group, and `group_cols` must contain no nulls.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumns(
            {"_range": F.spark_partition_id(), "_weight": weight}
        )
    )
    range_key = [*group_cols, "_range"]
    local_before, local_total = _running_and_total_sums(range_key, order_by)
    num_ranges = (partitioned.agg(F.max("_range")).first()[0] or 0) + 1
    if num_ranges <= 1:
        return partitioned.select(
            *df.columns, local_before.alias("before"), local_total.alias("total")
        )

    # Only the first and last group in a range can span other ranges, so the offsets table has
    # at most two rows per shuffle partition.
    range_offset, group_total = _running_and_total_sums(group_cols, ["_range"])
    offsets = (
        partitioned.groupBy(*range_key)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *range_key,
            range_offset.alias("_earlier"),
            (group_total - F.col("_weight")).alias("_outside"),
        )
        .where(F.col("_outside") != 0)
    )
    # Assign one range per task; hash partitioning would give some tasks several and others none.
    repartitioned = partitioned.repartitionById(num_ranges, "_range")
    return repartitioned.join(F.broadcast(offsets), range_key, "left").select(
        *df.columns,
        (local_before + F.zeroifnull("_earlier")).alias("before"),
        (local_total + F.zeroifnull("_outside")).alias("total"),
    )


def _running_and_total_sums(
    group_cols: Sequence[str], order_by: Ordering
) -> tuple[Column, Column]:
    """Return window sums of `_weight` over the preceding rows and over the whole group."""
    window_spec = Window.partitionBy(*group_cols).orderBy(*order_by)
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum("_weight").over(running_window) - F.col("_weight"), F.sum(
        "_weight"
    ).over(full_window)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    running_counts = with_running_total(df, group_cols, order_by, F.lit(1))
    return running_counts.select(*df.columns, (F.col("before") + 1).alias(output_col))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their 1-based rank in the `place` column.

    Spark applies the limit in every task before the shuffle, so this scales to large groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= k)
