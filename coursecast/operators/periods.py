"""Activity time series: each learner's observation window divided into fixed-length periods."""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.functions.actions import action_counts, is_action, row_total
from coursecast.functions.clock import (
    SECONDS_PER_HOUR,
    count_periods,
    period_label,
    period_index,
)
from coursecast.operators.distributions import (
    WHISKER_IQR_MULTIPLIER,
    compute_distribution,
    frequency_where,
    with_quartiles,
)
from coursecast.operators.ranking import top_k_per_group
from coursecast.operators.tables import explode_variants
from coursecast.operators.windows import within_span
from coursecast.runtime import checkpoint, stash
from coursecast.schema import ACTIONS, SPLIT, TRAIN, learner_key, split_key
from coursecast.settings import DEFAULT_SETTINGS


def _period_no(period_hours: Column | int) -> Column:
    return period_index(F.col("elapsed_seconds"), period_hours * SECONDS_PER_HOUR)


def assign_periods(
    timed: DataFrame,
    period_hours: int = 24,
    window_hours: int = DEFAULT_SETTINGS.window_hours,
) -> DataFrame:
    """Filter a timed log to the observation window and add two period labels to each row.

    `fixed_period` uses bins of `period_hours`. `observed_period` divides the split's maximum elapsed
    time within the window into equal bins, so the two agree only if a row falls at the window's end.
    """
    num_periods = count_periods(period_hours, window_hours)
    windowed_log = timed.where(within_span(0, window_hours))
    split_col = F.col(SPLIT) if split_key(timed) else F.lit(TRAIN)
    observed_duration = F.lit(window_hours * SECONDS_PER_HOUR)
    for split_name, max_elapsed in (
        windowed_log.groupBy(split_col).agg(F.max("elapsed_seconds")).collect()
    ):
        observed_duration = F.when(split_col == split_name, max_elapsed).otherwise(
            observed_duration
        )
    observed_period_no = period_index(
        F.col("elapsed_seconds") * num_periods, observed_duration
    )
    return windowed_log.select(
        *timed.columns,
        period_label(_period_no(period_hours), period_hours).alias("fixed_period"),
        period_label(observed_period_no, period_hours).alias("observed_period"),
    )


def period_action_counts(
    timed: DataFrame,
    period_hours: int = 24,
    window_hours: int = DEFAULT_SETTINGS.window_hours,
    totals_only: bool = False,
) -> DataFrame:
    """Pivot action counts to one row per learner, e.g. `h0_24_viewed` and the total `h0_24_actions`."""
    key_cols = learner_key(timed)
    num_periods = count_periods(period_hours, window_hours)
    period_counts = (
        timed.where(within_span(0, window_hours))
        .groupBy(*key_cols, _period_no(period_hours).alias("period_no"))
        .agg(*action_counts())
        .withColumn("actions", row_total())
    )
    pivot_cols = {
        f"h{period_no * period_hours}_{(period_no + 1) * period_hours}_{name}": (
            period_no,
            name,
        )
        for period_no in range(num_periods)
        for name in (["actions"] if totals_only else [*ACTIONS, "actions"])
    }
    return period_counts.groupBy(*key_cols).agg(
        *[
            F.sum(
                F.when(F.col("period_no") == period_no, F.col(name)).otherwise(0)
            ).alias(output_col)
            for output_col, (period_no, name) in pivot_cols.items()
        ]
    )


def count_actions_per_period(
    timed: DataFrame, lengths: Sequence[int], window_hours: int
) -> DataFrame:
    """Count actions of the six known types per learner, `period_hours` and non-empty `period_no`.

    The log is aggregated once, at the greatest common divisor of `lengths`. Period 0 is always
    present because it contains the learner's first row.
    """
    for hours in lengths:
        count_periods(hours, window_hours)
    key_cols = learner_key(timed)
    grain_hours = gcd(*lengths)
    slot_counts = (
        timed.where(within_span(0, window_hours))
        .groupBy(*key_cols, _period_no(grain_hours).alias("slot"))
        .agg(F.count_if(is_action(*ACTIONS)).alias("num_actions"))
    )
    periods = [
        {
            "period_hours": hours,
            "period_no": (F.col("slot") / (hours // grain_hours)).cast("int"),
        }
        for hours in lengths
    ]
    return (
        slot_counts.select(*key_cols, "num_actions", explode_variants(*periods))
        .groupBy(*key_cols, "period_hours", "period_no")
        .agg(F.sum("num_actions").alias("num_actions"))
    )


def _num_periods(window_hours: int) -> Column:
    return (window_hours / F.col("period_hours")).cast("int")


def period_panel(
    timed: DataFrame,
    lengths: Sequence[int] = (24,),
    window_hours: int = DEFAULT_SETTINGS.window_hours,
) -> DataFrame:
    """Return one row per learner, period length and period, with idle periods zero-filled."""
    key_cols = [*learner_key(timed), "period_hours"]
    # A learner's map has at most one entry per hour of the window.
    counts_map = F.map_from_entries(
        F.collect_list(F.struct("period_no", "num_actions"))
    )
    period_counts = count_actions_per_period(timed, lengths, window_hours)
    series = period_counts.groupBy(*key_cols).agg(counts_map.alias("counts"))
    all_periods = F.explode(F.sequence(F.lit(0), _num_periods(window_hours) - 1))
    return series.withColumn("period_no", all_periods).select(
        *key_cols,
        "period_no",
        period_label(F.col("period_no"), F.col("period_hours")).alias("period_label"),
        F.zeroifnull(F.try_element_at("counts", "period_no")).alias("num_actions"),
    )


def find_busiest_periods(period_counts: DataFrame, k: int) -> DataFrame:
    """Return the `k` busiest `count_actions_per_period` rows per split and length, ranked by `place`."""
    group_cols = [*split_key(period_counts), "period_hours"]
    top_periods = top_k_per_group(
        period_counts, group_cols, [F.desc("num_actions"), "user_id", "period_no"], k
    )
    return top_periods.select(
        *group_cols, "place", "user_id", "period_no", "num_actions"
    )


def period_report(
    timed: DataFrame,
    lengths: Sequence[int],
    window_hours: int = DEFAULT_SETTINGS.window_hours,
) -> DataFrame:
    """Report the peak period and the shares of idle and outlier periods for each period length.

    Most periods are idle, so the outlier threshold is measured from the median rather than the
    third quartile. Idle periods are counted without generating a row for each.
    """
    group_cols = [*split_key(timed), "period_hours"]
    period_counts = stash(count_actions_per_period(timed, lengths, window_hours))

    # To count idle periods, add the total once per learner (at period 0) and subtract 1 per non-empty period.
    idle_delta = (
        F.when(F.col("period_no") == 0, _num_periods(window_hours)).otherwise(0) - 1
    )
    weighted_values = period_counts.select(
        *group_cols,
        explode_variants(
            {"value": F.col("num_actions"), "cells": 1},
            {"value": 0, "cells": idle_delta},
        ),
    )
    outlier_threshold = F.col("median") + WHISKER_IQR_MULTIPLIER * (
        F.col("q3") - F.col("q1")
    )
    distribution_stats = (
        with_quartiles(
            compute_distribution(weighted_values, group_cols, weight="cells"),
            group_cols,
        )
        .groupBy(*group_cols)
        .agg(
            (frequency_where(F.col("value") == 0) / F.max("total")).alias("zero_share"),
            F.max("median").alias("median_actions"),
            (
                frequency_where(F.col("value") > outlier_threshold) / F.max("total")
            ).alias("outlier_share"),
        )
    )
    return _summarize_peak_periods(timed, period_counts, group_cols).join(
        distribution_stats, group_cols
    )


def _summarize_peak_periods(
    timed: DataFrame, period_counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the peak period for each split and period length, with its distinct step count."""
    peak_periods = checkpoint(find_busiest_periods(period_counts, 1))
    # Collect the few users with a peak period so that the log is filtered before any shuffle.
    return (
        timed.where(
            F.col("user_id").isin(*{row.user_id for row in peak_periods.collect()})
        )
        .join(F.broadcast(peak_periods), learner_key(timed))
        .where(_period_no(F.col("period_hours")) == F.col("period_no"))
        .groupBy(
            *group_cols,
            F.col("num_actions").alias("record_actions"),
            F.col("user_id").alias("record_user_id"),
            F.col("period_no").alias("record_period_no"),
        )
        .agg(F.count_distinct("step_id").alias("record_steps"))
    )
