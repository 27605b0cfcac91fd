"""Activity profiling to detect logging bursts, staff accounts, crawlers and spikes in new users."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursecast.functions.actions import action_counts, is_action
from coursecast.functions.clock import biweekly_bin_end, utc_epoch_day
from coursecast.operators.distributions import compute_quantiles
from coursecast.operators.joins import LookupTable
from coursecast.operators.ranking import with_row_number, top_k_per_group
from coursecast.operators.tables import explode_variants
from coursecast.operators.windows import within_days
from coursecast.runtime import checkpoint
from coursecast.schema import ACTIONS, SUBMISSION_STATUSES, learner_key, split_key

# Two or three rows per second are normal: opening a page logs `discovered`, `viewed` and `passed`.
MAX_NORMAL_ACTIONS_PER_SECOND = 3
LEADERBOARD_SIZES = {
    "correct": 10,
    "viewed": 10,
    "started_attempt": 10,
    "passive_viewed": 10,
    "num_days": 20,
    "num_actions": 20,
}
# 2^13 HyperLogLog registers give a standard error near 1%; small sets stay in sparse mode.
SKETCH_PRECISION = 13


def compute_user_activity_stats(log_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute per-user row, distinct timestamp and step counts, and `aps` (rows/active second)."""
    # Two distinct counts in one aggregation would make Spark triple the rows.
    key_cols = learner_key(log_df)
    activity_df = log_df.groupBy(*key_cols).agg(
        F.count("*").alias("num_actions"),
        F.count_distinct("timestamp").alias("num_timestamps"),
        *extra_aggs,
    )
    steps_df = log_df.groupBy(*key_cols).agg(
        F.count_distinct("step_id").alias("num_steps")
    )
    leading_cols = [*key_cols, "num_actions", "num_timestamps", "num_steps"]
    aps = (F.col("num_actions") / F.col("num_timestamps")).alias("aps")
    # Repartition the per-user rows so the two sides' hash tables are not built in the same task.
    # Both sides have the same users; a left join lets Spark prune it when `num_steps` is unused.
    joined_df = (
        activity_df.dropna(subset=key_cols)
        .repartition(*key_cols)
        .join(steps_df.repartition(*key_cols), key_cols, "left")
    )
    return joined_df.select(
        *leading_cols, *activity_df.drop(*leading_cols).columns, aps
    )


def approx_user_activity_stats(log_df: DataFrame) -> DataFrame:
    """Approximate `compute_user_activity_stats` using HyperLogLog sketches.

    Shuffles at most a few kilobytes per user and Spark task.
    """

    def estimate_distinct_count(column: str) -> Column:
        estimate = F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_PRECISION))
        return F.least(estimate, F.count("*"))

    counts_df = log_df.groupBy(*learner_key(log_df)).agg(
        F.count("*").alias("num_actions"),
        estimate_distinct_count("timestamp").alias("approx_timestamps"),
        estimate_distinct_count("step_id").alias("approx_steps"),
    )
    return counts_df.withColumn(
        "approx_aps", F.col("num_actions") / F.col("approx_timestamps")
    )


def find_burst_users(
    log_df: DataFrame, threshold: float = MAX_NORMAL_ACTIONS_PER_SECOND
) -> DataFrame:
    """Rank users with more than `threshold` rows per active second, adding the p99 of all users."""
    group_cols = [*split_key(log_df), "metric"]
    stats_df = checkpoint(
        compute_user_activity_stats(log_df).withColumn("metric", F.lit("aps"))
    )
    p99_lookup = LookupTable(
        compute_quantiles(
            stats_df.withColumn("value", F.col("aps")), group_cols, {"aps_p99": 0.99}
        ),
        group_cols,
    )
    bursts_df = with_row_number(
        stats_df.where(F.col("aps") > threshold),
        group_cols,
        [F.desc("aps"), "user_id"],
        "place",
    )
    return p99_lookup.attach(bursts_df).select(
        *learner_key(log_df),
        "place",
        "num_actions",
        "num_timestamps",
        "num_steps",
        "aps",
        "aps_p99",
    )


def compute_activity_metrics(window_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the requested metrics in long format (`metric`, `value`) for distribution plots.

    `correct` and `aps` have one value per user. `day_actions` has two: the row counts for the
    first day and for the rest of the window.
    """
    first_day_count = F.count_if(within_days(1)).alias("first_day")
    stats_df = compute_user_activity_stats(
        window_df, first_day_count, *action_counts(SUBMISSION_STATUSES)
    )
    metric_exprs = {
        "correct": [F.col("correct")],
        "aps": [F.col("aps")],
        "day_actions": [F.col("first_day"), F.col("num_actions") - F.col("first_day")],
    }
    variants = [
        {"metric": name, "value": expr.cast("double")}
        for name in metrics
        for expr in metric_exprs[name]
    ]
    return stats_df.select(*split_key(window_df), explode_variants(*variants))


def build_leaderboards(
    summary_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the top users for each metric in `LEADERBOARD_SIZES`, with that metric's p99.

    `summary_df` is the output of `summarize_user_activity`. `passive_viewed` ranks users with no
    submissions by view count.
    """
    leaderboard_keys = [*group_cols, "metric"]
    passive_views = F.when(F.col("correct") + F.col("wrong") == 0, F.col("viewed"))
    variants = [
        {"metric": metric, "value": F.col(metric), "length": size}
        for metric, size in LEADERBOARD_SIZES.items()
    ]
    metrics_df = (
        checkpoint(summary_df)
        .withColumn("passive_viewed", passive_views)
        .select(*group_cols, "user_id", explode_variants(*variants))
        .where(F.col("value").isNotNull())
    )
    top_df = top_k_per_group(
        metrics_df,
        leaderboard_keys,
        [F.desc("value"), "user_id"],
        max(LEADERBOARD_SIZES.values()),
    )
    return (
        top_df.where(F.col("place") <= F.col("length"))
        .join(
            compute_quantiles(metrics_df, leaderboard_keys, {"amount_p99": 0.99}),
            leaderboard_keys,
        )
        .select(
            *leaderboard_keys,
            "place",
            "user_id",
            F.col("value").alias("amount"),
            "amount_p99",
        )
    )


def count_biweekly_actions(log_df: DataFrame) -> DataFrame:
    """Count rows per known action and two-week bin (labeled by last Sunday), zero-filling gaps."""
    # The window functions below run over days and bins, whose count does not grow with log volume.
    daily_df = (
        log_df.where(is_action(*ACTIONS))
        .groupBy("action", utc_epoch_day().alias("day"))
        .count()
    )
    action_window = Window.partitionBy("action")
    bins_df = (
        daily_df.withColumn(
            "end", biweekly_bin_end(F.col("day"), F.min("day").over(action_window))
        )
        .groupBy("action", "end")
        .agg(F.sum("count").alias("count"))
        .withColumn("gap_end", F.lead("end").over(action_window.orderBy("end")) - 14)
    )
    filled_bin_ends = F.sequence("end", F.coalesce("gap_end", "end"), F.lit(14))
    return bins_df.withColumn("day", F.explode(filled_bin_ends)).select(
        "action",
        F.date_from_unix_date(F.col("day").cast("int")).alias("bin_end"),
        F.when(F.col("day") == F.col("end"), F.col("count"))
        .otherwise(0)
        .alias("num_rows"),
    )
