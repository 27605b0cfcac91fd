"""Jobs that profile learner activity and produce chart data for exploratory analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coursecast.operators import activity, distributions, periods
from coursecast.operators.features import summarize_user_activity
from coursecast.operators.tables import training_rows
from coursecast.plans.course import Course, union_views
from coursecast.schema import SPLIT, TRAIN
from coursecast.settings import DEFAULT_SETTINGS, Settings
from coursecast.sources.logs import read_log

PERIOD_LENGTHS = (1, 6, 12, 24)


def burst_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find learners with many actions in the same second, which suggests incorrect timestamps."""
    return activity.find_burst_users(
        Course.both_splits(spark, data_dir, settings).window
    )


def user_footprints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count rows, distinct timestamps and distinct steps in each learner's observation window."""
    return activity.compute_user_activity_stats(
        Course.both_splits(spark, data_dir, settings).window
    )


def approx_user_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the full training log for activity bursts using approximate distinct counts."""
    return activity.approx_user_activity_stats(read_log(spark, data_dir, TRAIN))


def period_activity_report(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = PERIOD_LENGTHS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report peak activity, idle periods and outliers for each period length."""
    window_df = Course.both_splits(spark, data_dir, settings).window
    return periods.period_report(window_df, lengths, settings.window_hours)


def busiest_periods(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = PERIOD_LENGTHS,
    k: int = 10,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List the busiest periods of each length as candidates for outlier review."""
    window_df = Course.both_splits(spark, data_dir, settings).window
    period_counts_df = periods.count_actions_per_period(
        window_df, lengths, settings.window_hours
    )
    return periods.find_busiest_periods(period_counts_df.where("num_actions > 0"), k)


def build_leaderboards_by_view(course: Course) -> DataFrame:
    """Build leaderboards for the full training log and both splits' observation windows."""
    full_train_df = summarize_user_activity(training_rows(course.log))
    return activity.build_leaderboards(
        union_views(full_train_df, summarize_user_activity(course.window)),
        ["view_name"],
    )


def user_leaderboards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the most extreme learners by several metrics to identify staff and crawlers."""
    return build_leaderboards_by_view(Course.both_splits(spark, data_dir, settings))


def biweekly_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count new learners' actions per two-week period, which shows the spike at course launch."""
    return activity.count_biweekly_actions(
        Course.both_splits(spark, data_dir, settings).window
    )


def activity_box_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute box plot statistics per split for correct answers, burst rate and daily activity."""
    window_df = Course.both_splits(spark, data_dir, settings).window
    metrics_df = activity.compute_activity_metrics(
        window_df, ["correct", "aps", "day_actions"]
    )
    return distributions.compute_box_plot_stats(metrics_df, [SPLIT, "metric"])


def activity_histograms(
    spark: SparkSession,
    data_dir: str,
    bins: int = 50,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute histograms and densities of training learners' burst rate and daily activity."""
    window_df = Course.training(spark, data_dir, settings).window
    metrics_df = activity.compute_activity_metrics(window_df, ["aps", "day_actions"])
    return distributions.compute_histogram(metrics_df, ["metric"], bins)
