"""Jobs that order logs, filter them to time windows, and measure the impact of windowing."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions.actions import is_submission
from coursecast.functions.clock import SECONDS_PER_DAY
from coursecast.operators import leakage, logs, periods
from coursecast.operators.tables import explode_variants, fill_missing_keys
from coursecast.operators.windows import with_elapsed, within_span
from coursecast.plans.course import Course
from coursecast.runtime import run_concurrently
from coursecast.schema import LOG_COLUMNS, SPLIT, SPLITS, TRAIN
from coursecast.settings import DEFAULT_SETTINGS, Settings
from coursecast.sources.files import write_report
from coursecast.sources.folders import resolve_output_folder
from coursecast.sources.logs import read_log, read_logs, write_logs

logger = logging.getLogger(__name__)


def unified_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge training events and submissions into one numbered timeline per learner."""
    return logs.build_timeline(read_log(spark, data_dir, TRAIN)).select(
        "user_id",
        "row_no",
        "step_id",
        "timestamp",
        "action",
        "source",
        "elapsed_seconds",
    )


def shared_window_cut(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Filter all four logs to each learner's window, which starts at their first action of any type.

    Writes the four filtered logs in their input layout, and `users_without_events`: the learners whose
    events all occur after their window.
    """
    folder = resolve_output_folder(spark, output_dir, "shared_window_cut")
    course = Course.both_splits(spark, data_dir, settings).for_many_passes()
    first_event_delay = F.col("first_event") - F.col("min_timestamp")
    no_events_df = course.starts.table.where(
        first_event_delay > settings.window_days * SECONDS_PER_DAY
    ).select(SPLIT, "user_id", "min_timestamp", "first_event")
    num_without_events, _ = run_concurrently(
        spark,
        lambda: write_report(no_events_df, f"{folder}/users_without_events").count(),
        lambda: write_logs(course.window, folder),
    )
    if num_without_events:
        logger.warning(
            "%d learners lose all events; see %s/users_without_events",
            num_without_events,
            folder,
        )
    return read_logs(spark, folder).select(SPLIT, "source", *LOG_COLUMNS)


def offset_window_cut(
    spark: SparkSession,
    data_dir: str,
    spans: Sequence[tuple[int, int]] = ((0, 48), (24, 24)),
) -> DataFrame:
    """Filter training submissions to (offset, length) spans, in hours from each learner's first submission."""
    submissions_df = with_elapsed(
        read_log(spark, data_dir, TRAIN).where(is_submission())
    )
    exploded_spans = explode_variants(
        *[{"offset_hours": start, "length_hours": hours} for start, hours in spans]
    )
    return (
        submissions_df.select(exploded_spans, *LOG_COLUMNS, "elapsed_seconds")
        .where(within_span(F.col("offset_hours"), F.col("length_hours")))
        .drop("elapsed_seconds")
        .withColumnRenamed("action", "submission_status")
    )


def assign_periods(
    spark: SparkSession,
    data_dir: str,
    period_hours: int = 24,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Assign each window row to a period, both by fixed duration and by the observed time range."""
    window_df = Course.both_splits(spark, data_dir, settings).for_many_passes().window
    return periods.assign_periods(
        window_df.drop("source"), period_hours, settings.window_hours
    )


def first_and_last_actions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the first and last actions in each training learner's observation window."""
    return logs.get_first_and_last_rows(
        Course.training(spark, data_dir, settings).window
    )


def user_coverage_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the learners that each time filter would drop."""
    log_df = Course.both_splits(spark, data_dir, settings).timed
    return leakage.find_dropped_learners(log_df, settings.window_days)


def leakage_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the future submissions that a separate submission window would leak."""
    log_df = Course.both_splits(spark, data_dir, settings).timed
    counts_df = leakage.count_leaked_submissions(log_df, settings.window_days)
    return fill_missing_keys(
        counts_df, zip(SPLITS), f"{SPLIT} string", zeros=counts_df.columns[1:]
    )


def late_starters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List training learners whose first submission is after their window, with completion labels."""
    course = Course.training(spark, data_dir, settings)
    return course.labelled(
        leakage.find_late_submitters(course.starts.table, settings.window_days)
    )


def window_length_sweep(
    spark: SparkSession,
    data_dir: str,
    max_days: int = 7,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report data coverage and predictive power for each window length up to `max_days`."""
    course = Course.training(spark, data_dir, settings)
    return leakage.sweep_window_lengths(
        course.timed, course.finishers, range(1, max_days + 1)
    )
