"""Observation windows: the time range of a log that is available to a model.

Elapsed time is measured per learner. `with_elapsed` adds it to a log to produce a *timed log*, so
each window is a simple filter. Window bounds are inclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.functions.actions import is_submission
from coursecast.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from coursecast.operators.joins import LookupTable
from coursecast.operators.tables import is_training_row
from coursecast.schema import learner_key, user_first_key
from coursecast.settings import WINDOW_DAYS


def get_learner_starts(log: DataFrame) -> LookupTable:
    """Compute `min_timestamp`, `first_event`, `first_submission` and `num_rows` per learner."""
    start_times_df = log.groupBy(*learner_key(log)).agg(
        F.min("timestamp").alias("min_timestamp"),
        F.min(F.when(~is_submission(), F.col("timestamp"))).alias("first_event"),
        F.min(F.when(is_submission(), F.col("timestamp"))).alias("first_submission"),
        F.count("*").alias("num_rows"),
    )
    return LookupTable(start_times_df, user_first_key(log), load="num_rows")


def with_elapsed(log: DataFrame, start_times: LookupTable | None = None) -> DataFrame:
    """Add `elapsed_seconds` since the learner's first row, and their `first_submission` time."""
    return _select_timed_columns(
        log, (start_times or get_learner_starts(log)).attach(log)
    )


def filter_log_to_window(
    log: DataFrame,
    start_times: LookupTable,
    window_filter: Callable[[DataFrame, int], DataFrame],
    days: int,
    store: bool = False,
) -> DataFrame:
    """Add elapsed time and filter the log to a window measured from each learner's start times.

    If this requires a shuffle, later aggregations by learner reuse its partitioning.
    """

    def apply_window(anchored: DataFrame) -> DataFrame:
        return window_filter(_select_timed_columns(log, anchored), days)

    return start_times.attach_and_cut(
        log, apply_window, store, _fill_missing_start_times
    )


def _fill_missing_start_times(anchored: DataFrame) -> DataFrame:
    start_time_cols = ("min_timestamp", "first_submission")
    return anchored.withColumns(
        {name: F.coalesce(name, "timestamp") for name in start_time_cols}
    )


def _select_timed_columns(log: DataFrame, anchored: DataFrame) -> DataFrame:
    elapsed = F.col("timestamp") - F.col("min_timestamp")
    return anchored.select(
        *log.columns, elapsed.alias("elapsed_seconds"), "first_submission"
    )


def within_days(days: int = WINDOW_DAYS) -> Column:
    """Return a predicate matching timed log rows in the learner's first `days` days."""
    return F.col("elapsed_seconds") <= days * SECONDS_PER_DAY


def within_span(offset_hours: Column | int, length_hours: Column | int) -> Column:
    """Return a predicate matching timed log rows in the `length_hours` after `offset_hours`."""
    end_hours = offset_hours + length_hours
    return F.col("elapsed_seconds").between(
        offset_hours * SECONDS_PER_HOUR, end_hours * SECONDS_PER_HOUR
    )


def shared_window(timed: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Filter both logs to one leakage-safe window, starting at the first action of any kind."""
    return timed.where(within_days(days)).drop("first_submission")


def within_days_of_first_submission(days: int = WINDOW_DAYS) -> Column:
    """Return a predicate matching timed log rows at most `days` days after the first submission."""
    return F.col("timestamp") - F.col("first_submission") <= days * SECONDS_PER_DAY


def per_source_window(timed: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Filter to a superset of the shared window that intentionally allows look-ahead leakage.

    Training submissions use a separate window starting at the learner's first submission, and
    scoring submissions are not filtered. Events use the shared window.
    """
    in_submission_window = within_days_of_first_submission(days) | ~is_training_row(
        timed
    )
    in_window = F.when(is_submission(), in_submission_window).otherwise(
        within_days(days)
    )
    return timed.where(in_window).drop("first_submission")
