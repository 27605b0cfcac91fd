"""The unified log: events and submissions in one table, distinguished by the `source` column."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursecast.functions.actions import is_event, is_submission
from coursecast.operators.joins import find_hot_keys
from coursecast.operators.ranking import with_row_number
from coursecast.operators.tables import union_with_tag
from coursecast.runtime import stash
from coursecast.schema import (
    EVENT,
    LOG_COLUMNS,
    SUBMISSION,
    learner_key,
    user_first_key,
)

TIMELINE_ORDER = ("timestamp", "action", "step_id", "source")


def union_logs(events: DataFrame, submissions: DataFrame) -> DataFrame:
    """Union all events and submissions, using `submission_status` as a submission's `action`."""
    renamed_submissions = submissions.withColumnRenamed("submission_status", "action")
    return union_with_tag(
        "source",
        {
            EVENT: events.select(*LOG_COLUMNS),
            SUBMISSION: renamed_submissions.select(*LOG_COLUMNS),
        },
    )


def is_complete() -> Column:
    """Return a predicate for log rows without nulls. Unlike `dropna`, it is pushed down to Parquet."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in LOG_COLUMNS))


def build_unified_log(events: DataFrame, submissions: DataFrame) -> DataFrame:
    """Build the base log for analysis, dropping rows with nulls but keeping duplicates and unknown actions."""
    return union_logs(events, submissions).where(is_complete())


def build_submission_log(submissions: DataFrame) -> DataFrame:
    """Build a unified log from submissions only."""
    complete_rows = submissions.withColumnRenamed("submission_status", "action").where(
        is_complete()
    )
    return complete_rows.select(F.lit(SUBMISSION).alias("source"), *LOG_COLUMNS)


def split_unified_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a unified log into events and submissions, each with its input schema."""
    status = F.col("action").alias("submission_status")
    return (
        log.where(is_event()).select("step_id", "timestamp", "user_id", "action"),
        log.where(is_submission()).select("step_id", "timestamp", status, "user_id"),
    )


def build_timeline(log: DataFrame) -> DataFrame:
    """Add each learner's chronological `row_no` and the `elapsed_seconds` since their first row.

    Regular learners need one shuffle and a window function. Hot keys, which are too large for one
    task, are sorted across multiple partitions.
    """
    key_cols = learner_key(log)
    hot_keys = find_hot_keys(log.groupBy(*key_cols).count(), key_cols)
    if hot_keys.isEmpty():
        return _build_regular_timelines(log)
    regular_timelines = _build_regular_timelines(
        log.join(F.broadcast(hot_keys), key_cols, "left_anti")
    )
    return regular_timelines.unionByName(
        _build_hot_key_timelines(log.join(F.broadcast(hot_keys), key_cols, "left_semi"))
    )


def _build_regular_timelines(log: DataFrame) -> DataFrame:
    learner_window = (
        Window.partitionBy(*learner_key(log))
        .orderBy(*TIMELINE_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return log.select(
        "*",
        F.row_number().over(learner_window).cast("long").alias("row_no"),
        (F.col("timestamp") - F.min("timestamp").over(learner_window)).alias(
            "elapsed_seconds"
        ),
    )


def _build_hot_key_timelines(hot_rows: DataFrame) -> DataFrame:
    key_cols = learner_key(hot_rows)
    # Materialize a unique row ID so that even duplicate rows can be spread across range partitions.
    rows_with_id = stash(
        hot_rows.withColumn("_serial", F.monotonically_increasing_id())
    )
    start_times = rows_with_id.groupBy(*key_cols).agg(
        F.min("timestamp").alias("_start")
    )
    numbered = with_row_number(
        rows_with_id, key_cols, [*TIMELINE_ORDER, "_serial"], "row_no"
    )
    return numbered.join(F.broadcast(start_times), key_cols).select(
        *hot_rows.columns,
        "row_no",
        (F.col("timestamp") - F.col("_start")).alias("elapsed_seconds"),
    )


def get_first_and_last_rows(log: DataFrame) -> DataFrame:
    """Return the step, action and timestamp of each learner's first row, last row and last submission.

    Ties are broken by the smallest action, then step. Selecting a whole row requires a sort, so the
    log is first hash-aggregated to the time range of each action on each step.
    """
    key_cols = learner_key(log)
    tie_breakers = ["action", "step_id"]
    time_ranges = log.groupBy(*key_cols, "source", *tie_breakers).agg(
        F.min("timestamp").alias("since"), F.max("timestamp").alias("until")
    )
    earliest = F.struct(F.col("since").alias("timestamp"), *tie_breakers)
    latest = F.struct(
        F.bitwise_not("until"), *tie_breakers, F.col("until").alias("timestamp")
    )
    boundary_rows = time_ranges.groupBy(*user_first_key(log)).agg(
        F.min(earliest).alias("first"),
        F.min(latest).alias("last"),
        F.min(F.when(is_submission(), latest)).alias("last_sub"),
    )
    flattened_cols = [
        F.col(struct_col)[field].alias(f"{struct_col}_{field}")
        for struct_col in ("first", "last", "last_sub")
        for field in ("step_id", "action", "timestamp")
    ]
    return boundary_rows.select(*key_cols, *flattened_cols).withColumnRenamed(
        "last_sub_action", "last_sub_status"
    )


def last_steps(log: DataFrame) -> DataFrame:
    """Return the step IDs of each learner's last row and last submission."""
    return get_first_and_last_rows(log).select(
        *learner_key(log), "last_step_id", "last_sub_step_id"
    )


def filter_latest_timestamps(log: DataFrame) -> DataFrame:
    """Keep the rows at the timestamp of each learner's last row or last submission, without sorting.

    The result has the same `last_steps` as the full log. The input should be bucketed by learner
    to avoid a full shuffle.
    """
    key_cols = learner_key(log)
    timestamp = F.col("timestamp")
    latest_timestamps = log.groupBy(*key_cols).agg(
        F.max(timestamp).alias("_last"),
        F.max(F.when(is_submission(), timestamp)).alias("_last_sub"),
    )
    joined = log.join(latest_timestamps.hint("shuffle_hash"), key_cols)
    return joined.where(timestamp.isin(F.col("_last"), F.col("_last_sub"))).select(
        log.columns
    )
