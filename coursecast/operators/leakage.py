"""Observation window diagnostics: temporal leakage, dropped learners and lost predictive signal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.functions.actions import is_action, is_event, is_submission, sum_columns
from coursecast.functions.clock import SECONDS_PER_DAY, period_index
from coursecast.operators.labels import with_label
from coursecast.operators.metrics import roc_auc
from coursecast.operators.tables import explode_variants, fill_missing_keys
from coursecast.operators.windows import (
    within_days,
    within_days_of_first_submission,
    within_span,
)
from coursecast.runtime import checkpoint
from coursecast.schema import LABEL, learner_key, split_key
from coursecast.settings import WINDOW_DAYS


def count_leaked_submissions(
    timed_log: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Count submissions in the shared window, in the per-source window, and only in the latter."""
    in_shared_window = within_days(days)
    in_source_window = within_days_of_first_submission(days)
    count_exprs = {
        "submission_rows": F.count("*"),
        "shared_cut_rows": F.count_if(in_shared_window),
        "per_source_rows": F.count_if(in_source_window),
        "leaked_rows": F.count_if(in_source_window & ~in_shared_window),
    }
    return (
        timed_log.where(is_submission())
        .groupBy(*learner_key(timed_log))
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .groupBy(*split_key(timed_log))
        .agg(
            *sum_columns(list(count_exprs)),
            F.count_if(F.col("leaked_rows") > 0).alias("leaked_users")
        )
    )


def find_late_submitters(start_times: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Filter `get_learner_starts` output to learners who first submit over `days` after their first event."""
    delay = F.col("first_submission") - F.col("first_event")
    return start_times.where(delay > days * SECONDS_PER_DAY).select(
        *learner_key(start_times),
        "first_event",
        "first_submission",
        delay.alias("delay_seconds")
    )


def find_dropped_learners(timed_log: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """For each common window filter, return the learners with input rows but no output rows."""
    key_cols = learner_key(timed_log)
    window_filters = {
        "shared_events": (is_event(), within_days(days)),
        "shared_submissions": (is_submission(), within_days(days)),
        "second_day": (F.lit(True), within_span(24, 24)),
    }
    dropped_counts = timed_log.groupBy(*key_cols).agg(
        *[
            F.when(~F.bool_or(is_input & in_window), F.count_if(is_input)).alias(name)
            for name, (is_input, in_window) in window_filters.items()
        ]
    )
    unpivot_expr = explode_variants(
        *[{"cut_name": name, "lost_rows": F.col(name)} for name in window_filters]
    )
    dropped_learners = dropped_counts.select(*key_cols, unpivot_expr).where(
        F.col("lost_rows") > 0
    )
    return dropped_learners.select(
        *split_key(timed_log), "cut_name", "user_id", "lost_rows"
    )


def sweep_window_lengths(
    timed_log: DataFrame, finisher_ids: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Report data coverage and the ROC-AUC of the correct-answer count per window length in days.

    The log is aggregated once, per learner and day since their start.
    """
    count_conditions = {
        "rows": F.lit(True),
        "submissions": is_submission(),
        "score": is_action("correct"),
    }
    daily_counts = (
        timed_log.where(within_days(max(lengths)))
        .groupBy(
            "user_id",
            period_index(F.col("elapsed_seconds"), SECONDS_PER_DAY).alias("day_no"),
        )
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ]
        )
    )
    window_counts = (
        daily_counts.withColumn("window_days", F.explode(F.lit(list(lengths))))
        .where(F.col("day_no") < F.col("window_days"))
        .groupBy("user_id", "window_days")
        .agg(*sum_columns(list(count_conditions)))
    )
    window_counts = checkpoint(with_label(window_counts, finisher_ids))

    has_submitted = F.col("submissions") > 0
    coverage = window_counts.groupBy("window_days").agg(
        F.sum("rows").alias("num_rows"),
        F.count_if(has_submitted).alias("submitters"),
        F.count_if(~has_submitted & (F.col(LABEL) == 1)).alias("silent_finishers"),
    )
    auc_scores = roc_auc(window_counts, ["window_days"]).withColumnRenamed(
        "roc_auc", "correct_auc"
    )
    report = coverage.join(
        auc_scores.select("window_days", "correct_auc"), "window_days"
    )
    return fill_missing_keys(
        report, zip(lengths), "window_days int", zeros=coverage.columns[1:]
    )
