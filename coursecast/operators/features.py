"""Per-user features. Operators aggregate all input rows; any time cutoff is up to the caller."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.functions.actions import (
    action_counts,
    correct_ratio,
    to_indicator,
    is_action,
    is_event,
    is_submission,
    row_total,
    sum_columns,
)
from coursecast.functions.clock import utc_epoch_day, utc_epoch_hour
from coursecast.operators.logs import last_steps
from coursecast.operators.steps import StepLists, step_feature
from coursecast.operators.windows import within_days
from coursecast.schema import ACTIONS, BASE_FEATURES, LABEL, learner_key

HARD_STEP_SOLVES = "hard_step_solves"


def summarize_user_activity(log_df: DataFrame) -> DataFrame:
    """Compute `min_timestamp`, the six action counts, `num_days` and `num_actions` per user."""
    return log_df.groupBy(*learner_key(log_df)).agg(
        F.min("timestamp").alias("min_timestamp"),
        *action_counts(),
        F.count_distinct(utc_epoch_day()).alias("num_days"),
        F.count("*").alias("num_actions"),
    )


def base_features(log_df: DataFrame) -> DataFrame:
    """Compute the six action counts and `num_days` (distinct UTC dates) per user."""
    return summarize_user_activity(log_df).select(*learner_key(log_df), *BASE_FEATURES)


def time_features(window: DataFrame) -> DataFrame:
    """Compute base features, the activity change from day one to day two, and active hour counts.

    Each user's active clock hours on a date are encoded as a bitmask, so one pre-aggregation
    yields the distinct counts of days, event hours and submission hours.
    """
    key_cols = learner_key(window)
    hour_bit = F.call_function(
        "shiftleft", F.lit(1), F.pmod(utc_epoch_hour(), F.lit(24)).cast("int")
    )
    day_sign = F.when(within_days(1), -1).when(within_days(2), 1).otherwise(0)
    daily_df = window.groupBy(*key_cols, utc_epoch_day()).agg(
        *action_counts(),
        F.sum(F.when(is_action(*ACTIONS), day_sign).otherwise(0)).alias("act_diff_day"),
        F.bit_or(F.when(is_event(), hour_bit).otherwise(0)).alias("event_hours"),
        F.bit_or(F.when(is_submission(), hour_bit).otherwise(0)).alias(
            "submission_hours"
        ),
    )
    return daily_df.groupBy(*key_cols).agg(
        *sum_columns(ACTIONS),
        F.count("*").alias("num_days"),
        F.sum("act_diff_day").alias("act_diff_day"),
        F.sum(F.bit_count("event_hours")).alias("uniq_hour_evn"),
        F.sum(F.bit_count("submission_hours")).alias("uniq_hour_sub"),
    )


def step_features(
    window: DataFrame, hard_steps: Sequence[int] | None = None
) -> DataFrame:
    """Count distinct event and submission steps per user, and solutions per hard step if given."""
    key_cols = learner_key(window)
    user_steps_df = window.groupBy(*key_cols, "step_id").agg(
        F.bool_or(is_event()).alias("has_event"),
        F.bool_or(is_submission()).alias("has_submission"),
        F.count_if(is_submission() & is_action("correct")).alias("solutions"),
    )
    feature_exprs = {
        "sub_steps": F.count_if("has_submission"),
        "evn_steps": F.count_if("has_event"),
    }
    if hard_steps is not None:
        feature_exprs[HARD_STEP_SOLVES] = F.array(
            *map(_sum_step_solutions, hard_steps)
        ).cast("array<bigint>")
    return user_steps_df.groupBy(*key_cols).agg(
        *[expr.alias(name) for name, expr in feature_exprs.items()]
    )


def _sum_step_solutions(step_id: int) -> Column:
    return F.expr(f"sum(if(step_id = {step_id:d}, solutions, 0))")


def _with_exit_flags(df: DataFrame, step_lists: StepLists) -> DataFrame:
    """Replace each user's last step IDs with flags for whether they are common exit steps."""
    flag_specs = {
        "pop_last_action": ("last_step_id", step_lists.last_action),
        "pop_last_sub": ("last_sub_step_id", step_lists.last_submission),
    }
    flag_cols = [
        to_indicator(F.col(last_step_col).isin(*exit_steps)).alias(name)
        for name, (last_step_col, exit_steps) in flag_specs.items()
        if exit_steps is not None
    ]
    passthrough_cols = df.drop(
        "last_step_id", "last_sub_step_id", HARD_STEP_SOLVES
    ).columns
    return df.select(
        *passthrough_cols,
        *flag_cols,
        *([] if step_lists.hard is None else [HARD_STEP_SOLVES]),
    )


def build_feature_matrix(
    window: DataFrame,
    step_lists: StepLists = StepLists(),
    base_df: DataFrame | None = None,
    ends: DataFrame | None = None,
) -> DataFrame:
    """Build all features for every user with an event in the window.

    Args:
        window: a log with timing columns, filtered to the observation window.
        step_lists: step lists learned during training.
        base_df: base features, such as imputed ones, to use instead of the logged counts.
        ends: precomputed `last_steps` for the window, if available. Computing them requires a sort.
    """
    key_cols = learner_key(window)
    # Repartition the per-user rows so the two sides' hash tables are not built in the same task.
    time_df = time_features(window)
    step_df = step_features(window, step_lists.hard)
    joined_df = time_df.repartition(*key_cols).join(
        step_df.repartition(*key_cols), key_cols
    )
    features_df = _with_exit_flags(
        joined_df.join(last_steps(window) if ends is None else ends, key_cols),
        step_lists,
    )
    if base_df is not None:
        features_df = base_df.select(*key_cols, *BASE_FEATURES).join(
            features_df.drop(*BASE_FEATURES), key_cols
        )
    return features_df.where(F.col("evn_steps") > 0).withColumns(
        {
            "correct_ratio": correct_ratio(),
            "loss_step": F.col("started_attempt") - F.col("correct"),
            "step_pas": F.col("evn_steps") - F.col("passed"),
            "all_sum": row_total(),
        }
    )


def pivot_hard_steps(features_df: DataFrame, hard_steps: Sequence[int]) -> DataFrame:
    """Expand the array of solution counts into one `step_id_<id>` column per hard step."""
    position = features_df.columns.index(HARD_STEP_SOLVES)
    count_cols = [
        F.col(HARD_STEP_SOLVES)[i].alias(step_feature(step_id))
        for i, step_id in enumerate(hard_steps)
    ]
    return features_df.select(
        *features_df.columns[:position],
        *count_cols,
        *features_df.columns[position + 1 :],
    )


def get_feature_columns(df: DataFrame, exclude: Sequence[str] = ()) -> tuple[str, ...]:
    """Return the model input columns: all except the user key, the label and those in `exclude`."""
    excluded_cols = {*learner_key(df), LABEL, *exclude}
    return tuple(column for column in df.columns if column not in excluded_cols)
