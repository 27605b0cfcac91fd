"""Course completion labels, always derived from full histories rather than an observation window."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursecast.functions.actions import action_counts, to_indicator, is_action
from coursecast.operators.joins import flag_users
from coursecast.operators.tables import (
    explode_by_conditions,
    explode_variants,
    is_training_row,
    fill_missing_keys,
)
from coursecast.schema import LABEL, learner_key
from coursecast.settings import DEFAULT_SETTINGS


def finishers(
    log: DataFrame,
    action: str = DEFAULT_SETTINGS.label_action,
    threshold: int = DEFAULT_SETTINGS.label_threshold,
) -> DataFrame:
    """Return the IDs of users who performed `action` on at least `threshold` distinct steps."""
    actions_by_user = log.where(is_action(action)).groupBy("user_id")
    step_counts = actions_by_user.agg(
        F.count_distinct("step_id").alias("distinct_steps")
    )
    return step_counts.where(F.col("distinct_steps") >= threshold).select("user_id")


def with_label(df: DataFrame, finisher_ids: DataFrame) -> DataFrame:
    """Add `passed_course` to a per-learner table: 0 or 1 in training, null in any other split."""
    flagged = flag_users(df, finisher_ids, LABEL)
    return flagged.withColumn(
        LABEL, F.when(is_training_row(df), F.col(LABEL).cast("int"))
    )


def compute_completion_labels(
    log: DataFrame,
    actions: Sequence[str],
    threshold: int = DEFAULT_SETTINGS.label_threshold,
) -> DataFrame:
    """Return one label per learner and action, using that action as the completion criterion."""
    key_cols = learner_key(log)
    step_counts = (
        log.groupBy(*key_cols, F.when(is_action(*actions), F.col("step_id")))
        .agg(*action_counts(actions))
        .groupBy(*key_cols)
        .agg(*[F.count_if(F.col(action) > 0).alias(action) for action in actions])
    )
    variants = [
        {"target_action": action, "distinct_steps": F.col(action)} for action in actions
    ]
    return step_counts.select(*key_cols, explode_variants(*variants)).withColumn(
        LABEL, to_indicator(F.col("distinct_steps") >= threshold)
    )


def compute_class_balance(
    labelled: DataFrame, segments: Mapping[str, Column]
) -> DataFrame:
    """Return the count and share of each label per learner segment. Segments may overlap."""
    counts = (
        explode_by_conditions(labelled, "segment", segments)
        .groupBy("segment", LABEL)
        .agg(F.count("*").alias("num_users"))
    )
    counts = fill_missing_keys(
        counts,
        product(segments, (0, 1)),
        f"segment string, {LABEL} int",
        zeros=["num_users"],
    )
    segment_size = F.sum("num_users").over(Window.partitionBy("segment"))
    return counts.withColumn("share", F.try_divide("num_users", segment_size))
