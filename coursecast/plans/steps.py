"""Jobs that analyze course steps: difficulty, drop-off points and entry points."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.operators import steps
from coursecast.operators.joins import flag_users
from coursecast.operators.labels import compute_class_balance
from coursecast.operators.leakage import find_late_submitters
from coursecast.operators.logs import get_first_and_last_rows
from coursecast.plans.course import Course
from coursecast.runtime import checkpoint
from coursecast.schema import LABEL
from coursecast.settings import DEFAULT_SETTINGS, Settings


def step_success_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank steps by success rate and flag the frequently attempted hard steps."""
    return steps.rank_steps_by_difficulty(
        Course.training(spark, data_dir, settings).window
    )


def hard_step_solvers(
    spark: SparkSession,
    data_dir: str,
    min_attempts: int = steps.MIN_ATTEMPTS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count correct submissions per learner and hard step within the observation window."""
    window_df = Course.training(spark, data_dir, settings).window
    hard_step_ids = steps.filter_steps_by_attempts(
        steps.get_hardest_steps(window_df), min_attempts
    )
    grouped_solves = window_df.where(steps.solves(*hard_step_ids)).groupBy(
        "user_id", "step_id"
    )
    return grouped_solves.agg(F.count("*").alias("solves"))


def hard_step_confusion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute a confusion matrix for each of the hardest steps: solved early vs. course completed."""
    course = Course.training(spark, data_dir, settings)
    labels_df = checkpoint(course.labelled(course.starts.table.select("user_id")))
    return steps.solved_step_confusion(course.window, labels_df)


def hard_step_correlations(
    spark: SparkSession,
    data_dir: str,
    min_attempts: Sequence[int] = (1_000, 100),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute correlations between the hard-step features at each attempt threshold."""
    window_df = Course.training(spark, data_dir, settings).window
    return steps.hard_step_correlations(window_df, min_attempts)


def top_exit_steps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the most common first and last steps in learners' windows, with completion counts."""
    course = Course.training(spark, data_dir, settings)
    first_last_df = course.labelled(get_first_and_last_rows(course.window))
    finisher_count = F.sum(LABEL).alias("finishers")
    return steps.find_common_end_steps(
        first_last_df, list(steps.END_STEP_COLUMNS), extra=[finisher_count]
    )


def label_by_segment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the class balance overall, for common exit steps, and for late submitters."""
    course = Course.training(spark, data_dir, settings)
    window_ends_df = course.window_ends
    exit_steps = steps.get_exit_steps(window_ends_df)
    late_users_df = find_late_submitters(course.starts.table, settings.window_days)
    segments = {
        "all_users": F.lit(True),
        "common_last_action": F.col("last_step_id").isin(*exit_steps["last_action"]),
        "common_last_submission": F.col("last_sub_step_id").isin(
            *exit_steps["last_submission"]
        ),
        "late_starter": F.col("is_late"),
    }
    return compute_class_balance(
        course.labelled(flag_users(window_ends_df, late_users_df, "is_late")), segments
    )
