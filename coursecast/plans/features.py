"""Jobs that build labels and per-learner feature tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions.actions import sum_columns
from coursecast.functions.clock import SECONDS_PER_DAY
from coursecast.operators import features, labels, periods
from coursecast.operators.joins import exclude_users
from coursecast.operators.tables import filter_scoring_rows, training_rows
from coursecast.plans.course import Course
from coursecast.runtime import checkpoint
from coursecast.schema import ACTIONS, BASE_FEATURES, SCORE, TRAIN
from coursecast.settings import DEFAULT_SETTINGS, Settings
from coursecast.sources.files import read_step_lists, write_step_lists
from coursecast.sources.folders import resolve_output_folder
from coursecast.sources.logs import read_log, read_table

logger = logging.getLogger(__name__)


def require_all_learners(actual: int, expected: int) -> None:
    if actual != expected:
        raise RuntimeError(
            f"the features cover {actual} learners, but the log has {expected}"
        )


def require_same_columns(training_df: DataFrame, scoring_df: DataFrame) -> None:
    if training_df.dtypes != scoring_df.dtypes:
        raise RuntimeError(
            f"training has columns {training_df.dtypes}, scoring {scoring_df.dtypes}"
        )


def base_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count actions in each learner's observation window and add completion labels to training rows.

    Fails if a learner is missing, and warns about action types absent from all windows.
    """
    course = Course.both_splits(spark, data_dir, settings)
    features_df = checkpoint(course.labelled(course.base_features))
    totals = features_df.agg(
        F.count("*").alias("learners"), *sum_columns(ACTIONS)
    ).first()
    require_all_learners(totals.learners, course.starts.size)
    if missing_actions := [action for action in ACTIONS if not totals[action]]:
        logger.warning(
            "actions that occur in no window: %s", ", ".join(missing_actions)
        )
    return features_df


def per_source_base_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build labelled base features with a separate submission window, which leaks future data."""
    course = Course.both_splits(spark, data_dir, settings)
    return course.labelled(features.base_features(course.per_source_window))


def completion_labels(
    spark: SparkSession,
    data_dir: str,
    actions: Sequence[str] = ("correct", "passed"),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Label every training learner by solved tasks and, as an alternative, by passed steps."""
    log_df = read_log(spark, data_dir, TRAIN)
    return labels.compute_completion_labels(log_df, actions, settings.label_threshold)


def lifetime_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate features over each training learner's full history."""
    course = Course.training(spark, data_dir, settings)
    first_seen = F.timestamp_seconds("min_timestamp").alias("first_seen")
    return course.labelled(
        features.summarize_user_activity(course.log).select(
            "user_id", "min_timestamp", first_seen, *BASE_FEATURES, "num_actions"
        )
    )


def cohort_filter(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return labelled base features, excluding the opening cohort and manually listed outliers."""
    course = Course.training(spark, data_dir, settings)
    activity_df = features.summarize_user_activity(course.window).where(
        ~course.in_opening_cohort
    )
    filtered_df = exclude_users(
        activity_df.drop("num_actions"), read_table(spark, data_dir, "outlier_users")
    )
    return course.labelled(filtered_df)


def period_action_counts(
    spark: SparkSession,
    data_dir: str,
    period_hours: int = 24,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count each training learner's actions by period and action type.

    With daily periods, adds `act_diff_day`, the change from the first day to the second.
    """
    window_df = Course.training(spark, data_dir, settings).window
    counts_df = periods.period_action_counts(
        window_df, period_hours, settings.window_hours
    )
    if "h24_48_actions" not in counts_df.columns:
        return counts_df
    return counts_df.withColumn(
        "act_diff_day", F.col("h24_48_actions") - F.col("h0_24_actions")
    )


def period_panel(
    spark: SparkSession,
    data_dir: str,
    lengths: Sequence[int] = (24, 6),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Resample each training learner's window into dense time series, one per period length."""
    window_df = Course.training(spark, data_dir, settings).window
    return periods.period_panel(window_df, lengths, settings.window_hours)


def feature_matrix_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the full leakage-safe training matrix.

    Writes the learned `step_lists`, and fails if a learner with an event in their window is missing.
    """
    course = Course.training(spark, data_dir, settings).for_many_passes()
    folder = resolve_output_folder(spark, output_dir, "feature_matrix_train")
    write_step_lists(spark, course.step_lists, f"{folder}/step_lists")
    matrix_df = checkpoint(course.matrix())
    has_event = (
        F.col("first_event") - F.col("min_timestamp")
        <= settings.window_days * SECONDS_PER_DAY
    )
    require_all_learners(
        matrix_df.count(), course.starts.table.where(has_event).count()
    )
    return matrix_df


def feature_matrix_scoring(
    spark: SparkSession,
    data_dir: str,
    step_lists_path: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the scoring feature matrix with the same schema as the training matrix.

    Step lists are read from `step_lists_path` if given, otherwise learned from the training logs.
    """
    scoring = Course(read_log(spark, data_dir, SCORE), settings).for_many_passes()
    if step_lists_path:
        return features.build_feature_matrix(
            scoring.window, read_step_lists(spark, step_lists_path)
        )
    training = Course.training(spark, data_dir, settings)
    matrix_df = features.build_feature_matrix(scoring.window, training.step_lists)
    require_same_columns(training.matrix(), matrix_df)
    return matrix_df


def per_source_feature_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the final models' full matrix for both splits from per-source windows, which leak future data."""
    course = Course.both_splits(spark, data_dir, settings).for_many_passes()
    matrix_df = course.per_source_matrix()
    require_same_columns(training_rows(matrix_df), filter_scoring_rows(matrix_df))
    return matrix_df
