"""Jobs that audit the logs for missing and inconsistent actions, and repair the features."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions.actions import is_submission
from coursecast.functions.clock import SECONDS_PER_DAY
from coursecast.operators import audits
from coursecast.operators.joins import exclude_users
from coursecast.operators.steps import classify_steps
from coursecast.operators.tables import (
    filter_scoring_rows,
    union_with_tag,
    training_rows,
    fill_missing_keys,
)
from coursecast.plans.course import Course, union_views
from coursecast.runtime import checkpoint, map_concurrently
from coursecast.schema import LABEL, SCORE, SPLIT, SPLITS, TRAIN
from coursecast.settings import DEFAULT_SETTINGS, Settings
from coursecast.sources import files
from coursecast.sources.folders import resolve_output_folder
from coursecast.sources.logs import read_log, read_logs, read_table

REPAIRED_TRAIN = "repaired_train"
REPAIRED_SCORE = "repaired_score"
OUTLIER_IDS = "outlier_ids"


def user_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each action type per training learner and step, and flag problem steps."""
    course = Course.training(spark, data_dir)
    return audits.count_user_step_actions(course.log, course.step_classes)


def audit_log_views(course: Course) -> DataFrame:
    """Find rule violations in the full training log and both splits' observation windows."""
    window_counts_df = course.window_pairs
    full_counts_df = audits.count_user_step_actions(
        training_rows(course.log), course.step_classes
    )
    violations_df = audits.audit_pairs(union_views(full_counts_df, window_counts_df))
    return violations_df.select("view_name", *violations_df.drop("view_name").columns)


def log_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List every learner-step pair with inconsistent logged actions."""
    return audit_log_views(Course.both_splits(spark, data_dir, settings))


def event_order_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find submissions and `passed` events logged before the learner started the problem.

    `in_window` flags whether the earliest of them falls in the learner's observation window.
    """
    course = Course.both_splits(spark, data_dir, settings)
    violations_df = audits.find_premature_results(course.log, course.step_classes)
    in_window = (
        F.col("first_result") - F.col("min_timestamp")
        <= settings.window_days * SECONDS_PER_DAY
    )
    return course.starts.attach(violations_df).select(
        *violations_df.columns, in_window.alias("in_window")
    )


def audit_once_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that `discovered` and `passed` are logged once per learner and step."""
    return audits.times_logged(read_logs(spark, data_dir))


def audit_non_problem_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events on non-problem steps, where no attempt should ever start."""
    course = Course.both_splits(spark, data_dir)
    return audits.non_problem_actions(course.log, course.step_classes)


def anomaly_hotspots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the learners and steps with the most missing actions."""
    return audits.find_anomaly_hotspots(
        Course.both_splits(spark, data_dir, settings).window_pairs
    )


def anomaly_action_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report each missing-action anomaly's frequency and the action totals of the affected pairs."""
    totals_df = audits.summarize_anomalies(
        Course.both_splits(spark, data_dir, settings).window_pairs
    )
    expected_keys = product(SPLITS, audits.missing_action_conditions())
    return fill_missing_keys(
        totals_df,
        expected_keys,
        f"{SPLIT} string, anomaly string",
        zeros=totals_df.columns[2:],
    )


def anomaly_timeline_tails(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the last rows of scoring learners who are missing a problem's `discovered` event.

    Use this to check whether the anomaly occurs at the end of a learner's timeline.
    """
    problem_steps = classify_steps(
        read_log(spark, data_dir, TRAIN).where(is_submission())
    )
    window_df = (
        Course(read_log(spark, data_dir, SCORE), settings).for_many_passes().window
    )
    return audits.get_undiscovered_user_history(window_df, problem_steps)


def median_views_per_step(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Check that a problem is typically viewed once, which justifies imputing a single view."""
    return audits.median_views(Course.training(spark, data_dir, settings).window_pairs)


def save_repaired_features(course: Course, features_dir: str) -> DataFrame:
    """Write both splits' repaired base features as CSV, then read them back and return them."""
    spark = course.log.sparkSession
    train_path = f"{features_dir}/{REPAIRED_TRAIN}"
    score_path = f"{features_dir}/{REPAIRED_SCORE}"
    repaired_df = checkpoint(course.labelled(course.repaired_features))
    dfs_by_path = {
        train_path: training_rows(repaired_df),
        score_path: filter_scoring_rows(repaired_df).drop(LABEL),
    }
    map_concurrently(
        spark,
        lambda path: files.write_base_features(dfs_by_path[path], path),
        dfs_by_path,
    )

    train_df = files.read_base_features(spark, train_path, labelled=True)
    score_df = files.read_base_features(spark, score_path, labelled=False)
    return union_with_tag(
        SPLIT, {TRAIN: train_df, SCORE: score_df.withColumn(LABEL, F.lit(None))}
    )


def repair_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Impute missing actions in the base features.

    Writes `repaired_train`, with the label, and `repaired_score` as CSV.
    """
    features_dir = resolve_output_folder(spark, output_dir, "repair_features")
    return save_repaired_features(
        Course.both_splits(spark, data_dir, settings), features_dir
    )


def load_cleaned_matrix(course: Course, study_dir: str) -> DataFrame:
    """Build the labelled training matrix from saved repaired features, excluding saved outlier IDs."""
    spark = course.log.sparkSession
    repaired_df = files.read_base_features(
        spark, f"{study_dir}/{REPAIRED_TRAIN}", labelled=True
    )
    features_df = training_rows(
        course.matrix(base=union_with_tag(SPLIT, {TRAIN: repaired_df.drop(LABEL)}))
    )
    labelled_df = features_df.join(repaired_df.select("user_id", LABEL), "user_id")
    return exclude_users(
        labelled_df, files.read_id_list(spark, f"{study_dir}/{OUTLIER_IDS}")
    )


def repaired_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    study_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the labelled training matrix from repaired counts, excluding outliers.

    Reuses the output of an anomaly study in `study_dir`. If none is given, first writes the
    repaired features and the manually maintained outlier list to a new directory.
    """
    course = Course.training(spark, data_dir, settings).for_many_passes()
    if not study_dir:
        study_dir = resolve_output_folder(spark, None, "repaired_feature_matrix")
        repaired_df = course.labelled(course.repaired_features)
        known_outliers_df = read_table(spark, data_dir, "outlier_users")
        files.write_base_features(repaired_df, f"{study_dir}/{REPAIRED_TRAIN}")
        files.write_id_list(known_outliers_df, f"{study_dir}/{OUTLIER_IDS}")
    return load_cleaned_matrix(course, study_dir)
