"""Jobs that detect outlier learners using rules and an isolation forest."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions.actions import row_total
from coursecast.models.isolation import (
    INLIER,
    OUTLIER,
    FittedIsolationForest,
    IsolationForest,
)
from coursecast.operators import outliers
from coursecast.operators.tables import training_rows
from coursecast.plans.audits import OUTLIER_IDS
from coursecast.plans.course import Course
from coursecast.runtime import checkpoint
from coursecast.schema import BASE_FEATURES, SPLIT, learner_key
from coursecast.settings import DEFAULT_SETTINGS, Settings
from coursecast.sources.files import write_id_list
from coursecast.sources.folders import resolve_output_folder
from coursecast.sources.logs import read_table

logger = logging.getLogger(__name__)


def save_outlier_registry(
    course: Course, known_outliers_df: DataFrame, folder: str
) -> DataFrame:
    """Build the registry of training outliers and write its user IDs as text."""
    tables = course.window, course.window_pairs, course.starts.table
    registry_df = checkpoint(
        outliers.outlier_registry(*map(training_rows, tables), known_outliers_df)
    )
    write_id_list(registry_df, f"{folder}/{OUTLIER_IDS}")
    return registry_df


def outlier_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List the training users to exclude, based on audits, extreme values and the manual outlier list.

    Writes `outlier_ids`.
    """
    return save_outlier_registry(
        Course.training(spark, data_dir, settings).for_many_passes(),
        read_table(spark, data_dir, "outlier_users"),
        resolve_output_folder(spark, output_dir, "outlier_registry"),
    )


def fit_isolation_forest(
    features_df: DataFrame, settings: Settings
) -> FittedIsolationForest:
    return IsolationForest(seed=settings.seed).fit(
        training_rows(features_df), BASE_FEATURES
    )


def remove_isolation_outliers(features_df: DataFrame, settings: Settings) -> DataFrame:
    """Fit an isolation forest on all training learners and return only the inliers."""
    scored_df = fit_isolation_forest(features_df, settings).score(features_df)
    return scored_df.where(F.col("verdict") == INLIER).select(features_df.columns)


def _score_outliers(forest: FittedIsolationForest, features_df: DataFrame) -> DataFrame:
    all_sum = row_total().alias("all_sum")
    return forest.score(features_df).select(
        *learner_key(features_df), all_sum, "anomaly_score", "verdict"
    )


def isolation_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit an isolation forest on the training learners and score both splits."""
    features_df = checkpoint(
        Course.both_splits(spark, data_dir, settings).base_features
    )
    scored_df = checkpoint(
        _score_outliers(fit_isolation_forest(features_df, settings), features_df)
    )
    counts_df = scored_df.groupBy(SPLIT).agg(F.count_if(F.col("verdict") == OUTLIER))
    logger.info("outliers per split: %s", dict(counts_df.collect()))
    return scored_df


def outlier_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the isolation forest's prediction for each user on the manual outlier list."""
    df = checkpoint(Course.training(spark, data_dir, settings).base_features)
    known_outliers_df = read_table(spark, data_dir, "outlier_users").distinct()
    scored_df = _score_outliers(
        fit_isolation_forest(df, settings),
        df.join(known_outliers_df, "user_id", "semi"),
    )
    in_log = F.col("verdict").isNotNull().alias("in_log")
    return known_outliers_df.join(scored_df, "user_id", "left").select(
        "user_id", in_log, *scored_df.columns[1:]
    )
