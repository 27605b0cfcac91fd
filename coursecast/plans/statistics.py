"""Jobs that profile feature distributions, correlations and predictive power."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions.actions import action_counts, correct_ratio
from coursecast.operators import correlation, distributions, metrics
from coursecast.operators.activity import compute_user_activity_stats
from coursecast.operators.features import (
    summarize_user_activity,
    get_feature_columns,
    time_features,
)
from coursecast.operators.joins import flag_users
from coursecast.operators.tables import (
    explode_by_conditions,
    explode_variants,
    feature_values,
    create_local_df,
    fill_missing_keys,
)
from coursecast.plans.course import Course
from coursecast.runtime import checkpoint
from coursecast.schema import (
    BASE_FEATURES,
    LABEL,
    SPLIT,
    SPLITS,
    SUBMISSION_STATUSES,
    TRAIN,
)
from coursecast.settings import DEFAULT_SETTINGS, Settings
from coursecast.sources.logs import read_table

PAIR_SCHEMA = "feature_a string, feature_b string"


def describe_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute base feature summary statistics for the training, scoring and cleaned training populations."""
    course = Course.both_splits(spark, data_dir, settings)
    known_outliers_df = read_table(spark, data_dir, "outlier_users")
    users_df = checkpoint(
        flag_users(
            summarize_user_activity(course.window), known_outliers_df, "is_listed"
        )
    )
    is_train = F.col(SPLIT) == TRAIN
    is_clean = is_train & ~F.col("is_listed")
    populations = {
        "train": is_train,
        "score": ~is_train,
        "train_no_outliers": is_clean,
        "train_no_outliers_no_early": is_clean & ~course.in_opening_cohort,
    }
    members_df = explode_by_conditions(users_df, "population", populations)
    values_df = feature_values(members_df, BASE_FEATURES, keep=["population"])
    summary_df = distributions.describe(values_df, ["population", "feature"])
    return fill_missing_keys(
        summary_df.withColumnRenamed("num_values", "num_users"),
        product(populations, BASE_FEATURES),
        "population string, feature string",
        zeros=["num_users"],
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (25, 50, 75, 99),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate percentiles of the base features with a rank error of at most 0.01%."""
    features_df = Course.both_splits(spark, data_dir, settings).base_features
    values_df = feature_values(features_df, BASE_FEATURES, keep=[SPLIT])
    percentiles_df = distributions.approx_percentiles(
        values_df, [SPLIT, "feature"], percents
    )
    return percentiles_df.withColumnRenamed("num_values", "num_users")


def pearson_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the Pearson correlation matrix of the base features for each split."""
    features_df = Course.both_splits(spark, data_dir, settings).base_features
    correlations_df = correlation.pearson_matrix(
        features_df, BASE_FEATURES, [SPLIT]
    ).drop("num_users")
    expected_keys = product(SPLITS, BASE_FEATURES, BASE_FEATURES)
    return fill_missing_keys(
        correlations_df, expected_keys, f"{SPLIT} string, {PAIR_SCHEMA}"
    )


def _build_final_model_matrix(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    course = Course.training(spark, data_dir, settings).for_many_passes()
    return checkpoint(course.for_models(course.per_source_matrix()))


def spearman_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the Spearman correlation matrix of the final models' candidate features."""
    features_df = _build_final_model_matrix(spark, data_dir, settings)
    feature_cols = get_feature_columns(features_df)
    correlations_df = correlation.spearman_matrix(features_df, feature_cols).drop(
        "num_users"
    )
    return fill_missing_keys(
        correlations_df, product(feature_cols, feature_cols), PAIR_SCHEMA
    )


def correlated_feature_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster features by rank correlation using Ward linkage and return the merges, closest first."""
    merges = correlation.ward_merges(spearman_matrix(spark, data_dir, settings))
    return create_local_df(
        spark,
        [
            (merge_no, m.members, len(m.leaves), m.distance)
            for merge_no, m in enumerate(merges, start=1)
        ],
        "merge_no int, members string, num_features int, distance double",
    )


def feature_group_representatives(
    spark: SparkSession,
    data_dir: str,
    max_distance: float = 1.0,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cut the feature dendrogram into groups and flag the best univariate predictor in each.

    `position` orders the features so that similar ones are adjacent, e.g. for a heatmap.
    """
    features_df = _build_final_model_matrix(spark, data_dir, settings)
    feature_cols = get_feature_columns(features_df)
    merges = correlation.ward_merges(
        correlation.spearman_matrix(features_df, feature_cols)
    )
    scores_df = feature_values(
        features_df, feature_cols, keep=[LABEL]
    ).withColumnRenamed("value", "score")
    auc_by_feature = dict(
        metrics.roc_auc(scores_df, ["feature"]).select("feature", "roc_auc").collect()
    )

    rows = []
    for group_no, group in enumerate(
        correlation.flat_groups(merges, max_distance), start=1
    ):
        best_feature = max(
            sorted(group), key=lambda name: abs((auc_by_feature[name] or 0.0) - 0.5)
        )
        for name in group:
            rows.append(
                (
                    name,
                    len(rows) + 1,
                    group_no,
                    auc_by_feature[name],
                    name == best_feature,
                )
            )
    schema = "feature string, position int, group_no int, roc_auc double, is_representative boolean"
    return create_local_df(spark, rows, schema)


def correlation_tests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run correlation significance tests to check activity metrics for redundancy."""
    window_df = Course.training(spark, data_dir, settings).for_many_passes().window
    pearson_cols = ["num_actions", "num_timestamps"]
    spearman_cols = ["uniq_hour_evn", "num_days", "uniq_hour_sub"]
    time_features_df = checkpoint(
        time_features(window_df).select("user_id", *spearman_cols)
    )
    correlations_df = (
        correlation.pearson_matrix(compute_user_activity_stats(window_df), pearson_cols)
        .union(correlation.spearman_matrix(time_features_df, spearman_cols))
        .withColumnRenamed("pearson_r", "coefficient")
    )
    tests_df = create_local_df(
        spark,
        [
            ("actions_vs_timestamps", "num_actions", "num_timestamps"),
            ("event_hours_vs_days", "uniq_hour_evn", "num_days"),
            ("event_hours_vs_submission_hours", "uniq_hour_evn", "uniq_hour_sub"),
        ],
        f"test_name string, {PAIR_SCHEMA}",
    )
    results_df = tests_df.join(
        correlations_df, ["feature_a", "feature_b"], "left"
    ).fillna(0, ["num_users"])
    return correlation.with_significance(results_df.drop("feature_a", "feature_b"))


def feature_roc_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the exact ROC-AUC of each base feature as a univariate predictor of completion."""
    course = Course.training(spark, data_dir, settings)
    values_df = feature_values(
        course.labelled(course.base_features), BASE_FEATURES, keep=[LABEL]
    )
    auc_df = metrics.roc_auc(values_df.withColumnRenamed("value", "score"), ["feature"])
    return fill_missing_keys(
        auc_df, zip(BASE_FEATURES), "feature string", zeros=metrics.CLASS_COUNT_COLUMNS
    )


def approx_roc_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the ROC-AUC of two real-valued scores without sorting them."""
    course = Course.training(spark, data_dir, settings)
    users_df = course.labelled(
        compute_user_activity_stats(course.window, *action_counts(SUBMISSION_STATUSES))
    )
    scores = {"correct_ratio": correct_ratio(), "aps": F.col("aps")}
    exploded_scores = explode_variants(
        *[{"score_name": name, "score": score} for name, score in scores.items()]
    )
    auc_df = metrics.approx_roc_auc(
        users_df.select(LABEL, exploded_scores), ["score_name"]
    )
    return fill_missing_keys(
        auc_df, zip(scores), "score_name string", zeros=metrics.CLASS_COUNT_COLUMNS
    )
