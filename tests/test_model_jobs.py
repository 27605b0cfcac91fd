"""End-to-end tests of the modelling jobs, running the full pipeline with small ensembles."""

import logging
from dataclasses import replace

import pytest
from coursecast.models.forest import Forest
from coursecast.plans import assessment, explanation, outliers
from coursecast.plans.course import Course
from coursecast.settings import Settings
from coursecast.sources.files import read_id_list
from tests.support import pairwise_auc, query_to_pandas, rows

FAST_SETTINGS = Settings(selection_rounds=12)


@pytest.fixture(scope="module")
def learners(medium_dir):
    return query_to_pandas(medium_dir, "FROM window_learners")


@pytest.fixture(scope="module")
def mark(learners):
    """Return the minimum acceptable ROC-AUC: that of `correct` alone, minus a tolerance."""
    train_pdf = learners.query("split_name == 'train'")
    return pairwise_auc(train_pdf.correct, train_pdf.passed_course) - 0.03


@pytest.mark.parametrize(
    "job",
    [
        assessment.assess_baseline_forest,
        assessment.assess_full_forest,
        assessment.assess_selected_forest,
        assessment.assess_boosted_trees,
    ],
)
def test_assessed_models_generalize_to_unseen_learners(
    spark, medium_dir, tmp_path, mark, job
):
    scores_pdf = job(spark, medium_dir, str(tmp_path), FAST_SETTINGS).toPandas()
    assert scores_pdf.subset.tolist() == [
        "train",
        "holdout",
        *[f"fold_{fold}" for fold in range(10)],
    ]
    assert scores_pdf.cv_mean[0] > mark
    importances_pdf = spark.read.parquet(f"{tmp_path}/fold_importances").toPandas()
    assert importances_pdf.groupby(
        "fold_no"
    ).importance.sum().tolist() == pytest.approx([1] * 10)


def test_cross_validation_uses_published_folds(spark, medium_dir, mark):
    scored_df = assessment.cross_validate_base_forest(spark, medium_dir)
    columns = ["user_id", "passed_course", "fold_no"]
    assert rows(scored_df, *columns) == rows(
        assessment.holdout_and_folds(spark, medium_dir), *columns
    )
    assert scored_df.toPandas().fold_auc.mean() > mark


def test_correct_answers_have_higher_importance_than_num_days(spark, medium_dir):
    stats_pdf = (
        assessment.feature_importance_spread(spark, medium_dir)
        .toPandas()
        .set_index("feature")
    )
    assert stats_pdf.num_values.tolist() == [10] * 7
    assert stats_pdf.q1["correct"] > stats_pdf.q3["num_days"]


def test_curves_run_on_edge_case_logs_with_custom_model(spark, odd_dir):
    options = {"recipe": Forest(num_trees=5, min_leaf=1), "num_folds": 2}
    by_size_pdf = assessment.learning_curve(
        spark, odd_dir, percents=[10, 100], **options
    ).toPandas()
    by_depth_pdf = assessment.validation_curve(
        spark, odd_dir, values=[1, 8], **options
    ).toPandas()
    assert by_size_pdf.train_users[0] < by_size_pdf.train_users[1]
    assert by_depth_pdf.train_mean[0] < by_depth_pdf.train_mean[1]


def test_learning_curve_accepts_custom_features(spark, medium_dir):
    features_df = Course.training(spark, medium_dir).base_features
    noise_df = features_df.selectExpr("user_id", "xxhash64(user_id) % 7 AS noise")
    curve_df = assessment.learning_curve(
        spark, medium_dir, table=noise_df, percents=[100], num_folds=2
    )
    assert curve_df.first().cv_mean < 0.6


def test_learning_curve_comparison_reuses_fits_for_both_scorers(
    spark, medium_dir, mark
):
    options = {"percents": [20, 100], "num_folds": 2, "settings": FAST_SETTINGS}
    curves_pdf = assessment.compare_learning_curves(
        spark, medium_dir, **options
    ).toPandas()
    assert set(
        curves_pdf.groupby(["model_name", "train_percent"]).fit_seconds.nunique()
    ) == {1}
    full_size_pdf = curves_pdf.query("train_percent == 100").set_index(
        ["scorer", "model_name"]
    )
    assert sorted(full_size_pdf.cv_mean["brier"].index) == ["five_features", "selected"]
    assert (full_size_pdf.train_users == full_size_pdf.num_users / 2).all()
    assert full_size_pdf.cv_mean["brier"].max() < 0.22
    assert full_size_pdf.cv_mean["roc_auc"].min() > mark


def test_correct_answers_group_has_high_permutation_importance(spark, medium_dir):
    report_pdf = explanation.grouped_permutation_importance(
        spark, medium_dir
    ).toPandas()
    (correct_group,) = [
        row for row in report_pdf.itertuples() if "correct" in row.members.split(",")
    ]
    assert (
        correct_group.importance > 0.03
        and correct_group.place <= 2
        and correct_group.cv_mean > 0.75
    )
    assert report_pdf.importance.is_monotonic_decreasing
    assert report_pdf.members.str.split(",").explode().is_unique


def test_forward_selection_starts_with_correct_answers(spark, medium_dir, mark):
    features_df = Course.training(spark, medium_dir).base_features.select(
        "user_id", "correct", "wrong"
    )
    job = explanation.sequential_feature_selection
    trials_pdf = job(spark, medium_dir, table=features_df, num_folds=2).toPandas()
    assert trials_pdf.feature.tolist() == ["correct", "wrong", "wrong"]
    assert trials_pdf.is_added.tolist() == [
        True,
        False,
        trials_pdf.cv_mean[2] > trials_pdf.cv_mean[0],
    ]
    assert trials_pdf.cv_mean[0] > mark


def test_boosting_overfits_less_with_more_learners(spark, medium_dir, mark):
    curve_pdf = assessment.boosted_learning_curve(
        spark, medium_dir, [10, 100], num_folds=2
    ).toPandas()
    train_cv_gaps = curve_pdf.train_mean - curve_pdf.cv_mean
    assert train_cv_gaps[0] > train_cv_gaps[1]
    assert curve_pdf.cv_mean[1] > mark


def test_submission_leakage_inflates_forest_score(spark, medium_dir):
    report_pdf = (
        assessment.compare_variants(spark, medium_dir)
        .toPandas()
        .set_index("variant_name")
    )
    assert len(report_pdf) == 9
    assert report_pdf.gain["per_source"] > report_pdf.gain["base"] == 0
    assert report_pdf.num_features["five_features"] == 5
    cleaned_variants = [
        "no_early_users",
        "no_listed_outliers",
        "no_isolation_outliers",
        "full_repaired",
    ]
    assert (report_pdf.num_users[cleaned_variants] < report_pdf.num_users["base"]).all()


def test_boosting_curves_flag_one_best_round(spark, medium_dir, mark):
    history_pdf = assessment.boosting_early_stopping(spark, medium_dir).toPandas()
    curve_pdf = assessment.boosting_cv_curve(spark, medium_dir).toPandas()
    assert history_pdf.holdout_auc[history_pdf.is_best].tolist() == [
        history_pdf.holdout_auc.max()
    ]
    assert curve_pdf.objective[curve_pdf.is_best].tolist() == [
        (curve_pdf.cv_mean - curve_pdf.cv_std).max()
    ]
    assert curve_pdf.cv_mean.iloc[-1] > mark


def test_shadow_feature_selection_confirms_correct_answers(spark, medium_dir):
    selection_df = explanation.shadow_feature_selection(
        spark, medium_dir, FAST_SETTINGS
    )
    assert ("correct", 8, 8, "confirmed") in rows(selection_df)
    assert max(rows(selection_df, "num_rounds")) == (FAST_SETTINGS.selection_rounds,)


def test_forest_attributions_are_additive_for_every_learner(
    spark, medium_dir, tmp_path
):
    attributions_pdf = explanation.forest_attributions(
        spark, medium_dir, str(tmp_path), FAST_SETTINGS
    ).toPandas()
    values_pdf = query_to_pandas(medium_dir, "FROM model_values").rename(
        columns={"value": "feature_value"}
    )
    assert (
        len(attributions_pdf.merge(values_pdf))
        == len(attributions_pdf)
        == len(values_pdf)
    )
    by_user = attributions_pdf.groupby("user_id")
    residuals = (
        by_user.contribution.sum() + by_user.base_value.max() - by_user.p_complete.max()
    )
    assert residuals.abs().max() < 1e-9
    ranking_df = spark.read.parquet(f"{tmp_path}/feature_ranking")
    mean_abs_contributions = (
        attributions_pdf.contribution.abs().groupby(attributions_pdf.feature).mean()
    )
    assert dict(rows(ranking_df, "feature", "mean_abs_contribution")) == pytest.approx(
        dict(mean_abs_contributions)
    )


def test_boosted_attributions_rank_correct_answers_first_with_positive_effect(
    spark, medium_dir
):
    ranking_pdf = explanation.boosted_attribution_ranking(
        spark, medium_dir, FAST_SETTINGS
    ).toPandas()
    assert ranking_pdf.place.tolist() == list(range(1, 19))
    assert (ranking_pdf.feature[0], ranking_pdf.direction[0] > 0) == ("correct", True)
    assert (ranking_pdf.mean_abs_contribution[~ranking_pdf.is_selected] == 0).all()


def test_outlier_results_for_listed_users_match_full_run(spark, odd_dir):
    columns = ["user_id", "all_sum", "anomaly_score", "verdict"]
    all_users_df = outliers.isolation_outliers(spark, odd_dir)
    listed_users_df = outliers.outlier_agreement(spark, odd_dir)
    assert all_users_df.count() == len(query_to_pandas(odd_dir, "FROM window_learners"))
    assert rows(listed_users_df.where("NOT in_log"), *columns) == [
        (999, None, None, None)
    ]
    expected_df = all_users_df.where("user_id IN (7, 12)")
    assert rows(listed_users_df.where("in_log"), *columns) == rows(
        expected_df, *columns
    )
