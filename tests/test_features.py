from datetime import date

import pytest

from coursecast.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR
from coursecast.operators import features, labels, steps
from coursecast.operators.steps import StepLists
from coursecast.plans import features as jobs
from coursecast.schema import BASE_FEATURES
from coursecast.settings import Settings
from tests.made_up import make_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    make_log,
    make_timed_log,
    rows,
    make_view_events,
)


def solved(user, step_ids):
    return [(user, step, 0, "correct") for step in step_ids]


def test_completion_requires_forty_distinct_steps(spark):
    log_df = make_log(
        spark, [], solved(1, range(39)) + solved(2, range(40)) + solved(3, [1] * 50)
    )
    assert rows(labels.finishers(log_df)) == [(2,)]


def test_view_only_learner_has_zero_submission_counts_and_sentinel_ratio(spark):
    row = features.build_feature_matrix(
        make_timed_log(spark, make_view_events(0, 5))
    ).first()
    assert (row.viewed, row.all_sum, row.correct, row.sub_steps) == (2, 2, 0, 0)
    assert row.correct_ratio == -1


def test_days_and_hours_are_calendar_buckets(spark):
    start_ts = 23 * SECONDS_PER_HOUR + 1_800
    log_df = make_timed_log(
        spark,
        make_view_events(
            *[
                start_ts + offset
                for offset in (0, 1, SECONDS_PER_HOUR, 2 * SECONDS_PER_DAY)
            ]
        ),
    )
    features_df = features.build_feature_matrix(log_df)
    assert rows(features_df, "num_days", "uniq_hour_evn", "act_diff_day") == [
        (3, 3, -2)
    ]


def test_learners_without_events_have_base_features_but_no_matrix_row(spark):
    log_df = make_timed_log(spark, make_view_events(0), solved(2, [1]))
    assert rows(features.base_features(log_df), "user_id") == [(1,), (2,)]
    assert rows(features.build_feature_matrix(log_df), "user_id") == [(1,)]


def test_hard_step_columns_count_correct_submissions_for_listed_steps_only(spark):
    log_df = make_timed_log(spark, make_view_events(0), solved(1, [7, 7, 9]))
    features_df = features.build_feature_matrix(log_df, StepLists(hard=(7, 8)))
    assert rows(
        features.pivot_hard_steps(features_df, (7, 8)), "step_id_7", "step_id_8"
    ) == [(2, 0)]
    assert rows(steps.step_solve_counts(log_df, (7, 8))) == [(1, 2, 0)]


def test_step_list_columns_are_present_for_empty_lists_but_not_omitted_lists(spark):
    log_df = make_timed_log(spark, make_view_events(0))
    features_df = features.build_feature_matrix(log_df, StepLists((), (), ()))
    step_list_columns = ["pop_last_action", "pop_last_sub", "hard_step_solves"]
    assert rows(features_df, *step_list_columns) == [(0, 0, [])]
    assert (
        len(features.get_feature_columns(features.pivot_hard_steps(features_df, ())))
        == 18
    )
    assert (
        features.build_feature_matrix(log_df).columns
        == features_df.drop(*step_list_columns).columns
    )
    assert steps.step_solve_counts(log_df, ()).isEmpty()


def test_min_attempts_filter_applies_after_selecting_hardest_steps(spark):
    counts_by_step = {1: (0, 1), 2: (2, 8), 3: (5, 5)}
    submissions = [
        (1, step, 0, status)
        for step, (correct, wrong) in counts_by_step.items()
        for status in ["correct"] * correct + ["wrong"] * wrong
    ]
    log_df = make_timed_log(spark, [], submissions)
    step_lists = steps.fit_step_lists(log_df, num_hardest=2, min_attempts=5)
    assert step_lists.hard == (2,)


def test_rows_after_window_affect_label_without_leaking_into_features(
    spark, odd_dir, tmp_path
):
    tables = make_edge_case_tables()
    tables["train_submissions"] += [
        (3, step, 1_900_000_000, "correct") for step in range(40)
    ]
    before_df = jobs.base_features(spark, odd_dir)
    after_df = jobs.base_features(spark, write_tables(tmp_path, tables))
    assert rows(before_df, "user_id", *BASE_FEATURES) == rows(
        after_df, "user_id", *BASE_FEATURES
    )
    changed_df = after_df.subtract(before_df)
    assert rows(changed_df, "split_name", "user_id", "passed_course") == [
        ("train", 3, 1)
    ]


def test_window_and_label_rule_are_configurable(spark, tmp_path, caplog):
    events = [
        (1, 1, 0, "passed"),
        (1, 2, 3 * SECONDS_PER_DAY, "passed"),
        (1, 3, 4 * SECONDS_PER_DAY, "passed"),
    ]
    settings = Settings(window_days=3, label_action="passed", label_threshold=3)
    features_df = jobs.base_features(
        spark, write_tables(tmp_path, {"train_events": events}), settings
    )
    assert rows(features_df, "passed", "passed_course") == [(2, 1)]
    assert "discovered, started_attempt, viewed, correct, wrong" in caplog.text


def test_cohort_cutoff_includes_learners_starting_at_midnight(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {
            "train_events": make_view_events(SECONDS_PER_DAY - 1)
            + make_view_events(SECONDS_PER_DAY, user=2)
        },
    )
    cohort_df = jobs.cohort_filter(
        spark, data_dir, Settings(cohort_cutoff=date(1970, 1, 2))
    )
    assert rows(cohort_df, "user_id") == [(2,)]


def test_scoring_reuses_saved_step_lists_without_training_logs(
    spark, odd_dir, tmp_path
):
    jobs.feature_matrix_train(spark, odd_dir, str(tmp_path))
    score_tables = {
        name: table
        for name, table in make_edge_case_tables().items()
        if name.startswith("score")
    }
    data_dir = write_tables(tmp_path / "later", score_tables)
    features_df = jobs.feature_matrix_scoring(spark, data_dir, f"{tmp_path}/step_lists")
    assert_matches_sql(features_df, odd_dir, "feature_matrix_scoring")


def test_settings_reject_zero_window_days():
    with pytest.raises(ValueError, match="window_days"):
        Settings(window_days=0)
