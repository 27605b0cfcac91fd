from coursecast.operators import audits
from coursecast.operators.features import base_features
from coursecast.operators.steps import classify_steps
from tests.support import make_log, rows

TASK, PAGE = 1, 2
VALID_TASK_ACTIONS = ["discovered", "viewed", "started_attempt", "passed"]


def events(user, step, actions, without=None):
    return [(user, step, 0, action) for action in actions if action != without]


def pairs_of(log_df):
    return audits.count_user_step_actions(log_df, classify_steps(log_df))


def test_each_missing_action_violates_expected_rules(spark):
    log_df = make_log(
        spark,
        events(0, TASK, VALID_TASK_ACTIONS)
        + events(1, TASK, VALID_TASK_ACTIONS, without="discovered")
        + events(2, TASK, VALID_TASK_ACTIONS, without="viewed")
        + events(3, TASK, VALID_TASK_ACTIONS, without="started_attempt")
        + events(4, TASK, VALID_TASK_ACTIONS, without="passed")
        + events(5, TASK, VALID_TASK_ACTIONS)
        + events(6, PAGE, ["discovered", "viewed"])
        + events(7, PAGE, ["discovered", "viewed", "passed"]),
        [(user, TASK, 0, "correct") for user in range(5)],
    )
    assert rows(audits.audit_pairs(pairs_of(log_df)), "user_id", "rule_name") == [
        (1, "undiscovered"),
        (1, "viewed_not_discovered"),
        (2, "unviewed"),
        (3, "missing_attempt"),
        (4, "correct_not_passed"),
        (5, "abandoned_attempt"),
        (5, "passed_not_correct"),
        (6, "discovered_passed_mismatch"),
    ]


def test_imputation_adds_implied_actions(spark):
    log_df = make_log(spark, events(1, PAGE, ["viewed"]), [(1, TASK, 0, "correct")])
    imputed_df = audits.impute_missing_actions(base_features(log_df), pairs_of(log_df))
    assert rows(imputed_df, "discovered", "passed", "viewed", "correct") == [
        (2, 1, 2, 1)
    ]


def test_imputation_skips_steps_unseen_in_training(spark):
    step_classes_df = classify_steps(make_log(spark, events(1, PAGE, ["viewed"])))
    log_df = make_log(spark, events(2, 99, ["viewed"]))
    features_df = base_features(log_df)
    assert rows(
        audits.impute_missing_actions(
            features_df, audits.count_user_step_actions(log_df, step_classes_df)
        )
    ) == rows(features_df)
