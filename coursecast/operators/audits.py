"""Data quality checks that find log inconsistencies, trace their sources and repair the counts.

Most operators here take user-step *pairs*: the output of `count_user_step_actions`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.functions.actions import action_counts, is_action, is_event, sum_columns
from coursecast.operators.distributions import compute_quantiles
from coursecast.operators.joins import LookupTable
from coursecast.operators.ranking import top_k_per_group
from coursecast.operators.tables import explode_by_conditions, explode_variants
from coursecast.runtime import checkpoint
from coursecast.schema import ACTIONS, learner_key, split_key

ONCE_ONLY_ACTIONS = ("discovered", "passed")
NON_PROBLEM_ACTIONS = ("discovered", "viewed", "passed")
RESULT_ACTIONS = ("correct", "wrong", "passed")


def count_user_step_actions(log_df: DataFrame, step_lookup: LookupTable) -> DataFrame:
    """Count each of the six actions per user and step, for the steps in `step_lookup`."""
    key_cols = [*learner_key(log_df), "step_id"]
    counts_df = log_df.groupBy(*key_cols).agg(*action_counts())
    return step_lookup.attach(counts_df).select(*key_cols, "is_problem", *ACTIONS)


def find_premature_results(log_df: DataFrame, step_lookup: LookupTable) -> DataFrame:
    """Count submissions and passes logged before any attempt started, per user and problem step.

    Rows with the same timestamp are not premature. Only the few pairs whose first result is
    premature are joined back to the log for counting.
    """
    key_cols = [*learner_key(log_df), "step_id"]
    timestamp = F.col("timestamp")
    is_result = is_action(*RESULT_ACTIONS)

    def is_premature(event_time: Column) -> Column:
        return F.coalesce(event_time < F.col("first_attempt"), F.lit(True))

    first_times_df = (
        log_df.where(is_action("started_attempt", *RESULT_ACTIONS))
        .groupBy(*key_cols)
        .agg(
            F.min(F.when(~is_result, timestamp)).alias("first_attempt"),
            F.min(F.when(is_result, timestamp)).alias("first_result"),
            F.count_if(is_result).alias("results"),
        )
        .where((F.col("results") > 0) & is_premature(F.col("first_result")))
    )
    premature_lookup = LookupTable(
        step_lookup.attach(first_times_df).where("is_problem"), key_cols, load="results"
    )
    count_exprs = [
        F.count_if(is_action(action)).alias(f"early_{action}")
        for action in RESULT_ACTIONS
    ]
    premature_df = premature_lookup.attach(log_df.where(is_result)).where(
        is_premature(timestamp)
    )
    return premature_df.groupBy(*key_cols, "first_attempt", "first_result").agg(
        *count_exprs
    )


def _has_action(action: str) -> Column:
    return F.col(action) > 0


def rule_violation_conditions() -> dict[str, Column]:
    """Map each consistency rule to the condition under which a user-step pair violates it."""
    is_problem = F.col("is_problem")
    has_submission = _has_action("correct") | _has_action("wrong")
    return {
        "missing_attempt": is_problem
        & ~_has_action("started_attempt")
        & (has_submission | _has_action("passed")),
        "abandoned_attempt": is_problem
        & _has_action("started_attempt")
        & ~has_submission,
        "correct_not_passed": is_problem
        & _has_action("correct")
        & ~_has_action("passed"),
        "passed_not_correct": is_problem
        & _has_action("passed")
        & ~_has_action("correct"),
        "viewed_not_discovered": is_problem
        & _has_action("viewed")
        & ~_has_action("discovered"),
        "discovered_passed_mismatch": ~is_problem
        & (F.col("discovered") != F.col("passed")),
        "undiscovered": ~_has_action("discovered"),
        "unviewed": ~_has_action("viewed"),
    }


def missing_action_conditions() -> dict[str, Column]:
    """Return the conditions that indicate a missing `discovered` or `viewed` row, by step type."""
    is_problem = F.col("is_problem")
    violations = rule_violation_conditions()
    return {
        "undiscovered_problem": is_problem & violations["undiscovered"],
        "undiscovered_non_problem": ~is_problem & violations["undiscovered"],
        "unviewed_problem": is_problem & violations["unviewed"],
        "viewed_undiscovered_problem": violations["viewed_not_discovered"],
    }


def audit_pairs(pairs_df: DataFrame) -> DataFrame:
    """Return one row per pair and violated `rule_name`, evaluating all rules in a single pass."""
    return explode_by_conditions(
        pairs_df, "rule_name", rule_violation_conditions()
    ).select("rule_name", *pairs_df.columns)


def _find_anomalous_pairs(pairs_df: DataFrame) -> DataFrame:
    return explode_by_conditions(pairs_df, "anomaly", missing_action_conditions())


def find_anomaly_hotspots(pairs_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` users and `k` steps with the most affected pairs for each anomaly."""
    group_cols = [*split_key(pairs_df), "anomaly", "entity_kind"]
    entities = explode_variants(
        {"entity_kind": "user", "entity_id": F.col("user_id")},
        {"entity_kind": "step", "entity_id": F.col("step_id")},
    )
    counts_df = (
        _find_anomalous_pairs(pairs_df)
        .select("*", entities)
        .groupBy(*group_cols, "entity_id")
        .agg(F.count("*").alias("num_pairs"))
    )
    top_df = top_k_per_group(
        counts_df, group_cols, [F.desc("num_pairs"), "entity_id"], k
    )
    return top_df.select(*group_cols, "place", "entity_id", "num_pairs")


def summarize_anomalies(pairs_df: DataFrame) -> DataFrame:
    """Count the affected pairs, users, steps and logged actions for each observed anomaly."""
    return (
        _find_anomalous_pairs(pairs_df)
        .groupBy(*split_key(pairs_df), "anomaly")
        .agg(
            F.count("*").alias("num_pairs"),
            F.count_distinct("user_id").alias("num_users"),
            F.count_distinct("step_id").alias("num_steps"),
            *sum_columns(ACTIONS),
        )
    )


def get_undiscovered_user_history(
    log_df: DataFrame, step_lookup: LookupTable, num_rows: int = 5
) -> DataFrame:
    """Return the latest rows, newest first, of each user active on an undiscovered problem step."""
    key_cols = learner_key(log_df)
    pairs_df = count_user_step_actions(log_df, step_lookup).where(
        missing_action_conditions()["undiscovered_problem"]
    )
    violations_df = checkpoint(
        pairs_df.select(*key_cols, "step_id", F.lit(True).alias("is_fault"))
    )
    newest_first = [F.desc("timestamp"), F.desc("action"), F.desc("step_id")]
    return (
        top_k_per_group(log_df, key_cols, newest_first, num_rows)
        .join(violations_df.select(*key_cols), key_cols, "left_semi")
        .join(violations_df, [*key_cols, "step_id"], "left")
        .select(
            *key_cols,
            F.col("place").alias("from_end"),
            "step_id",
            "timestamp",
            "action",
            F.col("is_fault").isNotNull().alias("on_undiscovered_step"),
        )
    )


def times_logged(
    log_df: DataFrame, actions: Sequence[str] = ONCE_ONLY_ACTIONS
) -> DataFrame:
    """Count user-step pairs by number of occurrences of each event expected only once per pair."""
    return (
        log_df.where(is_event() & is_action(*actions))
        .groupBy(*learner_key(log_df), "step_id", "action")
        .agg(F.count("*").alias("times_logged"))
        .groupBy(*split_key(log_df), "action", "times_logged")
        .agg(F.count("*").alias("num_pairs"))
    )


def non_problem_actions(log_df: DataFrame, step_lookup: LookupTable) -> DataFrame:
    """Count events on non-problem steps by action, and flag whether each is allowed there."""
    group_cols = [*split_key(log_df), "action"]
    step_counts_df = log_df.where(is_event()).groupBy(*group_cols, "step_id").count()
    return (
        step_lookup.attach(step_counts_df)
        .where(~F.col("is_problem"))
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("num_rows"), F.count("*").alias("num_steps"))
        .withColumn("is_allowed", is_action(*NON_PROBLEM_ACTIONS))
    )


def median_views(pairs_df: DataFrame) -> DataFrame:
    """Count problem steps by their median number of views per viewer."""
    viewers_df = pairs_df.where(F.col("is_problem") & _has_action("viewed"))
    views_df = viewers_df.select("step_id", F.col("viewed").alias("value"))
    medians_df = compute_quantiles(views_df, ["step_id"], {"median_views": 0.5})
    return medians_df.groupBy("median_views").agg(F.count("*").alias("num_steps"))


def impute_missing_actions(features_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Add implied but unlogged actions to the base feature counts.

    Any activity on a step implies `discovered`, discovering a non-problem step implies `passed`,
    and any activity on a problem step implies at least one `viewed`.
    """
    key_cols = learner_key(features_df)
    conditions = missing_action_conditions()
    imputation_rules = {
        "discovered": conditions["undiscovered_problem"]
        | conditions["undiscovered_non_problem"],
        "passed": conditions["undiscovered_non_problem"],
        "viewed": conditions["unviewed_problem"],
    }
    missing_df = pairs_df.groupBy(*key_cols).agg(
        *[
            F.count_if(condition).alias(f"lost_{action}")
            for action, condition in imputation_rules.items()
        ]
    )
    imputed_cols = {
        action: F.col(action) + F.zeroifnull(f"lost_{action}")
        for action in imputation_rules
    }
    # Repartition the per-user rows so the two sides' hash tables are not built in the same task.
    joined_df = features_df.repartition(*key_cols).join(
        missing_df.repartition(*key_cols), key_cols, "left"
    )
    return joined_df.withColumns(imputed_cols).select(features_df.columns)
