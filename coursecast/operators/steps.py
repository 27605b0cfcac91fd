"""Step-level statistics: problem classification, difficulty and common exit steps."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.functions.actions import (
    action_counts,
    correct_rate,
    is_action,
    is_submission,
    row_total,
)
from coursecast.operators.correlation import pearson_matrix
from coursecast.operators.joins import LookupTable
from coursecast.operators.logs import last_steps
from coursecast.operators.ranking import with_row_number, top_k_per_group
from coursecast.operators.tables import (
    explode_by_conditions,
    explode_variants,
    create_local_df,
)
from coursecast.runtime import run_concurrently
from coursecast.schema import LABEL, SUBMISSION_STATUSES, learner_key

# Step list sizes, and the attempt count a step must exceed to be classified as hard.
NUM_EXIT_STEPS = 10
NUM_HARDEST_STEPS = 20
MIN_ATTEMPTS = 1_000

# Maps each step list name to its source column in the output of `get_first_and_last_rows`.
END_STEP_COLUMNS = {
    "last_action": "last_step_id",
    "last_submission": "last_sub_step_id",
    "first_action": "first_step_id",
}
STEP_PAIR_SCHEMA = (
    "min_attempts int, step_a bigint, step_b bigint, num_users bigint, pearson_r double"
)


@dataclass(frozen=True)
class StepLists:
    """Step IDs used to build per-step features. A list left as None omits its features."""

    last_action: tuple[int, ...] | None = None
    last_submission: tuple[int, ...] | None = None
    hard: tuple[int, ...] | None = None


def classify_steps(log: DataFrame) -> LookupTable:
    """Build a step lookup table where `is_problem` flags steps with at least one submission."""
    step_classes_df = log.groupBy("step_id").agg(
        F.bool_or(is_submission()).alias("is_problem")
    )
    return LookupTable(step_classes_df, ["step_id"])


def compute_success_rates(log: DataFrame) -> DataFrame:
    """Count correct and wrong submissions per step and compute the success rate."""
    submissions_df = log.where(is_submission() & is_action(*SUBMISSION_STATUSES))
    counts_df = submissions_df.groupBy("step_id").agg(
        *action_counts(SUBMISSION_STATUSES)
    )
    return counts_df.withColumn("correct_rate", correct_rate())


def rank_steps_by_difficulty(
    log: DataFrame, k: int = NUM_HARDEST_STEPS, min_attempts: int = MIN_ATTEMPTS
) -> DataFrame:
    """Rank steps with submissions by ascending success rate and flag the hard ones."""
    ranked_df = with_row_number(
        compute_success_rates(log), [], ["correct_rate", "step_id"], "difficulty_rank"
    )
    has_enough_attempts = F.col("correct") + F.col("wrong") > min_attempts
    return ranked_df.withColumn(
        "is_hard", (F.col("difficulty_rank") <= k) & has_enough_attempts
    )


def get_hardest_steps(log: DataFrame, k: int = NUM_HARDEST_STEPS) -> dict[int, int]:
    """Return attempt counts by step ID for the `k` steps with the lowest success rate."""
    hardest_rows = (
        compute_success_rates(log).orderBy("correct_rate", "step_id").limit(k).collect()
    )
    return {row.step_id: row.correct + row.wrong for row in hardest_rows}


def filter_steps_by_attempts(
    attempts_by_step: dict[int, int], min_attempts: int = MIN_ATTEMPTS
) -> tuple[int, ...]:
    """Return the sorted IDs of steps with more than `min_attempts` attempts. May be empty."""
    return tuple(
        sorted(step for step, count in attempts_by_step.items() if count > min_attempts)
    )


def find_common_end_steps(
    ends: DataFrame,
    list_names: Sequence[str],
    k: int = NUM_EXIT_STEPS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return the top `k` first or last steps by learner count for each named list.

    Args:
        ends: the output of `get_first_and_last_rows`.
        list_names: keys of `END_STEP_COLUMNS`.
        extra: additional aggregate expressions over each step's learners.
    """
    variants = [
        {"list_name": name, "step_id": F.col(END_STEP_COLUMNS[name])}
        for name in list_names
    ]
    counts_df = (
        ends.select("*", explode_variants(*variants))
        .where(F.col("step_id").isNotNull())
        .groupBy("list_name", "step_id")
        .agg(F.count("*").alias("num_users"), *extra)
    )
    top_steps_df = top_k_per_group(
        counts_df, ["list_name"], [F.desc("num_users"), "step_id"], k
    )
    return top_steps_df.select("list_name", "place", *counts_df.columns[1:])


def get_exit_steps(
    ends: DataFrame, k: int = NUM_EXIT_STEPS
) -> dict[str, tuple[int, ...]]:
    """Return the `k` most common steps for `last_action` and `last_submission`, sorted by ID."""
    list_names = ("last_action", "last_submission")
    top_rows = find_common_end_steps(ends, list_names, k).collect()
    return {
        name: tuple(sorted(row.step_id for row in top_rows if row.list_name == name))
        for name in list_names
    }


def fit_step_lists(
    window_df: DataFrame,
    num_exit_steps: int = NUM_EXIT_STEPS,
    num_hardest: int = NUM_HARDEST_STEPS,
    min_attempts: int = MIN_ATTEMPTS,
    ends: DataFrame | None = None,
) -> StepLists:
    """Fit all three step lists on training windows, to be applied unchanged to any other log.

    Pass the windows' precomputed `last_steps` as `ends` to avoid recomputing them.
    """
    exit_steps, attempts_by_step = run_concurrently(
        window_df.sparkSession,
        lambda: get_exit_steps(
            last_steps(window_df) if ends is None else ends, num_exit_steps
        ),
        lambda: get_hardest_steps(window_df, num_hardest),
    )
    return StepLists(
        **exit_steps, hard=filter_steps_by_attempts(attempts_by_step, min_attempts)
    )


def step_feature(step_id: int) -> str:
    """Return the name of the column that counts a learner's correct submissions to a step."""
    return f"step_id_{step_id}"


def solves(*step_ids: int) -> Column:
    """Return a predicate matching correct submissions to any of the given steps."""
    return is_submission() & is_action("correct") & F.col("step_id").isin(*step_ids)


def step_solve_counts(log: DataFrame, step_ids: Sequence[int]) -> DataFrame:
    """Count correct submissions, one column per step, for learners who solved any of the steps."""
    correct_df = log.where(solves(*step_ids))
    if not step_ids:
        return correct_df.select(*learner_key(log))
    count_exprs = [
        F.count_if(F.col("step_id") == step).alias(step_feature(step))
        for step in step_ids
    ]
    return correct_df.groupBy(*learner_key(log)).agg(*count_exprs)


def solved_step_confusion(
    window_df: DataFrame, labels_df: DataFrame, min_attempts: int = MIN_ATTEMPTS
) -> DataFrame:
    """Compute a confusion matrix of "solved" against the label for each of the hardest steps."""
    attempts_by_step = get_hardest_steps(window_df)
    is_positive = F.col(LABEL) == 1
    num_positives, num_negatives = labels_df.agg(
        F.count_if(is_positive), F.count_if(~is_positive)
    ).first()
    solver_counts_df = (
        window_df.where(solves(*attempts_by_step))
        .select("user_id", "step_id")
        .distinct()
        .join(labels_df, "user_id")
        .groupBy("step_id")
        .agg(
            F.count_if(is_positive).alias("finished"),
            F.count_if(~is_positive).alias("left"),
        )
    )
    steps_df = create_local_df(
        window_df.sparkSession,
        attempts_by_step.items(),
        "step_id bigint, attempts bigint",
    )
    return (
        steps_df.join(solver_counts_df, "step_id", "left")
        .fillna(0)
        .select(
            "step_id",
            (F.col("attempts") > min_attempts).alias("is_hard"),
            (num_negatives - F.col("left")).alias("true_negatives"),
            F.col("left").alias("false_positives"),
            (num_positives - F.col("finished")).alias("false_negatives"),
            F.col("finished").alias("true_positives"),
        )
    )


def hard_step_correlations(
    window_df: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    """Correlate correct submission counts between hard steps, per attempt threshold, in one pass.

    Each threshold includes only learners who solved at least one of its steps.
    """
    attempts_by_step = get_hardest_steps(window_df)
    steps_by_threshold = {
        threshold: filter_steps_by_attempts(attempts_by_step, threshold)
        for threshold in thresholds
    }
    step_pairs_df = create_local_df(
        window_df.sparkSession,
        [
            (threshold, a, b, step_feature(a), step_feature(b))
            for threshold, steps in steps_by_threshold.items()
            for a, b in combinations(steps, 2)
        ],
        "min_attempts int, step_a bigint, step_b bigint, feature_a string, feature_b string",
    )
    all_steps = steps_by_threshold[min(thresholds)]
    if len(all_steps) < 2:
        return create_local_df(window_df.sparkSession, [], STEP_PAIR_SCHEMA)

    solved_conditions = {
        threshold: row_total([step_feature(step) for step in steps]) > 0
        for threshold, steps in steps_by_threshold.items()
        if steps
    }
    counts_df = explode_by_conditions(
        step_solve_counts(window_df, all_steps), "min_attempts", solved_conditions
    )
    correlations_df = pearson_matrix(
        counts_df, [step_feature(step) for step in all_steps], ["min_attempts"]
    )
    return (
        step_pairs_df.join(
            correlations_df, ["min_attempts", "feature_a", "feature_b"], "left"
        )
        .fillna(0, ["num_users"])
        .select("min_attempts", "step_a", "step_b", "num_users", "pearson_r")
    )
