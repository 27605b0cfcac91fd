"""The registry of outlier learners to exclude from model training, with the reasons for each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursecast.functions.clock import SECONDS_PER_DAY, period_index
from coursecast.operators.audits import rule_violation_conditions
from coursecast.operators.tables import union_with_tag
from coursecast.runtime import checkpoint


def outlier_registry(
    windowed_log: DataFrame,
    user_step_counts: DataFrame,
    lifetime_counts: DataFrame,
    listed_ids: DataFrame,
    most_undiscovered: int = 6,
    busiest_day: int = 2,
    most_active: int = 20,
) -> DataFrame:
    """Return one row per outlier user, with a flag for each exclusion reason.

    Args:
        windowed_log: the timed training log, filtered to the observation window.
        user_step_counts: the output of `count_user_step_actions` for that window.
        lifetime_counts: `user_id` and `num_rows` over the full log.
        listed_ids: user IDs manually selected by an analyst.
        most_undiscovered, busiest_day, most_active: the number of top users to flag per ranking.
    """
    violation_conditions = rule_violation_conditions()
    violation_counts = checkpoint(
        user_step_counts.groupBy("user_id").agg(
            *[
                F.count_if(violation_conditions[rule]).alias(rule)
                for rule in ("missing_attempt", "correct_not_passed", "undiscovered")
            ]
        )
    )
    daily_counts = windowed_log.groupBy(
        "user_id", period_index(F.col("elapsed_seconds"), SECONDS_PER_DAY)
    ).count()
    peak_counts = daily_counts.groupBy("user_id").agg(F.max("count").alias("peak"))
    users_by_reason = {
        "listed": listed_ids,
        "missing_attempt": violation_counts.where(F.col("missing_attempt") > 0),
        "correct_not_passed": violation_counts.where(F.col("correct_not_passed") > 0),
        "most_undiscovered": _top_users(
            violation_counts, "undiscovered", most_undiscovered
        ),
        "busiest_day": _top_users(peak_counts, "peak", busiest_day),
        "most_active": _top_users(lifetime_counts, "num_rows", most_active),
    }
    outliers = union_with_tag(
        "reason", {name: ids.select("user_id") for name, ids in users_by_reason.items()}
    )
    return outliers.groupBy("user_id").agg(
        *[F.bool_or(F.col("reason") == name).alias(name) for name in users_by_reason]
    )


def _top_users(users: DataFrame, metric_col: str, k: int) -> DataFrame:
    return (
        users.where(F.col(metric_col) > 0)
        .orderBy(F.desc(metric_col), "user_id")
        .limit(k)
    )
