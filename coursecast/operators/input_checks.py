"""Data quality checks for the four input logs, tagged by split. Checks only report; they never fail a job."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursecast.functions.actions import to_indicator, is_action, is_event, sum_columns
from coursecast.operators.logs import is_complete
from coursecast.operators.tables import (
    explode_by_conditions,
    explode_variants,
    create_local_df,
    fill_missing_keys,
)
from coursecast.runtime import stash
from coursecast.schema import (
    ACTIONS,
    EVENT,
    EVENT_ACTIONS,
    EXPECTED_ACTIONS,
    SCORE,
    SPLIT,
    SPLITS,
    SUBMISSION_STATUSES,
    TRAIN,
    table_name,
)

TABLE_KEY = [SPLIT, "source"]
TABLES = tuple(product(SPLITS, EXPECTED_ACTIONS))
OTHER_SPLIT = {TRAIN: SCORE, SCORE: TRAIN}
NULL_COUNT_COLUMNS = {
    f"null_{name}s": name for name in ("step_id", "timestamp", "user_id", "action")
}

# Columns of `build_data_quality_report` that are 0 or false when the input has no issues.
FINDING_COLUMNS = (
    *NULL_COUNT_COLUMNS,
    "unknown_action_rows",
    "absent_actions",
    "shared_users",
    "unshared_steps",
    "overlaps_in_time",
    "users_without_events",
)


def _table_name() -> Column:
    return F.format_string(table_name("%s", "%s"), *TABLE_KEY).alias("table_name")


def _is_from_table(split: str, source: str) -> Column:
    return (F.col(SPLIT) == split) & (F.col("source") == source)


def _is_expected_action() -> Column:
    return F.when(is_event(), is_action(*EVENT_ACTIONS)).otherwise(
        is_action(*SUBMISSION_STATUSES)
    )


def action_domain(raw_log: DataFrame) -> DataFrame:
    """Return the row count and share of every observed or expected action in each table."""
    group_cols = [*TABLE_KEY, "action"]
    expected = create_local_df(
        raw_log.sparkSession,
        [
            (*table, action, 0)
            for table in TABLES
            for action in EXPECTED_ACTIONS[table[1]]
        ],
        f"{SPLIT} string, source string, action string, count bigint",
    )
    observed = raw_log.where(F.col("action").isNotNull()).groupBy(*group_cols).count()
    counts = (
        observed.unionByName(expected)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("num_rows"))
    )
    totals = counts.groupBy(*TABLE_KEY).agg(F.sum("num_rows").alias("table_rows"))
    return counts.join(F.broadcast(totals), TABLE_KEY).select(
        _table_name(),
        "action",
        "num_rows",
        F.try_divide("num_rows", "table_rows").alias("share"),
        _is_expected_action().alias("is_expected"),
    )


def _build_presence_flags(
    df: DataFrame, entity_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per user or step, with a presence flag named after each input table."""
    flags = [
        F.bool_or(_is_from_table(*table)).alias(table_name(*table)) for table in TABLES
    ]
    return df.groupBy(F.col(entity_col).alias("entity_id")).agg(*flags, *extra_aggs)


def _count_per_table(presence_flags: DataFrame, **conditions: Column) -> DataFrame:
    """Count each table's users or steps that match conditions on `in_counterpart` and `in_events`."""
    memberships = [
        {
            SPLIT: split,
            "source": source,
            "is_member": F.col(table_name(split, source)),
            "in_counterpart": F.col(table_name(OTHER_SPLIT[split], source)),
            "in_events": F.col(table_name(split, EVENT)),
        }
        for split, source in TABLES
    ]
    members = presence_flags.select(explode_variants(*memberships)).where("is_member")
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return members.groupBy(*TABLE_KEY).agg(*count_exprs)


def _summarize_user_steps(raw_log: DataFrame) -> DataFrame:
    """Materialize the statistics the checks need per table, user and step, in a single scan."""
    is_complete_row = is_complete()
    is_expected = _is_expected_action()
    user_step_stats = raw_log.groupBy(*TABLE_KEY, "user_id", "step_id").agg(
        F.count("*").alias("num_rows"),
        *[
            F.count_if(F.col(column).isNull()).alias(name)
            for name, column in NULL_COUNT_COLUMNS.items()
        ],
        F.count_if(is_complete_row & ~is_expected).alias("unknown_action_rows"),
        *[
            F.bool_or(is_complete_row & is_expected & is_action(action)).alias(action)
            for action in ACTIONS
        ],
        F.min(F.when(is_complete_row, F.col("timestamp"))).alias("min_timestamp"),
        F.max(F.when(is_complete_row, F.col("timestamp"))).alias("max_timestamp"),
    )
    return stash(user_step_stats)


def _filter_complete_pairs(user_step_stats: DataFrame) -> DataFrame:
    return user_step_stats.where(F.isnotnull("min_timestamp"))


def build_data_quality_report(raw_log: DataFrame) -> DataFrame:
    """Report each table's nulls, unknown or missing actions, time range and overlap with the other split."""
    user_step_stats = _summarize_user_steps(raw_log)
    table_stats = user_step_stats.groupBy(*TABLE_KEY).agg(
        *sum_columns(["num_rows", *NULL_COUNT_COLUMNS, "unknown_action_rows"]),
        sum(to_indicator(F.bool_or(action)) for action in ACTIONS)
        .cast("long")
        .alias("seen_actions"),
        F.min("min_timestamp").alias("min_timestamp"),
        F.max("max_timestamp").alias("max_timestamp"),
    )
    valid_pairs = _filter_complete_pairs(user_step_stats)
    is_shared = F.col("in_counterpart")
    match_all = F.lit(True)
    users = _count_per_table(
        _build_presence_flags(valid_pairs, "user_id"),
        num_users=match_all,
        shared_users=is_shared,
        users_without_events=~F.col("in_events"),
    )
    steps = _count_per_table(
        _build_presence_flags(valid_pairs, "step_id"),
        num_steps=match_all,
        unshared_steps=~is_shared,
    )

    joined = table_stats.join(users, TABLE_KEY, "left").join(steps, TABLE_KEY, "left")
    count_cols = [
        name
        for name in joined.columns[len(TABLE_KEY) :]
        if not name.endswith("_timestamp")
    ]
    report = fill_missing_keys(
        joined, TABLES, f"{SPLIT} string, source string", zeros=count_cols
    )

    source_window = Window.partitionBy("source")
    both_have_rows = F.count("min_timestamp").over(source_window) == len(SPLITS)
    ranges_overlap = F.max("min_timestamp").over(source_window) <= F.min(
        "max_timestamp"
    ).over(source_window)
    num_expected = F.when(is_event(), len(EVENT_ACTIONS)).otherwise(
        len(SUBMISSION_STATUSES)
    )
    return report.select(
        _table_name(),
        "num_rows",
        *NULL_COUNT_COLUMNS,
        "unknown_action_rows",
        (num_expected - F.col("seen_actions")).alias("absent_actions"),
        "min_timestamp",
        "max_timestamp",
        "num_users",
        "num_steps",
        "shared_users",
        "unshared_steps",
        (both_have_rows & ranges_overlap).alias("overlaps_in_time"),
        "users_without_events",
    )


def find_split_mismatches(raw_log: DataFrame) -> DataFrame:
    """List the users and steps flagged by `build_data_quality_report`, one row per `finding` and ID."""
    train_events, train_submissions, score_events, score_submissions = (
        F.col(table_name(*table)) for table in TABLES
    )
    user_findings = {
        "user_in_both_splits": train_events & score_events,
        "train_submitter_without_events": train_submissions & ~train_events,
        "score_submitter_without_events": score_submissions & ~score_events,
    }
    step_findings = {
        "event_step_only_train": train_events & ~score_events,
        "event_step_only_score": score_events & ~train_events,
        "submission_step_only_train": train_submissions & ~score_submissions,
        "submission_step_only_score": score_submissions & ~train_submissions,
    }
    # Steps that scoring learners attempt but never submit just come too late in the course for them.
    attempted = F.bool_or(
        _is_from_table(SCORE, EVENT) & F.col("started_attempt")
    ).alias("attempted")
    valid_pairs = _filter_complete_pairs(_summarize_user_steps(raw_log))
    users = explode_by_conditions(
        _build_presence_flags(valid_pairs, "user_id"), "finding", user_findings
    )
    steps = explode_by_conditions(
        _build_presence_flags(valid_pairs, "step_id", attempted),
        "finding",
        step_findings,
    )
    is_unanswered = F.col("finding") == "submission_step_only_train"
    attempted_in_score = F.when(is_unanswered, F.col("attempted")).alias(
        "attempted_in_score"
    )
    findings = users.unionByName(steps, allowMissingColumns=True)
    return findings.select("finding", "entity_id", attempted_in_score)
