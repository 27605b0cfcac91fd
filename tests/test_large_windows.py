"""Test observation windows when the table of learner start times is too large to broadcast."""

import re
from unittest.mock import Mock

import pytest

from coursecast.functions.clock import SECONDS_PER_DAY
from coursecast.operators import joins, logs
from coursecast.operators.activity import (
    compute_activity_metrics,
    compute_user_activity_stats,
)
from coursecast.operators.features import step_features, time_features
from coursecast.operators.logs import last_steps
from coursecast.operators.periods import period_report
from coursecast.operators.tables import training_rows
from coursecast.plans.course import Course
from coursecast.settings import BROADCAST_ROWS
from tests.support import make_log, rows, spark_settings, make_view_events


@pytest.mark.usefixtures("large_scale")
def test_distinct_second_count_reuses_window_partitioning(spark, capsys):
    daily_events = make_view_events(
        *range(0, 100 * SECONDS_PER_DAY, SECONDS_PER_DAY), user=1
    )
    stats_df = compute_user_activity_stats(
        Course(
            make_log(spark, daily_events + make_view_events(5, 5, 6, 6, user=2))
        ).window
    )
    stats_df.explain()
    assert "ENSURE_REQUIREMENTS" not in capsys.readouterr().out
    assert rows(stats_df) == [(1, 3, 3, 1, 1.0), (2, 4, 2, 1, 2.0)]


@pytest.mark.usefixtures("large_scale")
def test_second_and_step_counts_use_separate_shuffles(spark, capsys):
    log_df = make_log(spark, make_view_events(5, 5, 6)).selectExpr(
        "if(step_id = 1, 'train', 'score')", "*"
    )
    stats_df = compute_user_activity_stats(
        Course(log_df.toDF("split_name", *log_df.columns[1:])).window
    )
    stats_df.explain()
    assert capsys.readouterr().out.count("REPARTITION_BY_COL") == 2
    assert rows(stats_df) == [("train", 1, 3, 2, 1, 1.5)]


def test_activity_metrics_scan_log_once(spark, capsys):
    window_df = Course(
        make_log(spark, make_view_events(5, 5, 6))
    ).window.localCheckpoint()
    metrics_df = compute_activity_metrics(window_df, ["correct", "aps"])
    metrics_df.explain()
    assert capsys.readouterr().out.count("Scan ExistingRDD") == 1
    assert rows(metrics_df) == [("aps", 1.5), ("correct", 0.0)]


@pytest.mark.usefixtures("large_scale")
def test_period_report_reshuffles_only_most_active_user_rows(spark, capsys):
    log_df = make_log(
        spark, make_view_events(5, user=1) + make_view_events(5, 6, user=2)
    ).localCheckpoint()
    report_df = period_report(Course(log_df).window, [24])
    report_df.explain()
    assert re.search(
        r"Filter .*user_id#\d+L = 2.*\n.*Scan ExistingRDD", capsys.readouterr().out
    )
    assert rows(report_df, "record_user_id", "record_actions", "record_steps") == [
        (2, 2, 1)
    ]


@pytest.mark.usefixtures("large_scale")
def test_materialized_window_aggregates_without_shuffle(spark, capsys):
    events = [
        row
        for user in range(20)
        for row in make_view_events(
            5, SECONDS_PER_DAY, 9 * SECONDS_PER_DAY, user=user, step=user
        )
    ]
    log_df = make_log(spark, events)
    tables_before = spark.catalog.listTables()
    materialized_df = Course(log_df).for_many_passes().window
    lazy_df = Course(log_df).window
    for aggregate in (last_steps, step_features, time_features):
        aggregate(materialized_df).explain()
        assert "Exchange" not in capsys.readouterr().out
        assert rows(aggregate(materialized_df)) == rows(aggregate(lazy_df))
    assert spark.catalog.listTables() == tables_before


@pytest.mark.usefixtures("large_scale")
def test_training_split_reuses_materialized_window(spark, odd_dir, capsys, monkeypatch):
    full_course = Course.both_splits(spark, odd_dir).for_many_passes()
    monkeypatch.delattr(joins, "stash_in_buckets")
    monkeypatch.delattr(joins, "stash")
    train_split = full_course.training_part().for_many_passes()
    expected = Course.training(spark, odd_dir)
    train_split.base_features.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert rows(training_rows(train_split.base_features)) == rows(
        expected.base_features
    )
    assert rows(training_rows(train_split.starts.table)) == rows(expected.starts.table)


@pytest.mark.parametrize("name", ["window", "per_source_window"])
def test_window_filters_hot_and_regular_keys_in_one_scan(spark, odd_dir, capsys, name):
    log_df = Course.both_splits(spark, odd_dir).log.localCheckpoint()
    expected = rows(getattr(Course(log_df), name))
    with spark_settings(spark, {BROADCAST_ROWS.key: "10"}):
        window_df = getattr(Course(log_df), name)
    window_df.explain()
    assert len(re.findall(r"Scan ExistingRDD\[.*step_id", capsys.readouterr().out)) == 1
    assert rows(window_df) == expected


def test_materialized_window_sorts_only_latest_timestamps(
    spark, odd_dir, capsys, monkeypatch
):
    expected = rows(Course.both_splits(spark, odd_dir).window_ends)
    monkeypatch.setattr(logs, "last_steps", Mock(wraps=last_steps))
    with spark_settings(spark, {BROADCAST_ROWS.key: "10"}):
        course = Course.both_splits(spark, odd_dir).for_many_passes()
    assert rows(course.window_ends) == expected
    (input_df,) = logs.last_steps.call_args.args
    last_steps(input_df).explain()
    assert "Exchange" not in capsys.readouterr().out
    timestamps_df = input_df.select("split_name", "user_id", "timestamp").distinct()
    assert max(
        rows(timestamps_df.groupBy("split_name", "user_id").count(), "count")
    ) == (2,)
