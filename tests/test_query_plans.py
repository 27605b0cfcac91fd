"""Test physical plan properties that affect performance on a cluster."""

import re

import pytest

from coursecast.operators import activity, logs
from coursecast.operators.input_checks import build_data_quality_report
from coursecast.plans import audits, features
from coursecast.plans.course import Course
from coursecast.sources.logs import read_raw_logs
from tests.support import spark_settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_null_and_action_filters_are_pushed_down_to_parquet(spark, sample_dir, plan_of):
    plan = plan_of(Course.training(spark, sample_dir).finishers)
    pushed_filters = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert len(pushed_filters) == 2
    assert all(
        "IsNotNull(timestamp)" in filters and ",correct)" in filters
        for filters in pushed_filters
    )


def test_unneeded_tables_are_not_scanned(spark, sample_dir, plan_of):
    assert "submissions" not in plan_of(audits.audit_once_only(spark, sample_dir))
    assert "score_" not in plan_of(Course.both_splits(spark, sample_dir).finishers)


def test_small_course_window_does_not_shuffle_log(spark, sample_dir, plan_of):
    assert "Exchange hashpartitioning" not in plan_of(
        Course.both_splits(spark, sample_dir).window
    )


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize(
    "job", [features.per_source_feature_matrix, features.period_panel, audits.log_audit]
)
def test_large_scale_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, plan_of, job
):
    plan = plan_of(job(spark, sample_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_last_steps_sorts_only_after_hash_aggregation(spark, sample_dir, plan_of):
    plan = plan_of(logs.last_steps(Course.training(spark, sample_dir).window))
    assert "Sort" not in plan[plan.index("HashAggregate") :]


def test_user_activity_stats_avoid_expand_operator(spark, sample_dir, plan_of):
    assert "Expand" not in plan_of(
        activity.compute_user_activity_stats(Course.training(spark, sample_dir).log)
    )


def test_data_quality_report_reads_materialized_summary(spark, sample_dir, plan_of):
    plan = plan_of(build_data_quality_report(read_raw_logs(spark, sample_dir)))
    assert "stash-" in plan and "train_events.parquet" not in plan
