"""Test distributions, correlations and metrics against NumPy, pandas and reference formulas."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coursecast.operators import distributions, metrics
from coursecast.operators.tables import create_local_df
from coursecast.plans import activity, statistics
from tests.support import (
    LARGE_SCALE_CONF,
    pairwise_auc,
    query_to_pandas,
    rows,
    spark_settings,
)

HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)
NUMBER_STRATEGY = st.one_of(st.integers(-3, 3).map(float), st.floats(-1e6, 1e6))
SCORED_SCHEMA = "score double, passed_course int"


@HYPOTHESIS_SETTINGS
@given(
    st.lists(st.lists(NUMBER_STRATEGY, min_size=1, max_size=60), min_size=3, max_size=8)
)
def test_quantile_interpolation_matches_numpy(spark, groups):
    probs = {"lowest": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "highest": 1.0}
    records = [
        (idx, value) for idx, values in enumerate(groups) for value in [*values, None]
    ]
    with spark_settings(spark, LARGE_SCALE_CONF):
        df = create_local_df(spark, records, "no int, value double")
        actual = rows(distributions.compute_quantiles(df, ["no"], probs))
    expected = [
        (idx, *np.quantile(group, [*probs.values()]))
        for idx, group in enumerate(groups)
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-6)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(NUMBER_STRATEGY, min_size=1, max_size=40),
    st.lists(NUMBER_STRATEGY, min_size=1, max_size=40),
)
def test_roc_auc_matches_pairwise_definition(spark, positives, negatives):
    records = [(score, 1) for score in positives] + [(score, 0) for score in negatives]
    expected = pairwise_auc(*zip(*records, strict=True))
    with spark_settings(spark, LARGE_SCALE_CONF):
        df = create_local_df(spark, records, SCORED_SCHEMA)
        exact = metrics.roc_auc(df).first()
        approx = metrics.approx_roc_auc(df).first()
    assert exact == (len(positives), len(negatives), pytest.approx(expected))
    assert approx == (
        len(positives),
        len(negatives),
        pytest.approx(expected, abs=0.0012),
    )


def test_auc_gives_ties_half_credit_and_is_null_for_single_class(spark):
    df = create_local_df(spark, [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0)], SCORED_SCHEMA)
    assert metrics.roc_auc(df).first().roc_auc == 0.875
    assert metrics.accuracy(df).first().accuracy == 0.75
    assert metrics.roc_auc(df.where("passed_course = 1")).first() == (2, 0, None)
    assert metrics.approx_roc_auc(df.where("passed_course = 0")).first() == (0, 2, None)


def test_approx_auc_meets_error_bound_for_tightly_clustered_scores(spark):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "int(id % 6 = 0) AS passed_course",
        "0.5 + 1e-9 * (randn(1) + int(id % 6 = 0)) AS score",
    )
    exact_auc = metrics.roc_auc(df).first().roc_auc
    assert metrics.approx_roc_auc(df).first().approx_auc == pytest.approx(
        exact_auc, abs=0.0012
    )


def test_correlations_match_pandas_over_all_training_windows(spark, odd_dir):
    users_pdf = query_to_pandas(
        odd_dir,
        "FROM window_learners JOIN engagement USING (cut, split_name, user_id) "
        "WHERE split_name = 'train'",
    )
    ranks = users_pdf.rank(numeric_only=True)
    report_pdf = (
        statistics.correlation_tests(spark, odd_dir).toPandas().set_index("test_name")
    )
    assert set(report_pdf.num_users) == {len(users_pdf)}
    assert report_pdf.coefficient.to_dict() == pytest.approx(
        {
            "actions_vs_timestamps": users_pdf.num_actions.corr(
                users_pdf.num_timestamps
            ),
            "event_hours_vs_days": ranks.uniq_hour_evn.corr(ranks.num_days),
            "event_hours_vs_submission_hours": ranks.uniq_hour_evn.corr(
                ranks.uniq_hour_sub
            ),
        }
    )


def test_feature_clustering_follows_ward_linkage(spark, odd_dir):
    long_pdf = query_to_pandas(odd_dir, "FROM model_values")
    wide_pdf = long_pdf.pivot(index="user_id", columns="feature", values="value")
    corr_matrix = wide_pdf.loc[:, wide_pdf.nunique() > 1].corr("spearman")

    def compute_sse(cluster):
        points = corr_matrix.loc[sorted(cluster)].to_numpy()
        return ((points - points.mean(0)) ** 2).sum()

    clusters = [frozenset([feature]) for feature in corr_matrix]
    for merge in (
        statistics.correlated_feature_groups(spark, odd_dir)
        .orderBy("merge_no")
        .collect()
    ):
        pairs = combinations(clusters, 2)
        costs = {
            a | b: compute_sse(a | b) - compute_sse(a) - compute_sse(b)
            for a, b in pairs
        }
        merged = frozenset(merge.members.split(","))
        assert merge.num_features == len(merged)
        assert costs[merged] == pytest.approx(min(costs.values()), abs=1e-12)
        assert merge.distance**2 == pytest.approx(2 * costs[merged], abs=1e-12)
        clusters = [cluster for cluster in clusters if not cluster & merged] + [merged]
    assert len(clusters) == 1


def test_every_feature_group_has_one_representative(spark, odd_dir):
    features_pdf = statistics.feature_group_representatives(spark, odd_dir).toPandas()
    assert features_pdf.position.tolist() == list(range(1, len(features_pdf) + 1))
    assert features_pdf.group_no.is_monotonic_increasing
    assert 1 < features_pdf.group_no.max() < len(features_pdf)
    for _, group in features_pdf.groupby("group_no"):
        predictive_power = (group.roc_auc - 0.5).abs()
        assert predictive_power[group.is_representative].tolist() == [
            predictive_power.max()
        ]


def test_approx_quantiles_have_expected_rank(spark, odd_dir):
    exact = (
        query_to_pandas(odd_dir, "FROM feature_values")
        .groupby(["split_name", "feature"])
        .value
    )
    estimates = statistics.approx_feature_quantiles(spark, odd_dir).collect()
    assert len(estimates) == 2 * 7 * 4
    for row in estimates:
        values = exact.get_group((row.split_name, row.feature))
        assert row.num_users == len(values)
        assert (
            (values < row.estimate).mean()
            <= row.pct / 100
            <= (values <= row.estimate).mean()
        )


def test_approx_auc_meets_error_bound_for_continuous_scores(spark, odd_dir):
    pdf = query_to_pandas(odd_dir, "FROM window_learners WHERE split_name = 'train'")
    pdf["correct_ratio"] = (pdf.correct / (pdf.correct + pdf.wrong)).fillna(-1)
    actual = dict(
        rows(statistics.approx_roc_auc(spark, odd_dir), "score_name", "approx_auc")
    )
    score_names = ("aps", "correct_ratio")
    expected = {
        name: pairwise_auc(pdf[name], pdf.passed_course) for name in score_names
    }
    assert actual == pytest.approx(expected, abs=0.0012)


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_approx_distinct_counts_per_user_are_within_five_percent(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    exact = query_to_pandas(
        data_dir, "FROM learners WHERE cut = 'full' AND split_name = 'train'"
    )
    joined_pdf = exact.merge(
        activity.approx_user_footprints(spark, data_dir).toPandas()
    )
    assert len(joined_pdf) == len(exact)
    assert (joined_pdf.approx_timestamps <= joined_pdf.num_actions).all()
    np.testing.assert_allclose(
        joined_pdf.approx_timestamps, joined_pdf.num_timestamps, rtol=0.05
    )
    np.testing.assert_allclose(joined_pdf.approx_steps, joined_pdf.num_steps, rtol=0.05)
