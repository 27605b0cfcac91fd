"""Test models on synthetic data with a known signal."""

import math
import time
from dataclasses import dataclass, field
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursecast.models import permutation
from coursecast.models.forest import Forest, balanced_class_weight
from coursecast.models.isolation import IsolationForest
from coursecast.models.training import TrainingSet, assign_splits
from tests.support import pairwise_auc, predict_probabilities, rows

FOREST = Forest(num_trees=12, max_depth=4)
SIGNAL_FEATURES = {"strong", "weak"}


@pytest.mark.usefixtures("large_scale")
@pytest.mark.parametrize(("size", "every"), [(1, 1), (7, 3), (30, 99), (1_003, 6)])
def test_holdout_and_folds_are_exactly_stratified(spark, size, every):
    label_expr = f"int(id % {every} = 0) AS passed_course"
    labels_df = spark.range(size).selectExpr("id AS user_id", label_expr)
    splits_pdf = assign_splits(labels_df).toPandas()
    holdout_size = math.ceil(size / 10)
    assert splits_pdf.is_holdout.sum() == holdout_size
    for _, class_pdf in splits_pdf.groupby("passed_course"):
        assert (
            abs(class_pdf.is_holdout.sum() - holdout_size * len(class_pdf) / size) < 1
        )
        assert np.ptp(np.bincount(class_pdf.fold_no, minlength=10)) <= 1


def test_splits_depend_on_seed_not_row_order_or_partitioning(spark, frame):
    labels_df = spark.createDataFrame(frame[["user_id", "passed_course"]])
    splits = rows(assign_splits(labels_df))
    assert (
        rows(assign_splits(labels_df.orderBy(F.desc("user_id")).repartition(3)))
        == splits
    )
    assert rows(assign_splits(labels_df, seed=1)) != splits


def test_prepare_rejects_empty_training_set(data):
    with pytest.raises(ValueError, match="no learners"):
        TrainingSet.prepare(
            data.rows.select("user_id", "strong", "passed_course").limit(0)
        )


def test_balanced_class_weights_have_equal_totals(data):
    subsets = {1_200: F.lit(True), 100: F.col("user_id") < 100}
    for size, class_sizes in zip(
        subsets, data.class_sizes([*subsets.values()]), strict=True
    ):
        subset_df = data.rows.where(subsets[size])
        weighted_pdf = subset_df.select(
            "passed_course", balanced_class_weight(class_sizes)
        ).toPandas()
        totals = weighted_pdf.groupby("passed_course").weight.sum()
        assert totals.tolist() == pytest.approx([size / 2] * 2, rel=1e-3)


def test_truncated_deep_forest_matches_shallow_forest(spark, data):
    deep_model = FOREST.fit(data)
    shallow_model = Forest(num_trees=12, max_depth=2).fit(data)
    predictions = (
        data.rows.select("user_id", deep_model.at_depths(spark, [2, 4]))
        .orderBy("user_id")
        .collect()
    )
    expected = [
        predict_probabilities(model, data.rows) for model in (shallow_model, deep_model)
    ]
    np.testing.assert_allclose(
        [probabilities for _, probabilities in predictions], np.transpose(expected)
    )


def count_learners_per_leaf(trees, feature_matrix):
    leaf_ids = trees.with_values(np.arange(len(trees.value))).leaf_values(
        feature_matrix
    )
    return np.bincount(leaf_ids.ravel(), minlength=len(trees.value))[trees.is_leaf]


def test_smallest_leaf_equals_min_leaf_on_large_dataset(spark):
    feature_exprs = [f"rand({i}) AS x{i}" for i in range(4)]
    df = spark.range(100_000).selectExpr(
        "id AS user_id", *feature_exprs, "int(id % 2) AS passed_course"
    )
    training_set = TrainingSet.undivided(df, partition_users=25_000)
    forest = Forest(num_trees=2, min_leaf=10).fit(training_set)
    trees = forest.additive_trees(spark)
    scored_pdf = forest.score(training_set.rows).toPandas()
    assert training_set.rows.rdd.getNumPartitions() == 4
    assert scored_pdf.p_complete.count() == 100_000
    assert np.bincount(trees.tree, trees.is_leaf).min() > 4_096
    assert (
        count_learners_per_leaf(
            trees, scored_pdf[list(training_set.features)].to_numpy()
        ).min()
        == 10
    )


def test_max_users_forest_trains_on_stratified_sample_and_scores_all_rows(
    spark, frame, data
):
    sample_pdf = data.sample((150, 50), seed=1).rows.toPandas()
    assert sample_pdf.passed_course.value_counts().tolist() == [150, 50]
    assert sample_pdf.fold_no.nunique() == 3
    forest = Forest(num_trees=12, max_users=200).fit(data)
    trees = forest.additive_trees(spark)
    assert trees.weight[trees.roots].mean() == pytest.approx(0.632 * 200, rel=0.1)
    assert (
        pairwise_auc(predict_probabilities(forest, data.rows), frame.passed_course)
        > 0.85
    )


def test_grouped_permutation_measures_joint_feature_importance(data):
    data_with_duplicate = data.with_table(
        data.rows.selectExpr("user_id", *data.features, "strong AS twin")
    )
    groups = [("noise", "constant"), ("weak",), ("twin", "strong")]
    permuted_pdf = permutation.build_permuted_copies(
        data_with_duplicate.rows, groups[2:], seed=1
    ).toPandas()
    assert permuted_pdf.twin.equals(permuted_pdf.strong)
    assert abs(permuted_pdf.strong.corr(permuted_pdf.passed_course)) < 0.1

    report_pdf = permutation.compute_permutation_importances(
        FOREST, data_with_duplicate, groups
    ).toPandas()
    assert report_pdf.members.tolist() == ["strong,twin", "weak", "constant,noise"]
    assert (
        report_pdf.importance[0]
        > 0.2
        > report_pdf.importance[1]
        > 0.02
        > abs(report_pdf.importance[2])
    )


@dataclass(frozen=True)
class StubRecipe:
    """Stub estimator: `strong` is always important, `weak` for odd seeds, `noise` for seed 0."""

    fits: list = field(default_factory=list)
    seed: int = 0

    def fit(self, data):
        self.fits.append((self.seed + 1, data.features))
        importances = {"strong": 1, "weak": self.seed % 2, "noise": self.seed == 0}
        return SimpleNamespace(
            importances=lambda: {
                name: importances.get(name, 0) for name in data.features
            }
        )


def expected_output(trees, row, known_features, node):
    """Return a tree's output, using a weighted average of both branches for unknown features."""
    left = trees.left[node]
    right = trees.right[node]
    feature = trees.feature[node]
    if left == right:
        return trees.value[node]
    if feature in known_features:
        branch = left if row[feature] <= trees.threshold[node] else right
        return expected_output(trees, row, known_features, branch)
    outputs = [
        expected_output(trees, row, known_features, child) for child in (left, right)
    ]
    return np.average(outputs, weights=trees.weight[[left, right]])


def brute_force_shapley(trees, row, feature):
    def evaluate_coalition(coalition):
        return sum(expected_output(trees, row, coalition, root) for root in trees.roots)

    other_features = [i for i in range(len(row)) if i != feature]
    return sum(
        (evaluate_coalition({*coalition, feature}) - evaluate_coalition(set(coalition)))
        / (len(row) * math.comb(len(other_features), size))
        for size in range(len(row))
        for coalition in combinations(other_features, size)
    )


def test_isolation_forest_ranks_injected_outliers_first(spark, frame):
    input_pdf = frame.copy()
    input_pdf.loc[:9, ["strong", "weak", "noise"]] += 12
    input_df = spark.createDataFrame(input_pdf)
    features = ["strong", "weak", "noise", "constant"]
    scored_df = IsolationForest().fit(input_df, features).score(input_df)
    scored_pdf = scored_df.toPandas()
    assert set(scored_pdf.nlargest(10, "anomaly_score").user_id) == set(range(10))
    assert scored_pdf.anomaly_score.median() < 0.5
    assert (scored_pdf.verdict == np.where(scored_pdf.anomaly_score > 0.5, -1, 1)).all()
    assert rows(
        IsolationForest().fit(input_df.repartition(7), features).score(input_df)
    ) == rows(scored_df)


@pytest.mark.parametrize("size", [1, 40, 300, 200_000])
def test_isolation_trees_get_independent_full_size_samples(spark, size):
    users_df = spark.range(size).toDF("user_id")
    samples = (
        IsolationForest(num_trees=20)
        .samples(users_df, size)
        .toPandas()
        .groupby("tree")
        .user_id
    )
    assert samples.nunique().tolist() == [min(size, 256)] * 20
    assert len(set(samples.apply(frozenset))) == (20 if size > 256 else 1)
