"""Test that repeated forest fits leak no resources and avoid unnecessary work at scale."""

import time
from pathlib import Path

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from coursecast.functions.probability import random_sort_key
from coursecast.models.forest import Forest
from coursecast.models.training import TrainingSet
from tests.support import sort_records, predict_probabilities, rows


@pytest.mark.parametrize("quotas", [(151, 49), (0, 7), (5_000, 1)])
def test_sample_takes_first_rows_per_class_in_seeded_random_order(data, quotas):
    ordered_pdf = data.rows.orderBy(
        F.xxhash64(random_sort_key(3, "user_id")), "user_id"
    ).toPandas()
    ids_by_class = [
        ordered_pdf.user_id[ordered_pdf.passed_course == label].head(quotas[label])
        for label in (0, 1)
    ]
    assert rows(data.sample(quotas, 3).rows, "user_id") == sort_records(
        zip([*ids_by_class[0], *ids_by_class[1]])
    )


def test_max_users_fits_draw_same_samples_without_repeated_full_scans(
    data, monkeypatch
):
    subsets = [~fold for fold in data.folds]
    original_sample = TrainingSet.sample
    sample_calls = []

    def spy_sample(training_set, quotas, seed):
        sample_calls.append((training_set, quotas, seed))
        return original_sample(training_set, quotas, seed)

    monkeypatch.setattr(TrainingSet, "sample", spy_sample)
    fit = Forest(num_trees=1, max_depth=1, max_users=100).fitter(data, subsets)
    for i, subset in enumerate(subsets):
        fit(i)
        input_set, *sample_args = sample_calls[i]
        assert input_set.rows.count() < 150 < data.where(subset).rows.count()
        expected = original_sample(data.where(subset), *sample_args)
        assert (
            original_sample(input_set, *sample_args).rows.collect()
            == expected.rows.collect()
        )


def test_node_id_caching_does_not_change_predictions(data, monkeypatch):
    cached_model = Forest(num_trees=3).fit(data)
    assert cached_model.ensemble.getCacheNodeIds()
    monkeypatch.setattr("coursecast.models.forest.DEEPEST_SHIPPED_TREE", 30)
    uncached_model = Forest(num_trees=3).fit(data)
    assert not uncached_model.ensemble.getCacheNodeIds()
    assert (
        predict_probabilities(cached_model, data.rows)
        == predict_probabilities(uncached_model, data.rows)
    ).all()


def test_deep_forest_fits_on_all_rows_sorted_regardless_of_partitioning(
    data, monkeypatch
):
    original_fit = RandomForestRegressor.fit
    fit_inputs = []

    def spy_fit(estimator, vectors_df):
        training_rows = [
            (*row.features, row.passed_course) for row in vectors_df.collect()
        ]
        fit_inputs.append((vectors_df.rdd.getNumPartitions(), training_rows))
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    first_model, second_model = (
        Forest(num_trees=2).fit(
            TrainingSet(data.rows.repartition(num_partitions), data.features, 0, 100)
        )
        for num_partitions in (3, 4)
    )
    assert (
        fit_inputs
        == [(1, sorted(rows(data.rows, *data.features, "passed_course")))] * 2
    )
    assert (
        predict_probabilities(first_model, data.rows)
        == predict_probabilities(second_model, data.rows)
    ).all()
