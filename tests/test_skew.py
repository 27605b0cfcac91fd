"""Test the skew-handling operators against reference results."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coursecast.operators import joins
from coursecast.operators.joins import LookupTable, exclude_users, flag_users
from coursecast.operators.ranking import (
    with_row_number,
    with_running_total,
    top_k_per_group,
)
from coursecast.operators.tables import create_local_df
from tests.support import sort_records, rows

pytestmark = pytest.mark.usefixtures("large_scale")


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where key 0 has 75% of the rows and keys 1 to 3 are also hot."""
    hot_key = F.when(F.col("id") % 4 > 0, 0).when(
        F.col("id") < 600, F.col("id") % 3 + 1
    )
    return spark.range(2_000, numPartitions=8).withColumn(
        "key", hot_key.otherwise(F.col("id"))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_hot_keys", [1, 10])
def test_lookup_matches_plain_join_and_reduces_skew(
    spark, skewed, monkeypatch, how, max_hot_keys
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    dim_df = spark.range(1_500).where("id <> 2").selectExpr("id AS key", "-id AS found")
    joined_df = LookupTable(dim_df, ["key"]).attach(skewed, how)
    assert rows(joined_df) == rows(skewed.join(dim_df, "key", how))
    assert (
        largest_task_share(joined_df)
        < 0.2
        < largest_task_share(skewed.join(dim_df, "key", how))
    )


def test_running_totals_continue_across_range_partitions(spark):
    rng = random.Random(1)
    records = [
        (rng.choice("aaaaaaabcd"), idx, rng.choice([0, 0, 1, 5])) for idx in range(600)
    ]
    df = create_local_df(spark, records, "kind string, no int, weight bigint")
    expected = [
        (
            kind,
            idx,
            weight,
            sum(w for k, i, w in records if k == kind and i > idx),
            sum(w for k, _, w in records if k == kind),
        )
        for kind, idx, weight in records
    ]
    totals_df = with_running_total(df, ["kind"], [F.desc("no")], F.col("weight"))
    assert rows(totals_df) == sort_records(expected)


def test_row_number_distributes_single_group_across_partitions(spark):
    numbered_df = with_row_number(spark.range(1_000), [], [F.desc("id")], "place")
    assert all(row.id + row.place == 1_000 for row in numbered_df.collect())
    assert largest_task_share(numbered_df) < 0.3


def test_top_k_per_group_applies_limit_before_shuffle(skewed, capsys):
    df = top_k_per_group(skewed.where("key < 2"), ["key"], [F.desc("id")], 2)
    assert rows(df, "key", "place", "id") == [
        (0, 1, 1999),
        (0, 2, 1998),
        (1, 1, 588),
        (1, 2, 576),
    ]
    df.explain()
    assert "2, Partial" in capsys.readouterr().out


def test_exclude_and_flag_users_handle_duplicate_and_unknown_ids(spark):
    users_df = create_local_df(spark, zip([1, 2, 3]), "user_id bigint")
    ids_df = create_local_df(spark, zip([2, 2, 9]), "user_id bigint")
    assert rows(exclude_users(users_df, ids_df, users_df.where("user_id = 3"))) == [
        (1,)
    ]
    assert rows(flag_users(users_df, ids_df, "listed")) == [
        (1, False),
        (2, True),
        (3, False),
    ]
