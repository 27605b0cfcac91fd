"""Test that a lookup table too large to broadcast is joined to a log without sorting the log."""

import pytest
from pyspark.sql import functions as F

from coursecast.operators.joins import LookupTable
from tests.support import rows, spark_settings

pytestmark = pytest.mark.usefixtures("large_scale")


@pytest.fixture
def log(spark):
    """Return a skewed log where key 0 holds 75% of the rows and one row has a null key."""
    key_expr = "CASE WHEN id % 4 > 0 THEN 0 WHEN id > 0 THEN id END AS key"
    return spark.range(2_000, numPartitions=8).selectExpr(key_expr, "id")


@pytest.fixture
def firsts(log):
    lookup_df = log.groupBy("key").agg(
        F.min("id").alias("first"), F.count("*").alias("size")
    )
    return LookupTable(lookup_df, ["key"], load="size")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_scales_partitions_with_row_count_and_avoids_sort(
    spark, log, firsts, capsys, how
):
    with spark_settings(spark, {"spark.coursecast.taskRows": "100"}):
        joined_df = firsts.attach(log, how)
    joined_df.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan and ", 20), REPARTITION_BY_NUM" in plan
    assert rows(joined_df) == rows(log.join(firsts.table.drop("size"), "key", how))


@pytest.mark.parametrize(("length", "stays_spread"), [(10, False), (1_500, True)])
def test_hot_key_is_colocated_only_if_small_after_filtering(
    log, firsts, length, stays_spread
):
    def filter_rows(df):
        return df.where(F.col("id") - F.col("first") <= length)

    filtered_df = firsts.attach_and_cut(log, filter_rows)
    assert rows(filtered_df) == rows(
        filter_rows(log.join(firsts.table.drop("size"), "key"))
    )
    partitioned_rows = filtered_df.withColumn("task", F.spark_partition_id()).collect()
    assert (
        len({row.task for row in partitioned_rows if row.key == 0}) > 1
    ) == stays_spread


def test_hot_key_rows_are_filtered_before_shuffle(spark, monkeypatch):
    log = spark.range(25).selectExpr("bigint(sqrt(id)) AS key", "id")
    lookup_df = log.groupBy("key").agg(
        F.min("id").alias("first"), F.count("*").alias("size")
    )
    original_shuffle = LookupTable._shuffled
    shuffled_ids = []

    def spy_shuffle(lookup, df):
        shuffled_ids.extend(row.id for row in df.collect())
        return original_shuffle(lookup, df)

    monkeypatch.setattr(LookupTable, "_shuffled", spy_shuffle)
    with spark_settings(spark, {"spark.coursecast.broadcastRows": "2"}):
        first_id_lookup = LookupTable(lookup_df, ["key"], load="size")
        filtered_df = first_id_lookup.attach_and_cut(
            log, lambda df: df.where("id = first")
        )
    assert sorted(row.id for row in filtered_df.collect()) == [0, 1, 4, 9, 16]
    assert sorted(shuffled_ids) == [*range(10), 16]


def test_oversized_key_is_written_to_multiple_files(log, firsts):
    materialized_df = firsts.attach_and_cut(log, lambda df: df, store=True)
    assert rows(materialized_df) == rows(log.join(firsts.table.drop("size"), "key"))
    assert (
        materialized_df.where("key = 0").select(F.input_file_name()).distinct().count()
        > 1
    )


@pytest.mark.parametrize("length", [10, 1_500])
def test_filtering_hot_keys_writes_no_intermediate_files(log, firsts, length):
    filtered_df = firsts.attach_and_cut(
        log, lambda df: df.where(f"id - first <= {length}")
    )
    assert filtered_df.inputFiles() == []
