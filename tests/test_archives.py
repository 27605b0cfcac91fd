from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coursecast.plans import ingestion
from coursecast.plans.features import base_features
from coursecast.sources import archives
from coursecast.sources.logs import read_table
from tests.made_up import write_tables
from tests.made_up_archives import (
    HEADER,
    LONG_FILE,
    EDGE_CASE_ARCHIVES,
    make_archive_table,
    reference_load_archives,
    make_zip,
)
from tests.support import assert_matches_sql, sort_records, rows


@pytest.fixture(scope="module")
def damaged_dir(tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives")
    pq.write_table(
        make_archive_table(EDGE_CASE_ARCHIVES), archive_dir / "log_archives.parquet"
    )
    return str(archive_dir)


@pytest.fixture(params=["damaged_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_load_report_matches_reference(spark, data_dir):
    expected, _ = reference_load_archives(data_dir)
    assert rows(ingestion.archive_load_report(spark, data_dir)) == sort_records(
        expected
    )


def test_loaded_records_match_reference(spark, data_dir):
    _, expected = reference_load_archives(data_dir)
    records_df = ingestion.ingest_log_archives(spark, data_dir)
    assert rows(records_df.drop("logged_at")) == sort_records(expected)
    assert records_df.where("NOT unix_seconds(logged_at) <=> timestamp").isEmpty()


@pytest.mark.usefixtures("large_scale")
def test_large_archive_is_parsed_across_partitions(spark, damaged_dir, monkeypatch):
    monkeypatch.setattr(archives, "LARGE_ARCHIVE_BYTES", len(make_zip(LONG_FILE)))
    monkeypatch.setattr(archives, "BLOCK_BYTES", 4_000)
    records_df = archives.loaded_records(
        archives.parse_archives(read_table(spark, damaged_dir, "log_archives"))
    )
    actual = records_df.withColumn("task", F.spark_partition_id()).collect()
    assert sort_records(row[:-1] for row in actual) == sort_records(
        reference_load_archives(damaged_dir)[1]
    )
    assert max(Counter(row.task for row in actual).values()) < 0.4 * len(actual)


def test_ingestion_is_idempotent_and_quarantines_invalid_input(
    spark, damaged_dir, tmp_path
):
    for _ in range(2):
        records_df = ingestion.ingest_log_archives(spark, damaged_dir, str(tmp_path))
    events_df, submissions_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("events", "submissions", "quarantine")
    )
    assert (tmp_path / "events" / "split_name=score").is_dir()
    assert events_df.count() + submissions_df.count() == records_df.count()
    assert rows(submissions_df, "user_id", "step_id", "submission_status") == [
        (4, 5, "correct")
    ]
    assert Counter(reason for (reason,) in rows(quarantine_df, "reason")) == {
        "unreadable": 6,
        "bad_header": 3,
        "field_count": 4,
        "bad_user_id": 3,
        "bad_step_id": 2,
        "bad_timestamp": 2,
    }
    assert (1, 2, "1,2,3") in rows(quarantine_df, "archive_id", "line_no", "line")


def test_features_from_archives_match_features_from_tables(spark, data_dir, tmp_path):
    tables = {}
    for _, _, split, source, *values in reference_load_archives(data_dir)[1]:
        tables.setdefault(f"{split}_{source}s", []).append(values)
    features_df = ingestion.archives_to_base_features(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        features_df, write_tables(tmp_path / "tables", tables), "base_features"
    )
    saved_df = spark.read.csv(f"{tmp_path}/base_features", header=True).drop(
        "passed_course"
    )
    assert rows(saved_df, "split_name", "user_id", "viewed") == sort_records(
        (split, str(user), str(viewed))
        for split, user, viewed in rows(features_df, "split_name", "user_id", "viewed")
    )


def test_import_exports_builds_data_dir_from_zip_files(spark, tmp_path):
    submissions_csv = "step_id,timestamp,submission_status,user_id\n1,5,correct,3\n"
    (tmp_path / "events_train.zip").write_bytes(make_zip(HEADER + "1,2,3,viewed\n"))
    (tmp_path / "answers_train.zip").write_bytes(make_zip(submissions_csv))
    (tmp_path / "events_new.zip").write_bytes(make_zip(HEADER + "1,9,4,viewed\n"))
    (tmp_path / "outliers.txt").write_text("3\n8\n")
    export_globs = {
        "train": f"{tmp_path}/*_train.zip",
        "score": f"{tmp_path}/*_new.zip",
    }
    data_dir = f"{tmp_path}/course"

    report_df = ingestion.import_exports(
        spark, export_globs, data_dir, f"{tmp_path}/outliers.txt"
    )
    assert rows(report_df, "status", "loaded_records") == [("usable", 1)] * 3
    assert rows(read_table(spark, data_dir, "outlier_users")) == [(3,), (8,)]
    assert rows(
        base_features(spark, data_dir), "split_name", "user_id", "viewed", "correct"
    ) == [
        ("score", 4, 1, 0),
        ("train", 3, 1, 1),
    ]
