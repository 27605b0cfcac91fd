"""Test that live tables match batch results despite out-of-order data, failures and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from coursecast.functions.clock import SECONDS_PER_DAY
from coursecast.models.forest import FittedForest
from coursecast.operators.tables import create_local_df
from coursecast.plans import live
from coursecast.sources import batch_tables
from coursecast.sources.batch_tables import AppendTable, UpsertTable
from coursecast.sources.folders import Folder
from coursecast.streaming.deliveries import apply_delivery
from coursecast.streaming.features import LiveFeatures, LiveLabelledFeatures
from tests.made_up import make_edge_case_tables, write_rows, write_tables
from tests.made_up_archives import (
    EDGE_CASE_ARCHIVES,
    make_archive_table,
    reference_load_archives,
)
from tests.support import (
    assert_matches_sql,
    sort_records,
    make_log,
    query_to_pandas,
    rows,
    make_view_events,
)

NUM_BATCHES = 3


def write_input_batch(input_dir, batch_id, tables):
    for name, table in tables.items():
        write_rows(input_dir / f"{name}.parquet" / f"{batch_id}.parquet", name, table)


def get_batch_slice(tables, batch_id):
    return {name: table[batch_id::NUM_BATCHES] for name, table in tables.items()}


def fail_after_writes(monkeypatch, num_writes):
    """Patch `AppendTable.write` to raise as soon as `num_writes` writes have completed."""
    original_write = AppendTable.write
    write_results = []

    def failing_write(*args):
        write_results.append(original_write(*args))
        if len(write_results) >= num_writes:
            raise RuntimeError("stopped for the test")
        return write_results[-1]

    monkeypatch.setattr(AppendTable, "write", failing_write)


@pytest.mark.parametrize(
    ("job", "writes"),
    [
        ("stream_base_features", 1),
        ("stream_completions", 2),
        ("stream_log_audit", 1),
        ("stream_minute_bursts", 2),
    ],
)
def test_streams_handle_out_of_order_data_and_recover_from_failure(
    spark, odd_dir, tmp_path, monkeypatch, job, writes
):
    monkeypatch.setattr(batch_tables, "PACK_SIZE", 2)
    io_dirs = str(tmp_path / "in"), str(tmp_path / "out")
    for batch_id in range(NUM_BATCHES):
        write_input_batch(
            tmp_path / "in",
            batch_id,
            get_batch_slice(make_edge_case_tables(), batch_id),
        )
        if batch_id == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                fail_after_writes(patch, writes)
                getattr(live, job)(spark, *io_dirs)
        else:
            getattr(live, job)(spark, *io_dirs)
    assert_matches_sql(getattr(live, job)(spark, *io_dirs), odd_dir, job)


def test_late_event_retracts_audit_finding(spark, tmp_path):
    def run_audit_batch(batch_id, events, submissions):
        write_input_batch(
            tmp_path,
            batch_id,
            {"score_events": events, "score_submissions": submissions},
        )
        findings_df = live.stream_log_audit(spark, str(tmp_path), f"{tmp_path}/out")
        return rows(findings_df, "missing_attempt", "correct_not_passed")

    assert run_audit_batch(0, [], [(1, 1, 9, "wrong")]) == [(True, False)]
    assert run_audit_batch(1, [(1, 1, 5, "started_attempt")], []) == []
    assert run_audit_batch(2, [], [(1, 1, 12, "correct")]) == [(False, True)]


def test_each_archive_is_ingested_exactly_once(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "log_archives.parquet"
    input_dir.mkdir()
    pq.write_table(make_archive_table(EDGE_CASE_ARCHIVES[:4]), input_dir / "0.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_after_writes(patch, 1)
        live.stream_archive_ingest(spark, str(tmp_path), f"{tmp_path}/out")
    pq.write_table(
        make_archive_table(EDGE_CASE_ARCHIVES[4:], first_id=4), input_dir / "1.parquet"
    )

    records_df = live.stream_archive_ingest(spark, str(tmp_path), f"{tmp_path}/out")
    expected_report, expected_records = reference_load_archives(tmp_path)
    assert rows(records_df) == sort_records(expected_records)
    quarantine_df = (
        live.LiveIngestion(spark, f"{tmp_path}/out").tables["quarantine"].read()
    )
    assert quarantine_df.count() == sum(
        row[4] + (row[1] != "usable") for row in expected_report
    )


def test_streaming_scoring_reuses_model_across_restarts(spark, odd_dir, tmp_path):
    for batch_id in range(NUM_BATCHES):
        tables = (
            get_batch_slice(make_edge_case_tables(), batch_id)
            if batch_id
            else _first_batch_with_full_training(make_edge_case_tables())
        )
        write_input_batch(tmp_path, batch_id, tables)
        scores_df = live.stream_score_learners(spark, str(tmp_path), f"{tmp_path}/out")

    assert not (tmp_path / "out" / "_replaced").exists()
    model = FittedForest.load(spark, f"{tmp_path}/out/model")
    features_pdf = query_to_pandas(
        odd_dir, "FROM window_learners WHERE split_name = 'score'"
    )
    expected_df = model.score(
        spark.createDataFrame(features_pdf[["user_id", *model.features]])
    )
    assert rows(scores_df) == rows(expected_df)


def _first_batch_with_full_training(tables):
    return get_batch_slice(tables, 0) | {
        name: tables[name] for name in tables if name.startswith("train")
    }


def test_late_event_updates_start_time_and_rewrites_only_affected_learner(
    spark, tmp_path
):
    table = LiveLabelledFeatures(spark, str(tmp_path))
    apply_delivery(
        table,
        "first",
        make_log(
            spark,
            make_view_events(SECONDS_PER_DAY, 3 * SECONDS_PER_DAY, 3 * SECONDS_PER_DAY)
            + make_view_events(0, user=2),
        ),
    )
    assert rows(table.read(), "user_id", "min_timestamp", "viewed") == [
        (1, SECONDS_PER_DAY, 3),
        (2, 0, 1),
    ]
    apply_delivery(
        table,
        "late",
        make_log(
            spark, make_view_events(0) + make_view_events(9 * SECONDS_PER_DAY, user=2)
        ),
    )
    assert rows(table.read(), "user_id", "min_timestamp", "viewed") == [
        (1, 0, 2),
        (2, 0, 1),
    ]
    rewritten_df = spark.read.parquet(f"{tmp_path}/learners/batches-1-1/attempt-0")
    assert rows(rewritten_df, "user_id") == [(1,)]


@pytest.mark.usefixtures("large_scale")
def test_deliveries_are_idempotent_retryable_and_order_independent(
    spark, odd_dir, tmp_path, monkeypatch
):
    def deliver_batch(batch_id):
        batch = get_batch_slice(make_edge_case_tables(), batch_id)
        log_df = make_log(spark, batch["train_events"], batch["train_submissions"])
        return apply_delivery(
            LiveLabelledFeatures(spark, str(tmp_path)), f"part/{batch_id}", log_df
        )

    def fail_marker_write(*_):
        raise OSError("stopped for the test")

    assert deliver_batch(2)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "touch", fail_marker_write)
        deliver_batch(0)
    assert [deliver_batch(batch_id) for batch_id in (1, 2, 0, 0)] == [
        True,
        False,
        True,
        False,
    ]
    features_df = LiveLabelledFeatures(spark, str(tmp_path)).read()
    assert_matches_sql(features_df, odd_dir, "upsert_base_features")


def test_backfill_resumes_after_failure(spark, tmp_path, monkeypatch):
    tables = {
        "train_events": make_view_events(0, 400 * SECONDS_PER_DAY),
        "train_submissions": [(1, 1, -SECONDS_PER_DAY, "correct")],
    }
    data_dir = write_tables(tmp_path, tables)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        fail_after_writes(patch, 4)
        live.upsert_base_features(spark, data_dir, f"{tmp_path}/out")
    features_df = live.upsert_base_features(spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(features_df, data_dir, "upsert_base_features")


def test_late_file_for_processed_year_is_ingested_exactly_once(spark, tmp_path):
    io_dirs = str(tmp_path / "new logs"), str(tmp_path / "out")
    submissions = [(1, step, 9 * SECONDS_PER_DAY, "correct") for step in range(40)]
    initial_batch = {
        "train_events": make_view_events(9 * SECONDS_PER_DAY),
        "train_submissions": submissions[:39],
    }
    late_batch = {
        "train_events": make_view_events(SECONDS_PER_DAY) + make_view_events(5, user=2),
        "train_submissions": submissions[39:],
    }
    columns = "user_id", "min_timestamp", "correct", "passed_course"

    write_input_batch(tmp_path / "new logs", 0, initial_batch)
    assert rows(live.upsert_base_features(spark, *io_dirs), *columns) == [
        (1, 9 * SECONDS_PER_DAY, 39, 0)
    ]
    write_input_batch(tmp_path / "new logs", 1, late_batch)
    updated_df = live.upsert_base_features(spark, *io_dirs)
    assert rows(updated_df, *columns) == [(1, SECONDS_PER_DAY, 0, 1), (2, 5, 0, 0)]
    assert rows(updated_df) == rows(live.upsert_base_features(spark, io_dirs[0]))
    paths_before = set((tmp_path / "out").rglob("*"))
    assert rows(live.upsert_base_features(spark, *io_dirs)) == rows(updated_df)
    assert set((tmp_path / "out").rglob("*")) == paths_before


def count_scanned_rows(df):
    """Return the number of rows the Parquet reader decodes. `df` must be a filtered scan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_very_late_event_scans_only_affected_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "PACK_SIZE", 4)
    monkeypatch.setattr(batch_tables, "ROWS_PER_PAGE", 100)
    table = LiveFeatures(spark, str(tmp_path))
    num_batches = 6
    users_per_batch = 20_000
    for batch_id in range(num_batches):
        users_df = spark.range(
            batch_id * users_per_batch,
            (batch_id + 1) * users_per_batch,
            numPartitions=1,
        )
        table.apply(
            users_df.selectExpr("id user_id", "id * 600 timestamp", "'viewed' action"),
            batch_id,
        )

    original_load = AppendTable._load_near
    scanned_row_counts = []
    max_user_id = num_batches * users_per_batch - 1

    def spy_load(*args):
        scanned_row_counts.append(count_scanned_rows(original_load(*args)))
        return original_load(*args)

    monkeypatch.setattr(AppendTable, "_load_near", spy_load)
    table.apply(
        make_log(
            spark,
            make_view_events(7, user=3)
            + make_view_events(max_user_id * 600, user=max_user_id),
        ),
        num_batches,
    )
    updated_df = table.read().where("viewed = 2")
    assert set(rows(updated_df, "user_id", "min_timestamp")) == {
        (3, 7),
        (max_user_id, max_user_id * 600),
    }
    assert len(scanned_row_counts) == 2
    assert 0 < max(scanned_row_counts) < 0.05 * max_user_id


def test_covering_ranges_split_at_largest_gaps():
    assert batch_tables.covering_ranges([]) == []
    assert batch_tables.covering_ranges([1, 2, 5, 90, 94], most=3) == [
        (1, 5),
        (90, 90),
        (94, 94),
    ]


def test_compaction_reduces_directories_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "PACK_SIZE", 2)
    schema = "key int, value int"
    table = UpsertTable(spark, f"{tmp_path}/latest", schema, ["key"])
    for batch_id in range(7):
        table.write(
            batch_id, create_local_df(spark, [(batch_id % 4, batch_id)], schema)
        )
    (tmp_path / "latest" / "batches-7-7" / "attempt-0").mkdir(parents=True)

    assert rows(table.read()) == [(0, 4), (1, 5), (2, 6), (3, 3)]
    assert rows(table.read(before=3)) == [(0, 0), (1, 1), (2, 2)]
    batch_dirs = {path.split("/")[-3] for path in table.read().inputFiles()}
    assert batch_dirs == {"batches-0-3", "batches-4-5", "batches-6-6"}
