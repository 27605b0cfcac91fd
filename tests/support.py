"""Helpers for building small logs and comparing results."""

from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest

from coursecast.operators.logs import build_unified_log
from coursecast.operators.tables import create_local_df
from coursecast.operators.windows import with_elapsed
from coursecast.plans import sql
from coursecast.settings import BROADCAST_ROWS, HOT_KEY_ROWS
from tests.made_up import ARROW_SCHEMAS

# Simulate large inputs: disable broadcast joins, treat high-activity learners as hot keys,
# and spread groups across multiple range partitions.
LARGE_SCALE_CONF = {
    BROADCAST_ROWS.key: "0",
    HOT_KEY_ROWS.key: "30",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@contextmanager
def spark_settings(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_log(spark, events=(), submissions=()):
    """Build a unified log from (user_id, step_id, timestamp, action) tuples."""
    common_fields = "user_id bigint, step_id bigint, timestamp bigint"
    return build_unified_log(
        create_local_df(spark, events, f"{common_fields}, action string"),
        create_local_df(
            spark, submissions, f"{common_fields}, submission_status string"
        ),
    )


def make_timed_log(spark, events=(), submissions=()):
    return with_elapsed(make_log(spark, events, submissions))


def make_view_events(*timestamps, user=1, step=1):
    return [(user, step, timestamp, "viewed") for timestamp in timestamps]


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return sort_records(map(tuple, df.select(*columns or "*").collect()))


def sort_records(records):
    def sort_key(record):
        non_floats = [repr(value) for value in record if not isinstance(value, float)]
        return non_floats, [value for value in record if isinstance(value, float)]

    return sorted(records, key=sort_key)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in ARROW_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def query_to_pandas(data_dir, query):
    """Run a query against the shared SQL relations and return a pandas DataFrame."""
    return run_sql(data_dir, sql.with_shared_relations(query)).to_pandas()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_values, expected_values = _to_python_values(
            actual[name]
        ), _to_python_values(expected[name])
        if actual_values != expected_values:
            approx_values = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_values
            ]
            assert actual_values == approx_values, name


def _to_python_values(column):
    return [
        v.replace(tzinfo=None) if isinstance(v, datetime) else v
        for v in column.to_pylist()
    ]


def assert_matches_sql(df, data_dir, job_name):
    assert_same_table(df.toArrow(), run_sql(data_dir, sql.statement(job_name)))


def predict_probabilities(model, df):
    return model.score(df).toPandas().sort_values("user_id").p_complete.to_numpy()


def pairwise_auc(scores, labels):
    """Compute ROC-AUC by comparing every positive-negative pair."""
    positives = [
        score for score, label in zip(scores, labels, strict=True) if label == 1
    ]
    negatives = [
        score for score, label in zip(scores, labels, strict=True) if label == 0
    ]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
