from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from coursecast import runtime
from coursecast.operators.steps import StepLists
from coursecast.operators.tables import create_local_df
from coursecast.sources import files
from coursecast.sources.folders import is_published
from tests.support import rows, spark_settings


def read_part_files(folder):
    return "".join(part.read_text() for part in sorted(folder.glob("part-*")))


@pytest.mark.usefixtures("large_scale")
def test_write_id_list_overwrites_with_sorted_headerless_text(spark, tmp_path):
    path = tmp_path / "ids"
    for ids in ([1, 2], [2**62, 9, 10, 9, -4]):
        files.write_id_list(
            create_local_df(spark, zip(ids), "user_id bigint"), str(path)
        )
    assert read_part_files(path) == f"-4\n9\n10\n{2**62}\n"
    assert set(rows(files.read_id_list(spark, str(path)))) == set(zip(ids))


def test_base_features_round_trip_with_label_column_last(spark, tmp_path):
    features_df = create_local_df(
        spark, [(2**40, 1, 2, 3, 4, 5, 6, 7, 1)], files.LABELLED_FEATURE_SCHEMA
    )
    files.write_base_features(
        features_df.select(features_df.columns[::-1]), f"{tmp_path}/features"
    )
    assert read_part_files(tmp_path / "features").splitlines()[0] == ",".join(
        features_df.columns
    )
    loaded_df = files.read_base_features(spark, f"{tmp_path}/features", labelled=True)
    assert rows(loaded_df) == rows(features_df)


def test_predictions_round_trip_without_precision_loss(spark, tmp_path):
    predictions_df = create_local_df(
        spark, [(1, 0.1 + 0.2), (2, 1e-300)], "user_id bigint, p_complete double"
    )
    files.write_predictions(predictions_df, f"{tmp_path}/predictions")
    assert read_part_files(tmp_path / "predictions").startswith("user_id,is_gone\n")
    assert rows(files.read_predictions(spark, f"{tmp_path}/predictions")) == rows(
        predictions_df
    )


def test_step_lists_round_trip_distinguishes_empty_from_none(spark, tmp_path):
    step_lists = StepLists(last_action=(3, 2**40), last_submission=None, hard=())
    files.write_step_lists(spark, step_lists, f"{tmp_path}/lists")
    assert files.read_step_lists(spark, f"{tmp_path}/lists") == step_lists


def test_failed_write_preserves_previous_output(spark, tmp_path):
    path = f"{tmp_path}/report"
    files.write_report(spark.range(3), path)
    ids_df = spark.range(100, numPartitions=4)
    failing_df = ids_df.selectExpr("if(id = 99, raise_error('stop'), id) id")
    with pytest.raises(PySparkException):
        files.write_report(failing_df, path)
    assert rows(spark.read.parquet(path)) == [(0,), (1,), (2,)]
    assert is_published(spark, path)


def test_overwrite_backs_up_existing_files(spark, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "notes.txt").write_text("keep me")
    assert files.write_report(spark.range(2), f"{tmp_path}/report").count() == 2
    assert [
        backup.read_text() for backup in tmp_path.glob("_replaced/*/notes.txt")
    ] == ["keep me"]


def test_intermediate_tables_are_written_to_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "_scratch_roots", {})
    runtime.get_shared_folder(spark)
    with spark_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with spark_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert runtime.stash(spark.range(3)).count() == 3
    (scratch_dir,) = {file.parents[1] for file in tmp_path.rglob("*.parquet")}
    path = spark._jvm.org.apache.hadoop.fs.Path(str(scratch_dir))
    assert path.getFileSystem(spark._jsc.hadoopConfiguration()).cancelDeleteOnExit(path)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
