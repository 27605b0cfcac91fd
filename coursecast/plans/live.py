"""Incremental jobs that update a persisted table from new files and return it.

Rerunning a job with the same `output_dir` processes only new data. Rows may arrive in any
order; batch boundaries and restarts never change the result.
"""

from pyspark.sql import DataFrame, SparkSession

from coursecast.models.forest import FittedForest
from coursecast.operators.logs import build_submission_log
from coursecast.plans import recipes
from coursecast.plans.course import Course
from coursecast.schema import PROBABILITY, SCORE, TRAIN
from coursecast.settings import DEFAULT_SETTINGS, Settings
from coursecast.sources.folders import is_published, resolve_output_folder
from coursecast.sources.logs import read_log, stream_table
from coursecast.streaming.deliveries import ingest_new_files
from coursecast.streaming.features import (
    LiveCompletions,
    LiveFeatures,
    LiveLabelledFeatures,
    LiveScores,
)
from coursecast.streaming.ingestion import LiveIngestion
from coursecast.streaming.monitors import LiveAudit, LiveBursts
from coursecast.streaming.runner import process_available_batches


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each new export exactly once, quarantining unreadable data."""
    table = LiveIngestion(
        spark, resolve_output_folder(spark, output_dir, "stream_archive_ingest")
    )
    return process_available_batches(
        stream_table(spark, data_dir, "log_archives"), table
    )


def stream_base_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update the base features of the scoring split."""
    table = LiveFeatures(
        spark,
        resolve_output_folder(spark, output_dir, "stream_base_features"),
        settings,
    )
    return process_available_batches(
        read_log(spark, data_dir, SCORE, stream_table), table
    )


def stream_completions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Detect when each training learner's solved-task count reaches the completion threshold."""
    table = LiveCompletions(
        spark, resolve_output_folder(spark, output_dir, "stream_completions"), settings
    )
    return process_available_batches(
        build_submission_log(stream_table(spark, data_dir, "train_submissions")), table
    )


def stream_log_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track submissions in the scoring split that still lack a matching attempt or pass event."""
    table = LiveAudit(
        spark, resolve_output_folder(spark, output_dir, "stream_log_audit")
    )
    return process_available_batches(
        read_log(spark, data_dir, SCORE, stream_table), table
    )


def stream_minute_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert for every minute in which a training learner has at least 100 log rows."""
    table = LiveBursts(
        spark, resolve_output_folder(spark, output_dir, "stream_minute_bursts")
    )
    return process_available_batches(
        read_log(spark, data_dir, TRAIN, stream_table), table
    )


def stream_score_learners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update the scoring split's completion probabilities so at-risk learners can be sent reminders.

    The first run fits a random forest and saves it as `model`. Later runs reuse the saved model.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_score_learners")
    if is_published(spark, f"{folder}/model"):
        model = FittedForest.load(spark, f"{folder}/model")
    else:
        data = recipes.five_feature_training_set(
            Course.training(spark, data_dir, settings)
        )
        model = recipes.with_seed(recipes.BASE_FOREST, settings).fit(data)
        model.save(spark, f"{folder}/model")
    table = LiveScores(spark, folder, model, settings)
    scores_df = process_available_batches(
        read_log(spark, data_dir, SCORE, stream_table), table
    )
    return scores_df.select("user_id", *model.features, PROBABILITY)


def upsert_base_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert features and labels from new training log files, one year at a time."""
    folder = resolve_output_folder(spark, output_dir, "upsert_base_features")
    table = LiveLabelledFeatures(spark, folder, settings)
    ingest_new_files(spark, table, data_dir, TRAIN)
    return table.read()
