"""Jobs that ingest zipped CSV exports."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.operators.logs import is_complete
from coursecast.operators.tables import create_local_df, union_all
from coursecast.plans.course import Course
from coursecast.runtime import checkpoint, map_concurrently, stash
from coursecast.schema import ID_LIST_SCHEMA, LOG_COLUMNS, SPLIT
from coursecast.settings import DEFAULT_SETTINGS, Settings
from coursecast.sources import archives
from coursecast.sources.files import read_id_list, write_csv, write_report
from coursecast.sources.folders import resolve_output_folder
from coursecast.sources.logs import read_table, table_path, write_logs

logger = logging.getLogger(__name__)


def _read_parsed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return archives.parse_archives(read_table(spark, data_dir, "log_archives"))


def ingest_log_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the exports into typed tables and return the successfully loaded records.

    Writes `events` and `submissions`, each partitioned by split, and `quarantine` with the rejected
    records and their rejection reasons.
    """
    folder = resolve_output_folder(spark, output_dir, "ingest_log_archives")
    parsed_df = stash(_read_parsed_archives(spark, data_dir))
    tables = archives.build_ingested_tables(parsed_df)
    map_concurrently(
        spark,
        lambda name: write_report(tables[name], f"{folder}/{name}", SPLIT),
        tables,
    )

    records_df = archives.loaded_records(parsed_df)
    logged_at = F.timestamp_seconds("timestamp").alias("logged_at")
    return records_df.select(*records_df.drop("action").columns, logged_at, "action")


def import_exports(
    spark: SparkSession,
    exports: Mapping[str, str],
    data_dir: str,
    outlier_list: str | None = None,
) -> DataFrame:
    """Convert ZIP exports into the input tables for all other jobs and return the load report.

    Args:
        exports: maps each split to the directory or glob of its zipped event and submission files.
        outlier_list: a text file with one user ID per line. If omitted, `outlier_users` is empty.
    """
    archives_df = union_all(
        archives.read_archive_files(spark, exports[split], split) for split in exports
    )
    archives_df = write_report(archives_df, table_path(data_dir, "log_archives"))
    parsed_df = stash(archives.parse_archives(archives_df))
    write_logs(archives.loaded_records(parsed_df), data_dir)
    empty_df = create_local_df(spark, [], ID_LIST_SCHEMA)
    known_outliers_df = read_id_list(spark, outlier_list) if outlier_list else empty_df
    write_report(known_outliers_df, table_path(data_dir, "outlier_users"))
    file_names_df = archives_df.select("archive_id", "file_name")
    return file_names_df.join(archives.build_load_report(parsed_df), "archive_id")


def archive_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive is readable, with its loaded and rejected record counts."""
    return archives.build_load_report(_read_parsed_archives(spark, data_dir))


def archives_to_base_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build labelled base features directly from the exports.

    Writes `base_features` as CSV partitioned by split, and `quarantine`.
    """
    folder = resolve_output_folder(spark, output_dir, "archives_to_base_features")
    parsed_df = stash(_read_parsed_archives(spark, data_dir))
    quarantine_df = write_report(
        archives.get_quarantined_records(parsed_df), f"{folder}/quarantine"
    )
    logger.info(
        "set aside, by reason: %s",
        dict(quarantine_df.groupBy("reason").count().collect()),
    )

    log_df = (
        archives.loaded_records(parsed_df)
        .where(is_complete())
        .select(SPLIT, "source", *LOG_COLUMNS)
    )
    course = Course(log_df, settings)
    features_df = checkpoint(course.labelled(course.base_features))
    write_csv(features_df, f"{folder}/base_features", SPLIT)
    return features_df
