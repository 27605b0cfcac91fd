"""Parquet input tables: four logs, the manually maintained outlier list and the zipped exports.

Each table is stored as the file or directory `<data_dir>/<name>.parquet`.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursecast.operators.logs import (
    is_complete,
    split_unified_log,
    union_logs,
    build_unified_log,
)
from coursecast.operators.tables import union_with_tag
from coursecast.runtime import map_concurrently
from coursecast.schema import (
    EVENT,
    EVENT_SCHEMA,
    ID_LIST_SCHEMA,
    SPLIT,
    SPLITS,
    SUBMISSION,
    SUBMISSION_SCHEMA,
    table_name,
)
from coursecast.sources.folders import publishing

logger = logging.getLogger(__name__)

SCHEMAS = {
    **{table_name(split, EVENT): EVENT_SCHEMA for split in SPLITS},
    **{table_name(split, SUBMISSION): SUBMISSION_SCHEMA for split in SPLITS},
    "outlier_users": ID_LIST_SCHEMA,
    "log_archives": "archive_id bigint, file_name string, split_name string, zip_bytes binary",
}

TableReader = Callable[[SparkSession, str, str], DataFrame]


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # Use a glob pattern so the path can be either a single file or a directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def read_unchecked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, tolerating schema mismatches so data quality checks can still run.

    Each mismatch is logged. Missing columns and values that cannot be cast are read as null.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    actual_types = {field.name: field.dataType for field in df.schema}
    columns = []
    for field in StructType.fromDDL(SCHEMAS[name]):
        column = F.col(field.name)
        if field.name not in actual_types:
            logger.warning("%s has no column %s", name, field.name)
            column = F.lit(None).cast(field.dataType)
        elif actual_types[field.name] != field.dataType:
            type_names = (
                actual_types[field.name].simpleString(),
                field.dataType.simpleString(),
            )
            logger.warning("%s.%s is %s, not %s", name, field.name, *type_names)
            column = column.cast("string").try_cast(field.dataType)
        columns.append(column.alias(field.name))
    return df.select(columns)


def read_log(
    spark: SparkSession, data_dir: str, split: str, reader: TableReader = read_table
) -> DataFrame:
    """Read the unified log for one split."""
    return build_unified_log(*_read_split_tables(spark, data_dir, split, reader))


def read_raw_logs(
    spark: SparkSession, data_dir: str, reader: TableReader = read_table
) -> DataFrame:
    """Union all four logs, tagged with `split_name` and `source`, keeping rows with nulls."""
    logs = {
        split: union_logs(*_read_split_tables(spark, data_dir, split, reader))
        for split in SPLITS
    }
    return union_with_tag(SPLIT, logs)


def read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unified log for both splits, dropping incomplete rows."""
    return read_raw_logs(spark, data_dir).where(is_complete())


def _read_split_tables(
    spark: SparkSession, data_dir: str, split: str, reader: TableReader
) -> list[DataFrame]:
    return [
        reader(spark, data_dir, table_name(split, source))
        for source in (EVENT, SUBMISSION)
    ]


def write_logs(log: DataFrame, data_dir: str) -> None:
    """Write a unified log to `data_dir` as four input tables, one per split and source."""
    tables = {}
    for split in SPLITS:
        events, submissions = split_unified_log(log.where(F.col(SPLIT) == split))
        tables |= {
            table_name(split, EVENT): events,
            table_name(split, SUBMISSION): submissions,
        }

    def write_table(name: str) -> None:
        with publishing(log.sparkSession, table_path(data_dir, name)) as staging_path:
            tables[name].write.parquet(staging_path)

    map_concurrently(log.sparkSession, write_table, tables)
