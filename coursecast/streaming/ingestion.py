"""Ingest zipped exports as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from coursecast.operators.tables import union_with_tag
from coursecast.runtime import map_concurrently
from coursecast.schema import EVENT, LOG_COLUMNS, SPLIT, SUBMISSION
from coursecast.sources.archives import (
    INGESTED_SCHEMAS,
    build_ingested_tables,
    parse_archives,
)
from coursecast.sources.batch_tables import AppendTable
from coursecast.streaming.runner import LiveTable


class LiveIngestion(LiveTable):
    """Ingest each archive exactly once into the `events`, `submissions` and `quarantine` tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.tables = {
            name: AppendTable(spark, f"{folder}/{name}", schema)
            for name, schema in INGESTED_SCHEMAS.items()
        }

    def read(self) -> DataFrame:
        """Return all ingested events and submissions with their lineage columns."""
        events_df = self.tables["events"].read()
        submissions_df = self.tables["submissions"].read()
        submission_actions_df = submissions_df.withColumnRenamed(
            "submission_status", "action"
        )
        records_df = union_with_tag(
            "source", {EVENT: events_df, SUBMISSION: submission_actions_df}
        )
        return records_df.select("archive_id", "line_no", SPLIT, "source", *LOG_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_archives(batch_df).persist()
        try:
            spark = batch_df.sparkSession
            table_dfs = build_ingested_tables(parsed_df)
            map_concurrently(
                spark,
                lambda name: self.tables[name].write(batch_id, table_dfs[name]),
                table_dfs,
            )
        finally:
            parsed_df.unpersist()
