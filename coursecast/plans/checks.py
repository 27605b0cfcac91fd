"""Jobs that run data quality checks on the input before downstream processing."""

import logging

from pyspark.sql import DataFrame, SparkSession

from coursecast.operators import input_checks
from coursecast.runtime import checkpoint
from coursecast.sources.logs import read_raw_logs, read_unchecked_table

logger = logging.getLogger(__name__)


def input_sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check schemas, nulls, action values, and that the splits are disjoint but consistent.

    Every finding is also logged as a warning; none of them fails the job.
    """
    raw_logs = read_raw_logs(spark, data_dir, read_unchecked_table)
    report_df = checkpoint(input_checks.build_data_quality_report(raw_logs))
    for row in report_df.collect():
        findings = {
            name: row[name] for name in input_checks.FINDING_COLUMNS if row[name]
        }
        if findings:
            logger.warning("%s: %s", row.table_name, findings)
    return report_df


def action_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each log's action values and frequencies, including unexpected and missing values."""
    return input_checks.action_domain(read_raw_logs(spark, data_dir))


def split_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users in both splits, submitters without events, and steps seen in only one split."""
    return input_checks.find_split_mismatches(read_raw_logs(spark, data_dir))
