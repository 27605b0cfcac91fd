"""Streaming data quality checks on the log: open audit findings and activity burst alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions.actions import (
    action_counts,
    is_action,
    is_event,
    is_submission,
    sum_columns,
)
from coursecast.functions.clock import minute_start, utc_epoch_day
from coursecast.operators.audits import rule_violation_conditions
from coursecast.schema import SUBMISSION_STATUSES
from coursecast.sources.batch_tables import AppendTable, UpsertTable
from coursecast.streaming.runner import LiveTable

LIVE_RULES = ("missing_attempt", "correct_not_passed")
EXPECTED_EVENTS = ("started_attempt", "passed")
BURST_ACTIONS_PER_MINUTE = 100


def _has_open_violation() -> Column:
    return F.greatest(*LIVE_RULES)


class LiveAudit(LiveTable):
    """Flag submissions missing a `started_attempt` or `passed` event. Late events resolve findings.

    Counts per learner and step are kept in Spark's state store, which emits the updated keys.
    Each batch upserts only those rows, open or not, without reading earlier batches' output.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        schema = (
            "user_id bigint, step_id bigint, correct bigint, wrong bigint, "
            "first_submission bigint, missing_attempt boolean, correct_not_passed boolean"
        )
        self.findings = UpsertTable(
            spark, f"{folder}/findings", schema, ["user_id", "step_id"]
        )

    def read(self) -> DataFrame:
        return self.findings.read().where(_has_open_violation())

    def changes(self, stream_df: DataFrame) -> DataFrame:
        is_graded_submission = is_submission() & is_action(*SUBMISSION_STATUSES)
        violation_conditions = rule_violation_conditions()
        return (
            stream_df.where(
                is_graded_submission | (is_event() & is_action(*EXPECTED_EVENTS))
            )
            .groupBy("user_id", "step_id")
            .agg(
                *action_counts(SUBMISSION_STATUSES + EXPECTED_EVENTS),
                F.min(F.when(is_graded_submission, F.col("timestamp"))).alias(
                    "first_submission"
                ),
                F.bool_or(is_graded_submission).alias("is_problem"),
            )
            .where("is_problem")
            .withColumns({rule: violation_conditions[rule] for rule in LIVE_RULES})
            .select(self.findings.columns)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.findings.write(batch_id, batch_df)


class LiveBursts(LiveTable):
    """Emit one alert per learner and clock minute with at least `threshold` rows.

    Late data can arrive for any past minute, so per-second counts are kept in Parquet, not in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        threshold: int = BURST_ACTIONS_PER_MINUTE,
    ) -> None:
        self.folder = folder
        self.threshold = threshold
        counts_schema = "num_actions bigint, num_submissions bigint"
        schema = f"user_id bigint, timestamp bigint, {counts_schema}"
        self.seconds = AppendTable(
            spark, f"{folder}/seconds", schema, slot=utc_epoch_day()
        )
        schema = f"user_id bigint, minute_start bigint, {counts_schema}, peak_second_actions bigint"
        self.alerts = UpsertTable(
            spark, f"{folder}/alerts", schema, ["user_id", "minute_start"]
        )

    def read(self) -> DataFrame:
        return self.alerts.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        count_cols = ["num_actions", "num_submissions"]
        key_cols = self.alerts.keys
        per_second_df = batch_df.groupBy("user_id", "timestamp").agg(
            F.count("*").alias("num_actions"),
            F.count_if(is_submission()).alias("num_submissions"),
        )
        stored_df = self.seconds.write(batch_id, per_second_df)
        new_counts_df = stored_df.withColumn("minute_start", minute_start())
        per_minute_df = (
            new_counts_df.unionByName(self._earlier_seconds(new_counts_df, batch_id))
            # A minute has at most 60 rows per batch, so one shuffle can serve both aggregations.
            .repartition(*key_cols)
            .groupBy(*key_cols, "timestamp")
            .agg(*sum_columns(count_cols))
            .groupBy(*key_cols)
            .agg(
                *sum_columns(count_cols),
                F.max("num_actions").alias("peak_second_actions"),
            )
        )
        self.alerts.write(
            batch_id, per_minute_df.where(F.col("num_actions") >= self.threshold)
        )

    def _earlier_seconds(self, new_counts_df: DataFrame, batch_id: int) -> DataFrame:
        """Return earlier batches' per-second counts for the (learner, minute) keys in this batch."""
        stored_df = self.seconds.read_near(new_counts_df, batch_id).withColumn(
            "minute_start", minute_start()
        )
        return stored_df.join(
            new_counts_df.select(self.alerts.keys), self.alerts.keys, "left_semi"
        )
