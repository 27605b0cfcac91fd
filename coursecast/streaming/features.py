"""Incrementally update base features, scores and labels from a streaming log.

A late row can move a learner's window start earlier and push already counted rows out of the window,
so counts are stored per second. A start never moves later, so rows past the window end can be
dropped safely. This bounds the state size even for the most active account.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions.actions import (
    action_counts,
    to_indicator,
    is_action,
    sum_columns,
)
from coursecast.functions.clock import SECONDS_PER_DAY, utc_epoch_day
from coursecast.models.training import Model
from coursecast.operators.joins import LookupTable, exclude_users
from coursecast.operators.labels import finishers, with_label
from coursecast.operators.ranking import top_k_per_group
from coursecast.runtime import checkpoint
from coursecast.schema import ACTIONS, LABEL, PROBABILITY
from coursecast.settings import DEFAULT_SETTINGS, Settings
from coursecast.sources.batch_tables import AppendTable, UpsertTable, learner_bucket
from coursecast.streaming.runner import LiveTable

COUNTS_SCHEMA = ", ".join(f"{action} bigint" for action in ACTIONS)
FEATURE_SCHEMA = (
    f"user_id bigint, min_timestamp bigint, {COUNTS_SCHEMA}, num_days bigint"
)


class LiveFeatures(LiveTable):
    """Current base features, one row per learner. Each batch upserts only the affected learners."""

    schema = FEATURE_SCHEMA

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.folder = folder
        self.settings = settings
        self.learners = UpsertTable(
            spark, f"{folder}/learners", self.schema, ["user_id"]
        )
        schema = f"user_id bigint, timestamp bigint, {COUNTS_SCHEMA}"
        self.seconds = AppendTable(
            spark, f"{folder}/seconds", schema, slot=utc_epoch_day()
        )

    def read(self) -> DataFrame:
        return self.learners.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.learners.write(batch_id, self._changed_features(batch_df, batch_id))

    def _changed_features(self, log_df: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's in-window counts and recompute features for the affected learners."""
        window_seconds = self.settings.window_days * SECONDS_PER_DAY
        in_window = F.col("timestamp") - F.col("min_timestamp") <= window_seconds
        window_starts = self._open_windows(log_df, batch_id)
        in_window_df = window_starts.attach_and_cut(
            log_df, lambda df: df.where(in_window)
        )
        by_second = in_window_df.groupBy("user_id", "timestamp")
        new_counts_df = self.seconds.write(batch_id, by_second.agg(*action_counts()))

        day_timestamps = F.sequence(
            "min_timestamp",
            F.col("min_timestamp") + window_seconds,
            F.lit(SECONDS_PER_DAY),
        )
        window_days_df = window_starts.table.select(
            F.explode(day_timestamps).alias("timestamp")
        )
        previous_counts_df = self.seconds.read_near(window_days_df, before=batch_id)
        return (
            window_starts.attach(previous_counts_df.unionByName(new_counts_df))
            .where(in_window)
            .groupBy("user_id", "min_timestamp")
            .agg(
                *sum_columns(ACTIONS),
                F.count_distinct(utc_epoch_day()).alias("num_days"),
            )
        )

    def _open_windows(self, log_df: DataFrame, batch_id: int) -> LookupTable:
        """Return the updated window start of each learner with an in-window row in the batch."""
        first_timestamp = F.min("timestamp").alias("first")
        row_count = F.count("*").alias("rows")
        batch_users_df = checkpoint(
            log_df.groupBy("user_id").agg(first_timestamp, row_count)
        )
        previous_starts_df = self.learners.read_keys(batch_users_df, batch_id).select(
            "user_id", "min_timestamp"
        )
        starts_df = (
            batch_users_df.join(previous_starts_df, "user_id", "left")
            .withColumn("min_timestamp", F.least("first", "min_timestamp"))
            .where(
                F.col("first") - F.col("min_timestamp")
                <= self.settings.window_days * SECONDS_PER_DAY
            )
        )
        return LookupTable(starts_df.drop("first"), ["user_id"], load="rows")


class LiveScores(LiveFeatures):
    """Live base features with the completion probability predicted by a fitted model."""

    schema = f"{FEATURE_SCHEMA}, {PROBABILITY} double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Model,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, folder, settings)
        self.model = model

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.learners.write(
            batch_id, self.model.score(self._changed_features(batch_df, batch_id))
        )


class LiveLabelledFeatures(LiveFeatures):
    """Live base features with a label computed from each learner's full history."""

    schema = f"{FEATURE_SCHEMA}, {LABEL} int"

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        super().__init__(spark, folder, settings)
        schema = "user_id bigint, step_id bigint, action string"
        self.solved = AppendTable(
            spark, f"{folder}/solved", schema, slot=learner_bucket()
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        action = self.settings.label_action
        threshold = self.settings.label_threshold
        changed_df = checkpoint(self._changed_features(batch_df, batch_id))
        new_solves_df = (
            batch_df.where(is_action(action)).select(self.solved.columns).distinct()
        )
        new_solves_df = self.solved.write(batch_id, new_solves_df)

        active_users_df = (
            changed_df.select("user_id")
            .union(new_solves_df.select("user_id"))
            .distinct()
        )
        previous_df = self.solved.read_near(active_users_df, batch_id).join(
            active_users_df, "user_id", "left_semi"
        )
        solves_df = previous_df.unionByName(new_solves_df)
        finishers_df = checkpoint(finishers(solves_df, action, threshold))
        new_finishers_df = (
            self.learners.read_keys(finishers_df, batch_id)
            .where(F.col(LABEL) == 0)
            .drop(LABEL)
        )
        updates_df = changed_df.unionByName(exclude_users(new_finishers_df, changed_df))
        self.learners.write(batch_id, with_label(updates_df, finishers_df))


class LiveCompletions(LiveTable):
    """Track each learner's solved step count and when it reached the completion threshold."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.folder = folder
        self.settings = settings
        # A row with a null step_id only records that the learner appeared in the log.
        schema = "user_id bigint, step_id bigint, solved_at bigint"
        self.solves = AppendTable(
            spark, f"{folder}/solves", schema, slot=learner_bucket()
        )
        schema = f"user_id bigint, solved_steps bigint, {LABEL} int, completed_timestamp bigint"
        self.learners = UpsertTable(spark, f"{folder}/learners", schema, ["user_id"])

    def read(self) -> DataFrame:
        return self.learners.read()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        threshold = self.settings.label_threshold
        solved_step = F.when(is_action(self.settings.label_action), F.col("step_id"))
        batch_by_step = batch_df.groupBy("user_id", solved_step.alias("step_id"))
        new_solves_df = self.solves.write(
            batch_id, batch_by_step.agg(F.min("timestamp").alias("solved_at"))
        )

        active_users_df = new_solves_df.select("user_id").distinct()
        previous_df = self.solves.read_near(active_users_df, batch_id).join(
            active_users_df, "user_id", "left_semi"
        )
        history_by_step = previous_df.unionByName(new_solves_df).groupBy(
            "user_id", "step_id"
        )
        solves_df = checkpoint(
            history_by_step.agg(F.min("solved_at").alias("solved_at"))
        )
        ranked_df = top_k_per_group(
            solves_df.dropna(), ["user_id"], ["solved_at"], threshold
        )
        completions_df = ranked_df.where(F.col("place") == threshold).select(
            "user_id", F.col("solved_at").alias("completed_timestamp")
        )
        totals_df = solves_df.groupBy("user_id").agg(
            F.count("step_id").alias("solved_steps")
        )
        labelled_df = totals_df.withColumn(
            LABEL, to_indicator(F.col("solved_steps") >= threshold)
        )
        self.learners.write(
            batch_id, labelled_df.join(completions_df, "user_id", "left")
        )
