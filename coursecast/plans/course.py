"""Intermediate tables used by most jobs, each built lazily and then reused."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.functions.actions import is_submission
from coursecast.functions.clock import midnight
from coursecast.operators import audits, features, labels, logs, steps, windows
from coursecast.operators.joins import LookupTable
from coursecast.operators.tables import is_training_row, training_rows
from coursecast.runtime import checkpoint, run_concurrently
from coursecast.schema import SPLIT, TRAIN, learner_key
from coursecast.settings import DEFAULT_SETTINGS, Settings
from coursecast.sources.logs import read_log, read_logs


class Course:
    """A course's unified log, with or without splits, and the tables derived from it.

    Anything learned from data, such as labels, step classes and step lists, uses only the
    training split.
    """

    def __init__(self, log: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> None:
        self.log = log
        self.settings = settings
        self._has_stored_windows = False
        self._has_bucketed_windows = False

    @classmethod
    def training(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Course:
        return cls(read_log(spark, data_dir, TRAIN), settings)

    @classmethod
    def both_splits(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Course:
        return cls(read_logs(spark, data_dir), settings)

    def for_many_passes(self) -> Course:
        """Prepare the observation windows for a job that reads them several times.

        If building them requires a shuffle, they are materialised by learner to avoid further
        shuffles. If it only requires a broadcast join, recomputing is cheaper than materialising.
        """
        if not self.starts.is_small and not self._has_stored_windows:
            self._has_stored_windows = True
            days = self.settings.window_days
            window_filter = windows.per_source_window
            self.per_source_window = windows.filter_log_to_window(
                self.log, self.starts, window_filter, days, store=True
            )
            self.window = windows.shared_window(self.per_source_window, days)
            self._has_bucketed_windows = self.starts.has_gathered
        return self

    def training_part(self) -> Course:
        """Return a Course for the training split, reusing this course's start times and windows.

        Its tables keep the split column because materialised windows are bucketed by it.
        """
        is_train = is_training_row(self.log)
        start_times = self.starts
        train_course = Course(self.log.where(is_train), self.settings)
        train_course.starts = LookupTable(
            start_times.table.where(is_train), start_times.keys, start_times.load
        )
        train_course.window = self.window.where(is_train)
        train_course.per_source_window = self.per_source_window.where(is_train)
        train_course._has_stored_windows = self._has_stored_windows
        return train_course

    @cached_property
    def starts(self) -> LookupTable:
        return windows.get_learner_starts(self.log)

    @cached_property
    def timed(self) -> DataFrame:
        return windows.with_elapsed(self.log, self.starts)

    @cached_property
    def window(self) -> DataFrame:
        days = self.settings.window_days
        return windows.filter_log_to_window(
            self.log, self.starts, windows.shared_window, days
        )

    @cached_property
    def per_source_window(self) -> DataFrame:
        days = self.settings.window_days
        return windows.filter_log_to_window(
            self.log, self.starts, windows.per_source_window, days
        )

    @cached_property
    def finishers(self) -> DataFrame:
        label_rule = self.settings.label_action, self.settings.label_threshold
        return labels.finishers(training_rows(self.log), *label_rule)

    @cached_property
    def step_classes(self) -> LookupTable:
        return steps.classify_steps(training_rows(self.log))

    @cached_property
    def window_ends(self) -> DataFrame:
        candidates_df = (
            logs.filter_latest_timestamps(self.window)
            if self._has_bucketed_windows
            else self.window
        )
        return checkpoint(logs.last_steps(candidates_df))

    @cached_property
    def step_lists(self) -> steps.StepLists:
        last_steps_df = training_rows(self.window_ends)
        return steps.fit_step_lists(training_rows(self.window), ends=last_steps_df)

    @cached_property
    def window_pairs(self) -> DataFrame:
        inputs = run_concurrently(
            self.log.sparkSession, lambda: self.window, lambda: self.step_classes
        )
        return audits.count_user_step_actions(*inputs)

    @cached_property
    def base_features(self) -> DataFrame:
        return features.base_features(self.window)

    @cached_property
    def repaired_features(self) -> DataFrame:
        return audits.impute_missing_actions(self.base_features, self.window_pairs)

    @property
    def in_opening_cohort(self) -> Column:
        """Predicate matching rows whose `min_timestamp` is before the cohort cutoff."""
        return F.col("min_timestamp") < midnight(self.settings.cohort_cutoff)

    @property
    def opening_cohort(self) -> DataFrame:
        return self.starts.table.where(self.in_opening_cohort)

    def labelled(self, df: DataFrame) -> DataFrame:
        """Append the `passed_course` label column to a per-learner DataFrame."""
        return labels.with_label(df, self.finishers)

    def matrix(self, base: DataFrame | None = None) -> DataFrame:
        """Build the full leakage-safe feature matrix, optionally overriding the base features."""
        return features.build_feature_matrix(
            self.window, self.step_lists, base, self.window_ends
        )

    def per_source_matrix(self) -> DataFrame:
        """Build the full feature matrix from the per-source (look-ahead) window."""
        window_df = self.per_source_window
        # This window only adds later submissions to the shared one, so only they can change last steps.
        is_late_submission = is_submission() & ~windows.within_days(
            self.settings.window_days
        )
        updated_df = logs.last_steps(window_df.where(is_late_submission))
        unchanged_df = self.window_ends.join(
            updated_df, learner_key(window_df), "left_anti"
        )
        return features.build_feature_matrix(
            window_df, self.step_lists, ends=updated_df.unionByName(unchanged_df)
        )

    def for_models(self, features_df: DataFrame) -> DataFrame:
        """Prepare a feature matrix for modelling: pivot hard steps into columns and add the label."""
        return self.labelled(
            features.pivot_hard_steps(features_df, self.step_lists.hard)
        )


def union_views(full_train_df: DataFrame, window_df: DataFrame) -> DataFrame:
    """Union the views with a leading `view_name`: `train_full`, `train_window` or `score_window`."""
    window_view_name = F.concat(SPLIT, F.lit("_window")).alias("view_name")
    return full_train_df.select(
        F.lit(f"{TRAIN}_full").alias("view_name"), "*"
    ).unionByName(window_df.select(window_view_name, *full_train_df.columns))
