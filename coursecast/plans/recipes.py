"""Model configurations and training set builders for the completion study."""

from dataclasses import replace
from typing import TypeVar

from pyspark.sql import DataFrame

from coursecast.models.boosting import Boosted, TreeBooster
from coursecast.models.forest import Forest
from coursecast.models.stopping import CROSS_VALIDATION_PATIENCE, EarlyStopping
from coursecast.models.training import NUM_FOLDS, TrainingSet
from coursecast.operators.steps import step_feature
from coursecast.operators.tables import training_rows
from coursecast.plans.course import Course
from coursecast.schema import LABEL
from coursecast.settings import Settings

# Random forests: a deep baseline, and shallow variants that reduce overfitting.
BASELINE_FOREST = Forest(num_trees=100, max_depth=None, min_leaf=10)
BASE_FOREST = Forest(num_trees=200, max_depth=4, min_leaf=30, min_split=70)
COMPARISON_FOREST = replace(BASE_FOREST, num_trees=100)
FINAL_BASE_FOREST = replace(BASE_FOREST, num_trees=300)
FULL_FOREST = replace(BASE_FOREST, max_depth=6)
SELECTION_FOREST = replace(FULL_FOREST, num_trees=100)

# Boosted trees: holdout early stopping, cross-validated early stopping, and a fixed number of rounds.
TREE_BOOSTER = TreeBooster(max_depth=4, learning_rate=0.1, row_share=0.6)
BOOSTED_TREES = EarlyStopping(TREE_BOOSTER, max_rounds=500, patience=20)
CROSS_VALIDATED_TREES = replace(BOOSTED_TREES, patience=CROSS_VALIDATION_PATIENCE)
SELECTION_BOOSTER = Boosted(TREE_BOOSTER, max_rounds=100)

# CLI model choices for jobs with a `recipe` parameter.
RECIPES_BY_NAME = {
    "baseline_forest": BASELINE_FOREST,
    "base_forest": BASE_FOREST,
    "full_forest": FULL_FOREST,
    "boosted_trees": BOOSTED_TREES,
}

# Highly correlated with other features, so the forests perform just as well without them.
REDUNDANT_FEATURES = ("discovered", "viewed", "sub_steps", "evn_steps")

Seeded = TypeVar("Seeded")


def with_seed(spec: Seeded, settings: Settings) -> Seeded:
    return replace(spec, seed=settings.seed)


def build_training_set(
    course: Course, labelled_df: DataFrame, num_folds: int = NUM_FOLDS
) -> TrainingSet:
    seed = course.settings.seed
    partition_users = course.settings.partition_users
    return TrainingSet.prepare(
        training_rows(labelled_df), seed, num_folds, partition_users=partition_users
    )


def base_training_set(course: Course, num_folds: int = NUM_FOLDS) -> TrainingSet:
    """Build a training set from the seven leakage-safe base features."""
    return build_training_set(course, course.labelled(course.base_features), num_folds)


def five_feature_training_set(
    course: Course, num_folds: int = NUM_FOLDS
) -> TrainingSet:
    """Build the base training set without its two redundant features."""
    return base_training_set(course, num_folds).dropping(*REDUNDANT_FEATURES)


def full_training_set(course: Course, num_folds: int = NUM_FOLDS) -> TrainingSet:
    """Build a training set from the full leakage-safe matrix, excluding redundant features."""
    matrix_df = course.for_models(course.for_many_passes().matrix())
    return build_training_set(course, matrix_df, num_folds).dropping(
        *REDUNDANT_FEATURES
    )


def per_source_training_set(course: Course, num_folds: int = NUM_FOLDS) -> TrainingSet:
    """Build a training set with all features from per-source windows, which leak future data."""
    matrix_df = course.for_models(course.for_many_passes().per_source_matrix())
    return build_training_set(course, matrix_df, num_folds)


def drop_hard_step_features(data: TrainingSet, course: Course) -> TrainingSet:
    """Drop the hard-step counts, whose collinearity makes their boosting importances unstable."""
    return data.dropping(*map(step_feature, course.step_lists.hard))


def boosting_training_set(course: Course, num_folds: int = NUM_FOLDS) -> TrainingSet:
    """Build a training set with the candidate features for the boosted models."""
    return drop_hard_step_features(per_source_training_set(course, num_folds), course)


# Training set builders, keyed by the names that a job's `table` parameter accepts.
TRAINING_SET_BUILDERS = {
    "base": base_training_set,
    "five_features": five_feature_training_set,
    "full": full_training_set,
    "per_source": per_source_training_set,
    "boosting": boosting_training_set,
}


def resolve_training_set(
    course: Course, table: str | DataFrame, num_folds: int
) -> TrainingSet:
    """Build a training set from a `TRAINING_SET_BUILDERS` key, or per-learner features plus course labels."""
    if isinstance(table, DataFrame):
        return build_training_set(course, course.labelled(table.drop(LABEL)), num_folds)
    if table not in TRAINING_SET_BUILDERS:
        raise ValueError(
            f"unknown feature table {table!r}; choose from {', '.join(TRAINING_SET_BUILDERS)}"
        )
    return TRAINING_SET_BUILDERS[table](course, num_folds)
