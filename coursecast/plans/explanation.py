"""Jobs for feature selection, feature importance and per-prediction attribution."""

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.models import attribution, permutation, selection, stepwise
from coursecast.models.stopping import EarlyStopping
from coursecast.models.training import ModelSpec, TrainingSet
from coursecast.operators import correlation
from coursecast.operators.tables import create_local_df
from coursecast.plans import recipes
from coursecast.plans.course import Course
from coursecast.plans.recipes import with_seed
from coursecast.schema import PROBABILITY
from coursecast.settings import DEFAULT_SETTINGS, Settings
from coursecast.sources.files import write_report
from coursecast.sources.folders import resolve_output_folder

logger = logging.getLogger(__name__)


def _get_confirmed_features(
    spec: ModelSpec, data: TrainingSet, settings: Settings
) -> tuple[str, ...]:
    selected = selection.confirmed_features(
        with_seed(spec, settings), data, settings.selection_rounds
    )
    logger.info(
        "kept features: %s; dropped: %s", selected, data.dropping(*selected).features
    )
    return selected


def select_for_forest(data: TrainingSet, settings: Settings) -> TrainingSet:
    """Restrict a training set to the features confirmed by random forest shadow selection."""
    return data.using(_get_confirmed_features(recipes.SELECTION_FOREST, data, settings))


def select_for_boosting(data: TrainingSet, settings: Settings) -> TrainingSet:
    """Restrict a training set to the features confirmed by boosting on the non-holdout rows."""
    return data.using(
        _get_confirmed_features(
            recipes.SELECTION_BOOSTER, data.without_holdout(), settings
        )
    )


def _build_selection_report(
    spec: ModelSpec, data: TrainingSet, settings: Settings
) -> DataFrame:
    decisions = selection.shadow_selection(
        with_seed(spec, settings), data, settings.selection_rounds
    )
    logger.info("kept features: %s", selection.kept_features(decisions))
    schema = "feature string, num_rounds int, hits int, decision string"
    return create_local_df(data.spark, map(astuple, decisions), schema)


def shadow_feature_selection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Confirm or reject each feature by how often it outranks all shadow features in a random forest."""
    data = recipes.per_source_training_set(Course.training(spark, data_dir, settings))
    return _build_selection_report(recipes.SELECTION_FOREST, data, settings)


def boosted_feature_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Confirm or reject each feature by how often it outranks all shadow features in a boosted model.

    Excludes the holdout set. Writes `kept_features`, the inputs to the boosted models that use
    feature selection: the confirmed features, or all features if none is confirmed.
    """
    data = recipes.boosting_training_set(Course.training(spark, data_dir, settings))
    report_df = _build_selection_report(
        recipes.SELECTION_BOOSTER, data.without_holdout(), settings
    )
    confirmed_df = report_df.where(F.col("decision") == selection.CONFIRMED)
    selected_df = (report_df if confirmed_df.isEmpty() else confirmed_df).select(
        "feature"
    )
    folder = resolve_output_folder(spark, output_dir, "boosted_feature_selection")
    write_report(selected_df, f"{folder}/kept_features")
    return report_df


def sequential_feature_selection(
    spark: SparkSession,
    data_dir: str,
    model: EarlyStopping | None = None,
    table: str | DataFrame = "boosting",
    num_folds: int = 5,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run forward feature selection until the boosted model's cross-validated ROC-AUC stops improving.

    Returns every trial; `is_added` flags the selected features, and `stage_no` gives their order.
    """
    data = recipes.resolve_training_set(
        Course.training(spark, data_dir, settings), table, num_folds
    )
    model = model or with_seed(recipes.CROSS_VALIDATED_TREES, settings)
    trials = stepwise.forward_selection(model, data)
    logger.info(
        "kept features, as added: %s",
        [trial.feature for trial in trials if trial.is_added],
    )
    schema = (
        "stage_no int, feature string, cv_mean double, cv_std double, is_added boolean"
    )
    return create_local_df(spark, trials, schema)


def grouped_permutation_importance(
    spark: SparkSession,
    data_dir: str,
    max_distance: float = 1.0,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the random forest's permutation importance for each group of correlated features.

    Groups come from cutting the `correlated_feature_groups` dendrogram at `max_distance`.
    """
    data = recipes.per_source_training_set(Course.training(spark, data_dir, settings))
    merges = correlation.ward_merges(
        correlation.spearman_matrix(data.rows, data.features)
    )
    groups = correlation.flat_groups(merges, max_distance)
    nonconstant_cols = [
        name for name in data.features if any(name in group for group in groups)
    ]
    forest, data = with_seed(recipes.FULL_FOREST, settings), data.using(
        nonconstant_cols or data.features
    )
    return permutation.compute_permutation_importances(
        forest, data, groups, settings.seed
    )


def forest_attributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a forest on the selected features and attribute each training learner's probability to them.

    Writes `feature_ranking`, the features ranked by their mean absolute contribution.
    """
    candidates = recipes.per_source_training_set(
        Course.training(spark, data_dir, settings)
    )
    data = select_for_forest(candidates, settings)
    forest = with_seed(recipes.FULL_FOREST, settings).fit(data)
    attributions_df = attribution.explain(
        forest.score(data.rows),
        forest.additive_trees(spark),
        data.features,
        output=F.col(PROBABILITY),
        unused=candidates.dropping(*data.features).features,
    )
    folder = resolve_output_folder(spark, output_dir, "forest_attributions")
    write_report(
        attribution.rank_features(attributions_df), f"{folder}/feature_ranking"
    )
    return attributions_df.withColumnRenamed("output", PROBABILITY)


def boosted_attribution_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank features by their log-odds contributions in a boosted model fitted after feature selection."""
    candidates = recipes.boosting_training_set(
        Course.training(spark, data_dir, settings)
    )
    data = select_for_boosting(candidates, settings)
    model = with_seed(recipes.BOOSTED_TREES, settings).fit(data)
    attributions_df = attribution.explain(
        data.without_holdout().rows,
        model.additive_trees,
        data.features,
        output=model.log_odds(),
        unused=candidates.dropping(*data.features).features,
    )
    ranking_df = attribution.rank_features(attributions_df)
    is_selected = F.col("feature").isin(*data.features).alias("is_selected")
    return ranking_df.select("feature", is_selected, *ranking_df.columns[1:])
