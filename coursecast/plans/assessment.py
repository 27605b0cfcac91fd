"""Jobs for model evaluation, comparison and hyperparameter tuning."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from coursecast.models import evaluation, tuning
from coursecast.models.scores import Scorer
from coursecast.models.training import NUM_FOLDS, ModelSpec, TrainingSet, assign_splits
from coursecast.models.tuning import Budget
from coursecast.operators import features
from coursecast.operators.distributions import compute_box_plot_stats
from coursecast.operators.joins import exclude_users
from coursecast.operators.metrics import brier
from coursecast.operators.tables import create_local_df, union_with_tag
from coursecast.plans import recipes
from coursecast.plans.course import Course
from coursecast.plans.explanation import select_for_forest
from coursecast.plans.outliers import remove_isolation_outliers
from coursecast.plans.recipes import REDUNDANT_FEATURES, with_seed
from coursecast.runtime import checkpoint, map_concurrently
from coursecast.schema import BASE_FEATURES
from coursecast.settings import DEFAULT_SETTINGS, Settings
from coursecast.sources.files import write_report
from coursecast.sources.folders import resolve_output_folder
from coursecast.sources.logs import read_table


def holdout_and_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign training learners to a stratified 10% holdout and to ten stratified folds."""
    course = Course.training(spark, data_dir, settings)
    labels_df = course.labelled(course.log.select("user_id").distinct())
    return assign_splits(labels_df, settings.seed).drop("draw")


def save_assessment(
    recipe: ModelSpec, training_set: TrainingSet, report_dir: str
) -> DataFrame:
    """Evaluate a model, write `scores` and `fold_importances` reports, and return the scores."""
    result = evaluation.assess(recipe, training_set)
    write_report(result.importances, f"{report_dir}/fold_importances")
    write_report(result.scores, f"{report_dir}/scores")
    return result.scores


def assess_baseline_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate a deep random forest on the base features as a baseline for other models."""
    training_set = recipes.base_training_set(Course.training(spark, data_dir, settings))
    report_dir = resolve_output_folder(spark, output_dir, "assess_baseline_forest")
    return save_assessment(
        with_seed(recipes.BASELINE_FOREST, settings), training_set, report_dir
    )


def assess_full_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate the regularised forest on the full leakage-safe feature matrix."""
    training_set = recipes.full_training_set(Course.training(spark, data_dir, settings))
    report_dir = resolve_output_folder(spark, output_dir, "assess_full_forest")
    return save_assessment(
        with_seed(recipes.FULL_FOREST, settings), training_set, report_dir
    )


def assess_selected_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate the regularised forest on features that outperform their permuted shadow features.

    Feature selection runs once on all learners, so the scores are slightly optimistic.
    """
    candidate_set = recipes.per_source_training_set(
        Course.training(spark, data_dir, settings)
    )
    report_dir = resolve_output_folder(spark, output_dir, "assess_selected_forest")
    forest_spec = with_seed(recipes.FULL_FOREST, settings)
    return save_assessment(
        forest_spec, select_for_forest(candidate_set, settings), report_dir
    )


def assess_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate boosted trees with early stopping on the full look-ahead feature matrix."""
    training_set = recipes.per_source_training_set(
        Course.training(spark, data_dir, settings)
    )
    report_dir = resolve_output_folder(spark, output_dir, "assess_boosted_trees")
    return save_assessment(
        with_seed(recipes.BOOSTED_TREES, settings), training_set, report_dir
    )


def cross_validate_base_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict an out-of-fold probability for each training learner with the five-feature forest."""
    training_set = recipes.five_feature_training_set(
        Course.training(spark, data_dir, settings)
    )
    return evaluation.out_of_fold_scores(
        with_seed(recipes.BASE_FOREST, settings), training_set
    )


def cv_feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute per-fold importances of the base features for the baseline forest."""
    training_set = recipes.base_training_set(Course.training(spark, data_dir, settings))
    return evaluation.fold_importances(
        with_seed(recipes.BASELINE_FOREST, settings), training_set
    )


def feature_importance_spread(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute box plot statistics of importances across folds; a wide spread indicates overfitting."""
    importances_df = cv_feature_importance(spark, data_dir, settings)
    return compute_box_plot_stats(
        importances_df.withColumnRenamed("importance", "value"), ["feature"]
    )


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    recipe: ModelSpec | None = None,
    table: str | DataFrame = "base",
    percents: Sequence[int] = range(10, 101, 10),
    num_folds: int = 5,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate a model, by default the baseline forest, at increasing training set sizes.

    `table` is base, five_features, full, per_source, boosting, or any per-learner DataFrame.
    """
    training_set = recipes.resolve_training_set(
        Course.training(spark, data_dir, settings), table, num_folds
    )
    recipe = recipe or with_seed(recipes.BASELINE_FOREST, settings)
    return evaluation.learning_curve(recipe, training_set, percents)


def compare_learning_curves(
    spark: SparkSession,
    data_dir: str,
    models: Mapping[str, tuple[ModelSpec, str | DataFrame]] | None = None,
    scorers: Mapping[str, Scorer] | None = None,
    percents: Sequence[int] = range(10, 101, 10),
    num_folds: int = 5,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute learning curves for several models and scorers to check for overfitting.

    `models` maps names to (model spec, feature table) pairs, as in `learning_curve`. It defaults to
    the five-feature forest and the forest on features selected once before cross-validation.
    `scorers` defaults to ROC-AUC and the Brier score.
    """
    course = Course.training(spark, data_dir, settings)
    if models:
        experiments = {
            name: (recipe, recipes.resolve_training_set(course, table, num_folds))
            for name, (recipe, table) in models.items()
        }
    else:
        selected_set = select_for_forest(
            recipes.per_source_training_set(course, num_folds), settings
        )
        five_feature_set = recipes.five_feature_training_set(course, num_folds)
        experiments = {
            "five_features": (
                with_seed(recipes.BASE_FOREST, settings),
                five_feature_set,
            ),
            "selected": (with_seed(recipes.FULL_FOREST, settings), selected_set),
        }
    scorers = scorers or {"roc_auc": "roc_auc", "brier": brier}
    curves = {
        name: evaluation.learning_curves(*experiments[name], percents, scorers)
        for name in experiments
    }
    return union_with_tag("model_name", curves)


def boosted_learning_curve(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = range(10, 101, 10),
    num_folds: int = 5,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the boosted model's learning curve to assess overfitting and the value of more data."""
    training_set = recipes.boosting_training_set(
        Course.training(spark, data_dir, settings), num_folds
    )
    return evaluation.learning_curve(
        with_seed(recipes.BOOSTED_TREES, settings), training_set, percents
    )


def validation_curve(
    spark: SparkSession,
    data_dir: str,
    recipe: ModelSpec | None = None,
    table: str | DataFrame = "base",
    parameter: str = "max_depth",
    values: Sequence = range(1, 11),
    num_folds: int = NUM_FOLDS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate a model, by default the baseline forest, across values of one hyperparameter."""
    training_set = recipes.resolve_training_set(
        Course.training(spark, data_dir, settings), table, num_folds
    )
    recipe = recipe or with_seed(recipes.BASELINE_FOREST, settings)
    return evaluation.validation_curve(recipe, training_set, parameter, values)


def compare_variants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare ROC-AUC on shared folds across feature, outlier removal, repair and leakage variants."""
    course = Course.training(spark, data_dir, settings).for_many_passes()
    known_outliers_df = read_table(spark, data_dir, "outlier_users")
    base_set = recipes.base_training_set(course)
    base_df = base_set.rows.select("user_id", *BASE_FEATURES)
    repaired_df = checkpoint(course.repaired_features)

    base_variants = {
        "no_early_users": exclude_users(base_df, course.opening_cohort),
        "no_listed_outliers": exclude_users(base_df, known_outliers_df),
        "no_isolation_outliers": remove_isolation_outliers(base_df, settings),
        "repaired": repaired_df,
        "per_source": features.base_features(course.per_source_window),
    }
    full_variants = {
        "full": course.for_models(course.matrix()),
        "full_repaired": exclude_users(
            course.for_models(course.matrix(repaired_df)), known_outliers_df
        ),
    }
    variants = base_variants | full_variants
    training_sets = dict(
        zip(
            variants,
            map_concurrently(spark, base_set.with_table, variants.values()),
            strict=True,
        )
    )

    comparison_spec = with_seed(recipes.COMPARISON_FOREST, settings)
    full_spec = with_seed(recipes.FULL_FOREST, settings)
    return evaluation.compare(
        {
            "base": (comparison_spec, base_set),
            "five_features": (comparison_spec, base_set.dropping(*REDUNDANT_FEATURES)),
            **{name: (comparison_spec, training_sets[name]) for name in base_variants},
            **{
                name: (full_spec, training_sets[name].dropping(*REDUNDANT_FEATURES))
                for name in full_variants
            },
        }
    )


def boosting_early_stopping(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the per-round boosting history, with early stopping on holdout ROC-AUC."""
    training_set = recipes.boosting_training_set(
        Course.training(spark, data_dir, settings)
    )
    return with_seed(recipes.BOOSTED_TREES, settings).history(training_set)


def boosting_cv_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-validate each boosting round and flag the highest mean minus standard deviation."""
    training_set = recipes.per_source_training_set(
        Course.training(spark, data_dir, settings)
    )
    (cv_result,) = with_seed(recipes.CROSS_VALIDATED_TREES, settings).cross_validate(
        [training_set]
    )
    curve = cv_result.curve_to_best
    best_round = max(curve, key=lambda round_no: curve[round_no].objective or 0.0)
    return create_local_df(
        spark,
        [
            (round_no, *scores, scores.objective, round_no == best_round)
            for round_no, scores in curve.items()
        ],
        "round_no int, cv_mean double, cv_std double, objective double, is_best boolean",
    )


def tune_boosting(
    spark: SparkSession,
    data_dir: str,
    budget: Budget = Budget(),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Tune boosting hyperparameters within a trial and time budget."""
    training_set = recipes.per_source_training_set(
        Course.training(spark, data_dir, settings)
    )
    return tuning.trials_table(
        spark, tuning.search(training_set, budget, settings.seed)
    )
