"""Metrics that evaluate the `score` column against the label, for any number of groups in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursecast.functions.actions import sum_columns
from coursecast.operators.distributions import SKETCH_ACCURACY
from coursecast.operators.ranking import with_running_total
from coursecast.schema import LABEL

CLASS_COUNT_COLUMNS = ("positives", "negatives")
SKETCH_POINTS = 1_000


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `positives`, `negatives` and the exact `roc_auc` (null for a single class) per group.

    ROC-AUC is the fraction of positive-negative pairs that the score ranks correctly, with ties
    counting as half. It is computed from running totals over distinct scores, without building pairs.
    """
    score_counts = scored.groupBy(*by, "score").agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    )
    ranked = with_running_total(score_counts, by, ["score"], F.col("negatives"))
    return ranked.groupBy(*by).agg(
        *sum_columns(CLASS_COUNT_COLUMNS), _concordant_pair_fraction().alias("roc_auc")
    )


def _concordant_pair_fraction() -> Column:
    concordant_pairs = F.sum(
        F.col("positives") * (F.col("before") + F.col("negatives") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def approx_roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact class counts and `approx_auc` per group, within 0.0012 of the exact ROC-AUC.

    Each class is summarized by 1,000 evenly spaced quantiles from a mergeable sketch, so raw scores
    are never shuffled or sorted. The error in each class's CDF is at most 0.0005 from the spacing
    plus 0.0001 from the sketch, and the AUC error is at most the sum over both classes.
    """
    midpoints = ", ".join(f"{(i + 0.5) / SKETCH_POINTS}D" for i in range(SKETCH_POINTS))
    probabilities = F.expr(f"array({midpoints})")
    sketches = scored.groupBy(*by, LABEL).agg(
        F.count("*").alias("size"),
        F.percentile_approx("score", probabilities, SKETCH_ACCURACY).alias("points"),
    )
    positives, negatives = (
        F.when(F.col(LABEL) == y, F.col("size")).otherwise(0) for y in (1, 0)
    )
    score_weights = (
        sketches.withColumn("score", F.explode("points"))
        .groupBy(*by, "score")
        .agg(F.sum(positives).alias("positives"), F.sum(negatives).alias("negatives"))
    )
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy("score")
    )
    class_counts = [
        (F.sum(name) / SKETCH_POINTS).cast("long").alias(name)
        for name in CLASS_COUNT_COLUMNS
    ]
    return (
        score_weights.withColumn("before", cumulative_negatives - F.col("negatives"))
        .groupBy(*by)
        .agg(*class_counts, _concordant_pair_fraction().alias("approx_auc"))
    )


def accuracy(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy per group, treating scores above 0.5 as positive predictions."""
    is_correct = (F.col("score") > 0.5) == (F.col(LABEL) == 1)
    return scored.groupBy(*by).agg(F.avg(is_correct.cast("int")).alias("accuracy"))


def brier(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Brier score (mean squared error against the label) per group. Lower is better."""
    return scored.groupBy(*by).agg(
        F.avg((F.col("score") - F.col(LABEL)) ** 2).alias("brier")
    )


# Metric functions keyed by output column name.
METRICS = {"roc_auc": roc_auc, "approx_auc": approx_roc_auc, "accuracy": accuracy}
