"""Collect evaluation metrics to the driver, one value per fit, fold or round."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from statistics import fmean, pstdev
from typing import NamedTuple

from pyspark.sql import DataFrame

from coursecast.operators.metrics import METRICS

# A key in `METRICS`, or a function with the same signature: it takes a DataFrame with `score` and
# the label, plus grouping columns, and returns one row per group with the metric in the last column.
Scorer = str | Callable[[DataFrame, Sequence[str]], DataFrame]


class FoldScores(NamedTuple):
    """Mean and population standard deviation of non-null fold scores; None if there are none."""

    mean: float | None
    std: float | None

    @classmethod
    def of(cls, scores: Iterable[float | None]) -> "FoldScores":
        valid_scores = [score for score in scores if score is not None]
        return (
            cls(fmean(valid_scores), pstdev(valid_scores))
            if valid_scores
            else cls(None, None)
        )

    @property
    def objective(self) -> float | None:
        """Tuning objective to maximize: mean minus std, which rewards high, stable scores."""
        return None if self.mean is None else self.mean - self.std


def collect_metric(
    scored_df: DataFrame, group_cols: Sequence[str], metric: Scorer = "roc_auc"
) -> dict[tuple, float | None]:
    """Compute and collect the metric for each group of a DataFrame with `score` and the label."""
    metric_df = (METRICS[metric] if isinstance(metric, str) else metric)(
        scored_df, group_cols
    )
    metric_df = metric_df.select(*group_cols, metric_df[-1])
    return {row[:-1]: row[-1] for row in metric_df.collect()}


def collect_fold_scores(
    scored_df: DataFrame, group_cols: Sequence[str], metric: Scorer = "roc_auc"
) -> dict[tuple, FoldScores]:
    """Aggregate the per-`fold_no` metric by group. Missing groups map to `FoldScores(None, None)`."""
    scores_by_group = defaultdict(list)
    for key, score in collect_metric(
        scored_df, [*group_cols, "fold_no"], metric
    ).items():
        scores_by_group[key[:-1]].append(score)
    summaries = {key: FoldScores.of(scores) for key, scores in scores_by_group.items()}
    return defaultdict(lambda: FoldScores(None, None), summaries)
