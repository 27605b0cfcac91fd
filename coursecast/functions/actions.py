"""Predicates, counts and ratios over the rows of the unified activity log."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursecast.schema import ACTIONS, EVENT, SUBMISSION


def is_event() -> Column:
    return F.col("source") == EVENT


def is_submission() -> Column:
    return F.col("source") == SUBMISSION


def is_action(*names: str) -> Column:
    """Check whether the action is one of `names`. Matching is case- and whitespace-sensitive."""
    return F.col("action").isin(*names)


def action_counts(actions: Sequence[str] = ACTIONS) -> list[Column]:
    """Return one count aggregate per action, aliased to its name. Absent actions count as 0."""
    return [F.count_if(F.col("action") == action).alias(action) for action in actions]


def sum_columns(columns: Sequence[str]) -> list[Column]:
    """Return sum aggregates that roll counts up to a coarser grain, keeping the column names."""
    return [F.sum(column).alias(column) for column in columns]


def row_total(columns: Sequence[str] = ACTIONS) -> Column:
    """Return the row-wise sum of the given count columns."""
    return reduce(add, map(F.col, columns))


def correct_rate() -> Column:
    """Return the fraction of correct answers, or null if there are no answers."""
    return F.try_divide("correct", F.col("correct") + F.col("wrong"))


def correct_ratio() -> Column:
    """Return `correct_rate` as a model feature, with -1 for learners who have no answers."""
    return F.coalesce(correct_rate(), F.lit(-1.0))


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)
