"""Exact summary statistics for numeric values of any cardinality.

Values are first reduced to a *distribution*: one row per group and distinct `value` with its
`frequency`, the number of smaller values (`before`) and the size of the group (`total`). Spark's
built-in exact `percentile` would instead collect all distinct values of a group in one task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursecast.operators.joins import LookupTable
from coursecast.operators.ranking import with_running_total
from coursecast.operators.tables import explode_variants
from coursecast.runtime import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
# Prevents floating-point error from misclassifying values on an outlier fence or a bin edge.
TOLERANCE = 1e-9
MIN_DENSITY = 1e-12
# The relative rank error of a percentile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def value_counts(
    df: DataFrame, group_cols: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the `frequency` of each non-null `value` per group, weighted by `weight` if given."""
    frequency = F.sum(weight) if weight else F.count("*")
    non_null_df = df.where(F.col("value").isNotNull())
    return non_null_df.groupBy(*group_cols, "value").agg(frequency.alias("frequency"))


def compute_distribution(
    df: DataFrame, group_cols: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the distribution of the `value` column per group."""
    counts_df = value_counts(df, group_cols, weight).where(F.col("frequency") > 0)
    return with_running_total(counts_df, group_cols, ["value"], F.col("frequency"))


def quantile(probability: float) -> Column:
    """Return an aggregate expression for a linearly interpolated quantile of a distribution."""
    position = probability * (F.col("total") - 1)
    lower = F.max(F.when(F.col("before") <= F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("before") <= F.ceil(position), F.col("value")))
    return lower + F.max(position - F.floor(position)) * (upper - lower)


def compute_quantiles(
    df: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a column for each named quantile of `value`."""
    return (
        compute_distribution(df, group_cols)
        .groupBy(*group_cols)
        .agg(*_named_quantiles(probabilities))
    )


def _named_quantiles(probabilities: Mapping[str, float]) -> list[Column]:
    return [
        quantile(probability).alias(name) for name, probability in probabilities.items()
    ]


def with_quartiles(distribution_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the group's `q1`, `median` and `q3` to every row of a distribution."""
    return LookupTable(
        distribution_df.groupBy(*group_cols).agg(*_named_quantiles(QUARTILES)),
        group_cols,
    ).attach(distribution_df)


def frequency_where(condition: Column) -> Column:
    """Return an aggregate expression counting a distribution's values that match `condition`."""
    return F.sum(F.when(condition, F.col("frequency")).otherwise(0))


def _compute_summary_stats(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        F.count("value").alias("num_values"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def describe(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, minimum, quartiles and maximum per group."""
    summary_df = _compute_summary_stats(df, group_cols).join(
        compute_quantiles(df, group_cols, QUARTILES), list(group_cols), "left"
    )
    return summary_df.select(
        *group_cols, "num_values", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def compute_box_plot_stats(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute box plot quartiles, whiskers and outlier counts per group."""
    value = F.col("value").cast("double")
    fence_distance = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_low_outlier = value < F.col("q1") - fence_distance - TOLERANCE
    is_high_outlier = value > F.col("q3") + fence_distance + TOLERANCE
    inlier_value = F.when(~is_low_outlier & ~is_high_outlier, value)
    return (
        with_quartiles(compute_distribution(df, group_cols), group_cols)
        .groupBy(*group_cols, F.col("total").alias("num_values"), *QUARTILES)
        .agg(
            F.min(inlier_value).alias("low_whisker"),
            F.max(inlier_value).alias("high_whisker"),
            frequency_where(is_low_outlier).alias("num_below"),
            frequency_where(is_high_outlier).alias("num_above"),
        )
    )


def compute_histogram(
    df: DataFrame, group_cols: Sequence[str], num_bins: int = 50
) -> DataFrame:
    """Compute equal-width bin counts and a Gaussian KDE (Scott's rule) at each bin center.

    Groups with fewer than two distinct values have no range to bin and produce no rows.
    """
    df = checkpoint(df.select(*group_cols, F.col("value").cast("double")))
    value = F.col("value")
    min_value = F.col("min_value")
    num_values = F.col("num_values")
    value_range = F.col("max_value") - min_value
    stats_lookup = LookupTable(
        _compute_summary_stats(df, group_cols).where(value_range > 0), group_cols
    )

    bin_index = F.least(
        F.floor(num_bins * (value - min_value) / value_range + TOLERANCE),
        F.lit(num_bins - 1),
    )
    bin_center = min_value + (F.col("bin_no") + 0.5) * value_range / num_bins
    bandwidth = F.col("std") * F.pow(num_values, -0.2)
    kernel = F.exp(-0.5 * F.pow((bin_center - value) / bandwidth, 2)) / math.sqrt(
        2 * math.pi
    )
    density = F.sum(F.col("frequency") * kernel / (num_values * bandwidth))
    return (
        stats_lookup.attach(value_counts(df, group_cols))
        .withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1))))
        .groupBy(*group_cols, "bin_no")
        .agg(
            F.max(bin_center).alias("bin_center"),
            frequency_where(bin_index == F.col("bin_no")).alias("num_values"),
            F.when(density >= MIN_DENSITY, density).otherwise(0.0).alias("density"),
        )
    )


def approx_percentiles(
    df: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles in one pass, shuffling mergeable per-group sketches, not raw values."""
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], SKETCH_ACCURACY
    )
    estimates_df = df.groupBy(*group_cols).agg(
        F.count("value").alias("size"), estimates.alias("estimates")
    )
    variants = [
        {"pct": pct, "num_values": F.col("size"), "estimate": F.col("estimates")[i]}
        for i, pct in enumerate(percentiles)
    ]
    return estimates_df.select(*group_cols, explode_variants(*variants))
