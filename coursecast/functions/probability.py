"""Seeded random draws and tail probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIFORM_BITS = 53


def random_sort_key(seed: int, *key_cols: str) -> Column:
    """Hash the seed and key columns into a pseudorandom sort key, stable across task retries."""
    return F.xxhash64(F.lit(seed).cast("long"), *key_cols)


def random_uniform(seed: int, *key_cols: str) -> Column:
    """Return a deterministic uniform value in [0, 1), derived from `random_sort_key`."""
    return (
        F.shiftrightunsigned(random_sort_key(seed, *key_cols), 64 - UNIFORM_BITS)
        / 2**UNIFORM_BITS
    )


def two_sided_t_pvalue(t_stat: Column, dof: Column) -> Column:
    """Return P(|T| >= |t_stat|) using the incomplete beta function in Spark's Commons Math."""
    return F.reflect(
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        dof / (dof + t_stat * t_stat),
        dof / 2,
        F.lit(0.5),
    ).cast("double")
