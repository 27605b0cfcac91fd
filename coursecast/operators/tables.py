"""Helpers for creating, combining, reshaping and filtering DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursecast.schema import SCORE, SPLIT, TRAIN


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep query planning fast."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def union_with_tag(tag_col: str, dfs_by_name: Mapping[object, DataFrame]) -> DataFrame:
    """Union named DataFrames, recording each source's name in the leading column `tag_col`."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs_by_name.items()
    )


def explode_variants(*variants: Mapping[str, object]) -> Column:
    """Return a generator column that explodes each row into one row per variant in a single pass.

    A variant maps output column names to expressions or literal values.
    """
    structs = [
        F.struct(*[F.lit(v).alias(name) for name, v in variant.items()])
        for variant in variants
    ]
    return F.inline(F.array(*structs))


def explode_by_conditions(
    table: DataFrame, tag_col: str, conditions: Mapping[object, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in `tag_col`."""
    tags = F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    return table.withColumn(tag_col, F.explode(tags)).where(F.isnotnull(tag_col))


def feature_values(
    table: DataFrame, feature_cols: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot a feature table to long format: the `keep` columns, `feature` and `value`."""
    return table.unpivot(list(keep), list(feature_cols), "feature", "value")


def fill_missing_keys(
    report_df: DataFrame,
    keys: Iterable[Sequence],
    key_schema: str,
    zeros: Sequence[str] = (),
) -> DataFrame:
    """Return one row per listed key. Missing keys get 0 in the `zeros` columns and null elsewhere."""
    keys_df = create_local_df(report_df.sparkSession, keys, key_schema)
    return keys_df.join(report_df, keys_df.columns, "left").fillna(0, list(zeros))


def training_rows(table: DataFrame) -> DataFrame:
    """Return the training split, or the whole table if it has no split column."""
    return (
        table.where(F.col(SPLIT) == TRAIN).drop(SPLIT)
        if SPLIT in table.columns
        else table
    )


def filter_scoring_rows(table: DataFrame) -> DataFrame:
    """Return the scoring split of a table that has a split column."""
    return table.where(F.col(SPLIT) == SCORE).drop(SPLIT)


def is_training_row(table: DataFrame) -> Column:
    """Return a predicate matching the table's training rows."""
    return F.col(SPLIT) == TRAIN if SPLIT in table.columns else F.lit(True)
