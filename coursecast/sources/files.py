"""Read and write output files for users and downstream jobs. Writes replace any previous output."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursecast.operators.steps import StepLists
from coursecast.operators.tables import create_local_df
from coursecast.schema import BASE_FEATURES, ID_LIST_SCHEMA, LABEL, PROBABILITY
from coursecast.sources.folders import publishing

FEATURE_SCHEMA = ", ".join(f"{column} bigint" for column in ("user_id", *BASE_FEATURES))
LABELLED_FEATURE_SCHEMA = f"{FEATURE_SCHEMA}, {LABEL} int"
# Downstream consumers expect the name `is_gone`, although it holds the completion probability.
PREDICTION_SCHEMA = "user_id bigint, is_gone double"
STEP_LIST_SCHEMA = (
    "last_action array<bigint>, last_submission array<bigint>, hard array<bigint>"
)


def write_report(report: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a report as Parquet and return it read back from `path`."""
    spark = report.sparkSession
    with publishing(spark, path) as staging_path:
        report.write.partitionBy(*partition_by).parquet(staging_path)
    return spark.read.schema(report.schema).parquet(path)


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a DataFrame as a directory of CSV files, each with a header."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.partitionBy(*partition_by).csv(staging_path, header=True)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files, failing on a header mismatch or a malformed line."""
    return spark.read.csv(
        str(path), schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def write_base_features(features: DataFrame, path: str) -> None:
    """Write base features as CSV, with `user_id` first and the label, if present, last."""
    label_cols = [LABEL] if LABEL in features.columns else []
    write_csv(features.select("user_id", *BASE_FEATURES, *label_cols), path)


def read_base_features(spark: SparkSession, path: str, labelled: bool) -> DataFrame:
    return read_csv(
        spark, path, LABELLED_FEATURE_SCHEMA if labelled else FEATURE_SCHEMA
    )


def write_id_list(users: DataFrame, path: str) -> None:
    """Write distinct user IDs as text, one per line, sorted ascending within and across files."""
    user_ids = users.select("user_id").distinct().orderBy("user_id")
    with publishing(users.sparkSession, path) as staging_path:
        user_ids.select(F.col("user_id").cast("string")).write.text(staging_path)


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(str(path), ID_LIST_SCHEMA, mode="FAILFAST")


def write_predictions(predictions: DataFrame, path: str) -> None:
    write_csv(predictions.select("user_id", F.col(PROBABILITY).alias("is_gone")), path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, PREDICTION_SCHEMA)


def write_step_lists(spark: SparkSession, step_lists: StepLists, path: str) -> None:
    """Write learned step lists as a single JSON line, for scoring in a later run."""
    with publishing(spark, path) as staging_path:
        create_local_df(spark, [astuple(step_lists)], STEP_LIST_SCHEMA).write.json(
            staging_path
        )


def read_step_lists(spark: SparkSession, path: str) -> StepLists:
    row = spark.read.json(str(path), STEP_LIST_SCHEMA, mode="FAILFAST").first()
    return StepLists(*[None if steps is None else tuple(steps) for steps in row])
