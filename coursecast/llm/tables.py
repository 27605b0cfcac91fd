"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null join key that sorts by id (nulls last), then by content hash.

    Used to join per-row results back to their source rows, so that rows with null ids are not
    dropped and distinct rows sharing an id do not receive each other's results.
    """
    return F.struct(
        F.isnull(id_column).alias("unnamed"),
        F.col(id_column).alias("id"),
        F.xxhash64(*[F.xxhash64(column) for column in content_columns]).alias(
            "content"
        ),
    )


def to_keyed_rows(df: DataFrame, key: Column) -> DataFrame:
    """Return `key` and a `row` struct that nests all input columns to avoid name collisions."""
    return df.select(key.alias("key"), F.struct("*").alias("row"))


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join `df` to `lookup_df`, salting the join keys to handle skew in `df`.

    `lookup_df` must have one row per key. The salt is a hash of the `spread_by` column modulo the
    number of shuffle partitions. Lookup rows are replicated only for the salts present in `df`,
    which avoids unnecessary copies for rare keys.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    salted_lookup = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def bounded_sample(
    df: DataFrame, approx_row_count: int, limit: int, sample_hash: Column
) -> DataFrame:
    """Return a deterministic sample of at most `limit` rows, selected by `sample_hash`.

    Rows are pre-filtered using `approx_row_count` so that tasks emit only about `2 * limit` rows
    in total.
    """
    hash_bucket = F.pmod(sample_hash, F.lit(max(approx_row_count, 1)))
    return (
        df.where(hash_bucket < 2 * limit).orderBy(hash_bucket, sample_hash).limit(limit)
    )
