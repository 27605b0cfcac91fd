"""Sharded vector indexes with blockwise query search.

Rows are hash-partitioned by id into independent shards, which stay balanced even when vectors are
clustered or duplicated. Each task processes one shard and one block of queries. Neither side is
broadcast or collected. Results are merged with a per-query top-k, which Spark also applies before
the shuffle.
"""

import io
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from coursecast.functions.matrix import to_matrix
from coursecast.operators.ranking import top_k_per_group
from coursecast.runtime import checkpoint

Arrays = Mapping[str, np.ndarray]
BuildFn = Callable[[np.ndarray, np.ndarray], Arrays]
SearchFn = Callable[
    [Arrays, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]

MAX_TASKS = 100_000


@dataclass(frozen=True)
class ShardedIndex:
    """A vector index backed by a DataFrame.

    `table` has one row per `shard`, with the vector `dimension` and the shard's serialized NumPy
    `arrays`. It can be saved as Parquet and passed back to the constructor after loading.
    """

    table: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, build_fn: BuildFn, rows_per_shard: int
    ) -> "ShardedIndex":
        """Build an index by calling `build_fn(sorted_ids, matrix)` on each shard.

        `vectors` must come from `filter_valid_vectors`. Only vectors of the most common dimension
        are indexed, in shards of roughly `rows_per_shard` rows.
        """
        dimension_counts = vectors.groupBy(
            F.size("embedding").alias("dimension")
        ).count()
        dimension, num_rows = dimension_counts.orderBy(
            F.desc("count"), "dimension"
        ).first() or (0, 0)
        num_shards = _count_partitions(num_rows, rows_per_shard)

        def build_shard(group: pa.Table) -> pa.Table:
            buffer = io.BytesIO()
            np.savez(buffer, **build_fn(*_to_ids_and_matrix(group)))
            return pa.table(
                {"shard": group["shard"][:1], "arrays": [buffer.getvalue()]}
            )

        sharded = _deduplicate_vectors(vectors, dimension).withColumn(
            "shard", _hash_partition_id(num_shards)
        )
        index_df = _apply_per_group(
            sharded, "shard", num_shards, build_shard, "shard int, arrays binary"
        )
        return cls(checkpoint(index_df.withColumn("dimension", F.lit(dimension))))

    def search(
        self,
        queries: DataFrame,
        search_fn: SearchFn,
        score_type: str,
        rows_per_block: int,
    ) -> DataFrame:
        """Call `search_fn(arrays, query_ids, matrix)` on every (shard, query block) pair.

        `queries` must come from `filter_valid_vectors`. Returns `query_id`, `vec_id` and `score`.
        Queries whose dimension differs from the index's return no matches.
        """
        max_shard_id, dimension = (
            self.table.agg(F.max("shard"), F.max("dimension")).fillna(0).first()
        )
        queries = checkpoint(_deduplicate_vectors(queries, dimension))
        num_blocks = _count_partitions(queries.count(), rows_per_block)

        def search_tile(group: pa.Table) -> pa.Table:
            serialized_shard = group["arrays"].drop_null()
            query_block = group.select(["vec_id", "embedding"]).drop_null()
            matches = [np.empty(0, dtype) for dtype in ("int64", "int64", score_type)]
            if len(serialized_shard) and len(query_block):
                arrays = dict(np.load(io.BytesIO(serialized_shard[0].as_py())))
                matches = search_fn(arrays, *_to_ids_and_matrix(query_block))
            return pa.table(list(matches), names=["query_id", "vec_id", "score"])

        block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        shard_ids = F.explode(F.sequence(F.lit(0), F.lit(max_shard_id)))
        shards_and_queries = self.table.select(
            "shard", "arrays", block_ids.alias("block")
        ).unionByName(
            queries.withColumn("block", _hash_partition_id(num_blocks)).withColumn(
                "shard", shard_ids
            ),
            allowMissingColumns=True,
        )
        tiles = shards_and_queries.withColumn(
            "tile", F.col("shard") * num_blocks + F.col("block")
        )
        schema = f"query_id long, vec_id long, score {score_type}"
        return _apply_per_group(
            tiles, "tile", (max_shard_id + 1) * num_blocks, search_tile, schema
        )


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a non-empty, finite vector.

    Single-precision embeddings keep their type and are upcast only inside tasks. Other numeric
    types are cast to double.
    """
    is_float32 = df.schema["embedding"].dataType.elementType == FloatType()
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    vectors = df.select(F.col("vec_id").cast("long"), embedding)
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    return vectors.where(F.isnotnull("vec_id") & (F.size("embedding") > 0) & is_finite)


def _deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Filter to vectors of the given dimension, keeping the smallest embedding per `vec_id`."""
    filtered = vectors.where(F.size("embedding") == dimension)
    return filtered.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def top_k_matches(matches: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top `k` matches per query with a 1-based `rank`, breaking ties by lowest `vec_id`."""
    top_k = top_k_per_group(matches, ["query_id"], [order_by, "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _count_partitions(num_rows: int, rows_per_partition: int) -> int:
    return max(1, -(-num_rows // rows_per_partition))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _apply_per_group(
    df: DataFrame, key: str, num_groups: int, func: Callable, schema: str
) -> DataFrame:
    """Apply `func` to each group, where the `key` column holds zero-based group ids.

    Groups are compute-heavy relative to their size, so each gets its own task, up to `MAX_TASKS`.
    """
    partitioned = df.repartitionById(min(num_groups, MAX_TASKS), key)
    return partitioned.groupBy(key).applyInArrow(func, schema)


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sorted_table = table.sort_by("vec_id")
    return sorted_table["vec_id"].to_numpy(), to_matrix(
        sorted_table["embedding"].combine_chunks()
    )
