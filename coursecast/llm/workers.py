"""Utilities for code that runs in Spark's Python workers."""

from collections.abc import Callable, Iterable, Iterator, Sized
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Item = TypeVar("Item")

BATCH_BYTES = 8 << 20
ROW_OVERHEAD_BYTES = 512
MAX_CACHE_ENTRIES = 680_000
MAX_CACHE_KEY_LENGTH = 48


def to_utf8_bytes(text_col: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text_col, F.lit("")).cast("binary")


def map_values(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply `func` to each row of `columns` and return a column of type `return_type`.

    Values are transferred in Arrow batches and converted to Python objects one row at a time.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array([func(*row) for row in _iter_rows(arrays)], arrow_type)

    return apply(*columns)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func`, emitting size-bounded Arrow batches."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in _iter_rows(batch.columns))
        for rows in batch_by_size(results, _estimate_row_bytes, BATCH_BYTES):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.toDF(*[f"value_{i}" for i in range(len(df.columns))]).mapInArrow(
        apply, schema
    )


def _iter_rows(arrays: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*[(value.as_py() for value in array) for array in arrays], strict=True)


def _estimate_row_bytes(row: tuple) -> int:
    return ROW_OVERHEAD_BYTES + sum(
        len(value) for value in row if isinstance(value, (bytes, str))
    )


def batch_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total size reaches `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += get_size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Item], *args
) -> Callable[[], Item]:
    """Return a getter for use in tasks that calls `factory(*args)` once per Python worker.

    The arguments are broadcast, so their size must be bounded. The result is stored in the
    worker's copy of the broadcast variable, which keeps its caches warm across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast({"parts": args})

    def get_or_create() -> Item:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["parts"])
        return state["built"]

    return get_or_create


class BoundedCache(dict):
    """A size-bounded cache that memoizes `compute(key, cache)` for short keys.

    When full, it evicts the newest quarter of its entries, since frequent words tend to appear
    early. The cache is passed to `compute` for recursive lookups; if `compute` held its own
    reference, the reference cycle would keep the cache from being freed.
    """

    def __init__(self, compute: Callable, capacity: int = MAX_CACHE_ENTRIES) -> None:
        self.compute = compute
        self.capacity = capacity

    def __missing__(self, key: Sized):
        value = self.compute(key, self)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= self.capacity:
                for _ in range(self.capacity // 4 + 1):
                    self.popitem()
            self[key] = value
        return value
