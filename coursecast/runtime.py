"""Fault-tolerant storage of intermediate results and concurrent Spark job submission."""

import gc
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from coursecast.settings import CONCURRENT_JOBS

Item = TypeVar("Item")
Result = TypeVar("Result")

_scratch_roots: dict[str, str] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every node can reach, as named in `spark.checkpoint.dir`.

    Only a local session falls back to a temporary folder when none is set.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="coursecast-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/coursecast/{purpose}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for an intermediate result, valid for the application's lifetime.

    All scratch paths share one root that this process creates in the shared directory. The root is
    deleted when the JVM exits.
    """
    app_id = spark.sparkContext.applicationId
    root = _scratch_roots.setdefault(app_id, new_shared_path(spark, "scratch"))
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(table: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, preserving partitions and row order."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


@contextmanager
def cached(table: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    table.persist()
    try:
        yield table
    finally:
        table.unpersist()


def release_unused_resources(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark cleans up unreferenced shuffle files and broadcasts.

    Spark only detects them during garbage collection, which a driver that just submits jobs may
    delay for half an hour, regardless of executor disk usage.
    """
    gc.collect()
    spark._jvm.System.gc()


def stash(table: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet so that downstream reads can be pruned."""
    path = new_scratch_path(table.sparkSession, "stash")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def stash_in_buckets(
    table: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Materialize a DataFrame as Parquet bucketed by `keys`, so grouping by them avoids a shuffle.

    Bucketing requires a catalog table. The entry is dropped immediately, but its files remain.
    """
    spark = table.sparkSession
    name = f"coursecast_stash_{uuid.uuid4().hex}"
    writer = table.write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(name, "parquet", path=new_scratch_path(spark, "stash"))
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def map_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    jobs_each: int = 1,
) -> list[Result]:
    """Run `work(item)` for each item in a thread pool and return the results in input order.

    `jobs_each` is the number of concurrent Spark jobs that a single call to `work` submits.
    """
    with ThreadPoolExecutor(math.ceil(CONCURRENT_JOBS.get(spark) / jobs_each)) as pool:
        # Wrapping per item gives each thread its own copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps with `map_concurrently` and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
