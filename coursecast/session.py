"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Use a shuffled hash join when the per-learner table fits, to avoid sorting the log.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Logs compress to about three bytes per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Jobs repeatedly scan the same four logs, so cache the generated code in one class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Each stage allocates one block for its task binary, and boosting runs thousands of stages.
    "spark.broadcast.blockSize": "512k",
    # Streaming state never expires, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("coursecast").config(map=SESSION_DEFAULTS)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(overrides or {})).getOrCreate()
