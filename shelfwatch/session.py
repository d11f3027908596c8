"""Build a Spark session tuned for this library. Any other session works too."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark chooses broadcast joins by file size, and these tables compress by 10x or more.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Long rule lists can generate a method too large for the JVM to compile; split those stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One load overflows the default codegen cache, and each micro-batch needs the same classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Sketch aggregations have at most a few thousand groups, so avoid the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Clean up unreferenced checkpoints, e.g. after each iteration of a graph job.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_ARROW_BATCH_BYTES = 2**21
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(
    app_name: str = "shelfwatch", extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The cluster sets the master, resources and checkpoint directory."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_CONFIG, **(extra_config or {})}
    )
    return builder.getOrCreate()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    The JVM and Python each buffer several batches off-heap, where executor memory is limited.
    A row larger than the limit is still sent intact.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, str(_MAX_ARROW_BATCH_BYTES))
