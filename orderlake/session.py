"""Spark session helpers: recommended settings, config accessors and concurrent job execution."""

import tempfile
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_THREADS = 16

# These settings only affect performance and cleanup; results do not depend on them.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # All jobs use the same cleaning logic, so cache and reuse its generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Two streaming queries keep per-order state indefinitely, which would not fit in the executor heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Local tasks are small: avoid large memory pages and partition coalescing that leaves cores idle.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "4m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.driver.memory": "4g",
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, which `settings` can override.

    If `master` is omitted, the master set by `spark-submit` is used.
    """
    mode_settings = LOCAL_SETTINGS if is_local(master or "") else CLUSTER_SETTINGS
    builder = SparkSession.builder.appName("orderlake")
    builder = builder.config(map={**SETTINGS, **mode_settings, **(settings or {})})
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the master URL selects local mode."""
    return master.partition("[")[0] == "local"


def ensure_local_checkpoint_dir(spark: SparkSession) -> None:
    """Set a temporary checkpoint directory for a local session if none is configured.

    Called only by entry points such as the CLI. Has no effect on a cluster.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if is_local(sc.master) and not checkpoint_dir:
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return spark._jconf.filesMaxPartitionBytes()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs can use idle cores.

    Waits for all actions, then returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
