"""SparkSession setup tuned for these jobs. None of the settings affect query results."""

from __future__ import annotations

import re
import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Adaptive query execution splits skewed join partitions and controls output file sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # File creation overhead dominates small writes, so keep them parallel across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Use a shuffled hash join to avoid sorting the fact table when every dimension partition
    # is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming and iterative jobs repeat the same plans, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_BATCH_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=256m"
)

# Without its native library, Hadoop spawns a `chmod` process for every local file it writes.
_PROCESS_LAUNCH_JVM_OPTION = (
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else ""
)

LOCAL_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # Listing local directories on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.driver.extraJavaOptions": f"{_BATCH_JVM_OPTIONS} {_PROCESS_LAUNCH_JVM_OPTION}",
}


def is_local(master: str) -> bool:
    """Check whether a master URL selects single-process local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", master))


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, `spark-submit` determines it."""
    builder = SparkSession.builder.appName("cartlake").config(map=SPARK_CONF)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SPARK_CONF if is_local(master) else {}
        )
    return builder.config(map=dict(extra_conf or {})).getOrCreate()
