"""SparkSession builders with settings tuned for these jobs.

The settings only affect performance. Results don't depend on them, on ANSI mode or on the session
time zone.
"""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Every refresh and micro-batch runs the same few hundred stages. Cache their generated code and
    # share it with streaming queries, which run in their own sessions.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Local tables are only megabytes in size, so Spark's defaults would process them on a single core.
_LOCAL_MODE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Short tasks would otherwise spend much of their time allocating and zeroing memory.
    "spark.buffer.pageSize": "2m",
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
}


def create_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master set by `spark-submit` or the cluster config."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("pendopo").config(map=config).getOrCreate()


def create_local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, using all cores by default."""
    cores = cores or os.cpu_count()
    parallelism = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return create_cluster_session(
        {**_LOCAL_MODE_SETTINGS, **parallelism, **(settings or {})}
    )
