"""Spark session performance tuning. These settings do not affect query results."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cell and JSON data are much more CPU-intensive to process than their compressed size suggests.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32KB",
    "spark.sql.files.openCostInBytes": "512KB",
    # One sketch per payload field yields a few hundred groups; avoid falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Rows sent to Python workers hold entire files or texts, so limit Arrow batches by bytes as well as row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8MB",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings without overriding any already set on the session."""
    cores = spark.sparkContext.defaultParallelism
    settings = _DEFAULTS | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(16, 2 * cores)
    }
    if is_local(spark):
        # Streaming state partitions are never coalesced, and 200 state stores per operator would overload one machine.
        settings["spark.sql.shuffle.partitions"] = 2 * cores
        # In local mode, launching a job for partition discovery costs more than listing on the driver.
        settings["spark.sql.sources.parallelPartitionDiscovery.threshold"] = 1024
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
