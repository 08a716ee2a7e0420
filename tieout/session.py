"""Spark settings that the library relies on."""

import warnings
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Required for correctness: timestamps are read and written in UTC, and an amount that overflows must fail
# the job rather than produce a null.
_REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

# These only affect performance, so values set by the cluster or the caller are not overridden.
_PREFERRED_CONF = {
    # Split skewed join partitions aggressively, even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Sending an Arrow batch to Python holds several copies of it in memory, all outside the executor heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Streaming state holds a total for every journal entry, which would not fit on the executor heaps.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Both are enabled by default, and joins rely on them to split skewed partitions.
_SKEW_JOIN_CONF_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)

# These cannot be changed after the session has started.
_STATIC_CONF = {
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One reconciliation generates more classes than the default cache size of 100, and its jobs share many of them.
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session and return it."""
    for key, value in _REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in _PREFERRED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    for key in _SKEW_JOIN_CONF_KEYS:
        if spark.conf.get(key).lower() != "true":
            warnings.warn(
                f"{key} is off, so all rows of a hot join key go to one task",
                stacklevel=2,
            )
    return spark


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Leave ``master`` unset under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("tieout").config(map=_STATIC_CONF)
    if master:
        builder = builder.master(master)
    return configure(builder.config(map=dict(settings or {})).getOrCreate())
