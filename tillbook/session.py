"""SparkSession configuration and helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on skewed keys rely on adaptive query execution to split oversized partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state never expires, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The default limit is 64 MB, and the executor and Python worker hold several copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Some jobs generate more than the default 100 classes, and streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` extend and override the defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total size of the sources of ``df`` is within the broadcast threshold.

    Uses each source's full size, before filtering or column pruning. Returns False if any size
    is unknown or broadcast joins are disabled. Does not trigger a Spark job.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))
    return sum(sizes) <= threshold


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark setting for actions that complete inside the block, then restore it."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
