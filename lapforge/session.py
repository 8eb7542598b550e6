"""Spark session setup with configuration tuned for these jobs."""

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# No result depends on these settings; they only make the jobs faster or their output easier to read.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods over 8000 bytes, a limit that wide projections and aggregates can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A build overflows the default cache of 100 generated classes; a larger cache saves later steps from recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Aggregation buffers for per-driver medians and compound sets are small, so delay the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # No stream drops late laps, so state grows with the history. RocksDB keeps it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Unlike the default INT96, this type has column statistics that allow predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def create_session(
    app_name: str = "lapforge", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Values in ``settings`` override the recommended settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"
