"""Spark session factory and the configuration that the jobs rely on."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, which avoids sorting the fact table, when every dimension partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# For local mode, where per-task overhead dominates the run time.
LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "8g",
    # Favor GC throughput over short pauses, and use transparent huge pages where supported.
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
    ),
    "spark.sql.shuffle.partitions": "8",
    "spark.buffer.pageSize": "2m",
    # Compile generated code once and share it between planning and tasks.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

RUNTIME_DEFAULTS = {
    # The JVM's title-case mappings are one-to-one per character and much faster than ICU's.
    "spark.sql.icu.caseMappings.enabled": "false",
    # JSON objects may contain duplicate keys, in which case the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Without this, a cached micro-batch is not coalesced and writes one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The streams accept arbitrarily late data, so their state must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    app_name: str = "starmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session configured for the jobs. ``settings`` extend and override the library defaults."""
    config = {**STARTUP_SETTINGS, **(settings or {})}
    return apply_defaults(
        SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
    )


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``RUNTIME_DEFAULTS`` that are not already set on the session.

    The table readers call this, so jobs behave the same in an externally created session.
    """
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def parquet_codec(spark: SparkSession) -> str:
    """Return the compression codec for input-sized tables: the session's codec if set, otherwise Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
