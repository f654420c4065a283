"""SparkSession setup with default settings tuned for the barflow jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Keep streaming state off-heap and upload only the changelog after each micro-batch.
ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires a lookup before every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Prevent long-running streams from accumulating per-batch checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single merge batch generates more classes than the default codegen cache size of 100,
    # which would force recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# Parquet has no min/max statistics for Spark's default INT96 timestamps, preventing data skipping.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def build_session(
    app_name: str = "barflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in _filter_unset_defaults(spark, _WRITE_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the RocksDB state store settings that are not already set, or none in local mode.

    On a cluster, state can outgrow the executor heaps. Locally, the on-heap store is faster.
    """
    is_local = spark.sparkContext.master.partition("[")[0] == "local"
    return {} if is_local else _filter_unset_defaults(spark, ROCKSDB_SETTINGS)


def _filter_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
