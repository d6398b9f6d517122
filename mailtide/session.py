"""Spark session setup with recommended settings. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Streaming state never expires here, so it is kept on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Fall back on AQE for skewed join keys that are below the salting threshold.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **ROCKSDB_STATE_SETTINGS,
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `settings`, then apply any recommended settings that are still unset."""
    spark = (
        SparkSession.builder.appName("mailtide")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
