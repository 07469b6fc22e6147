"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Jobs run unattended, so the Spark UI is disabled unless the caller enables it in ``conf``.
STARTUP_DEFAULTS = {"spark.ui.enabled": "false"}

# Applied only to keys that neither the cluster nor the caller has set.
SQL_DEFAULTS = {
    # Parsing and cleaning cost far more per byte than reading, so input partitions are half the default size.
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Streaming queries keep state per book, term or delivery; RocksDB stores it on disk instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_spark(
    app_name: str = "shelftalk",
    master: str | None = None,
    log_level: str = "WARN",
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the spark-submit setting, then to all local cores."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_DEFAULTS, **(conf or {})}
    )
    if master is not None:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
