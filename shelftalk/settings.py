"""Size thresholds read from the Spark config. They select between equivalent query plans and never drop rows."""

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.shelftalk.broadcastBytes"
GROUP_ROWS_KEY = "spark.shelftalk.groupRows"


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum data size, in bytes, that a single join may broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 2**20)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task. Hot keys above this threshold are split across tasks."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "20000"))
