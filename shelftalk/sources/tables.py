"""Read Parquet tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.sources import filesystem, schemas

_LEAST_BYTES_PER_TASK = 128 * 2**10
_SMALLEST_SPLIT_BYTES = 4 * 2**20
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(schemas.TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_spread(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Like ``read_table``, but repartition if needed to parallelize expensive per-row work."""
    return spread(
        read_table(spark, data_dir, table_name), f"{data_dir}/{table_name}.parquet"
    )


def spread(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df``, read from Parquet at ``path``, if needed to parallelize expensive per-row work.

    Spark cannot split a row group, so a small table is repartitioned if its scan would leave half the cores idle.
    Any other table is returned unchanged, without a shuffle.
    """
    size_bytes = filesystem.total_size(df.sparkSession, path)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _LEAST_BYTES_PER_TASK,
    )
    return (
        df
        if _has_more_splits_than(df, size_bytes, n_partitions // 2)
        else df.repartition(n_partitions)
    )


def _has_more_splits_than(df: DataFrame, size_bytes: int, n: int) -> bool:
    """Check for more than ``n`` non-empty scan partitions. Parquet footers are read only if size is inconclusive."""
    if size_bytes >= n * _ROW_GROUP_BYTES:
        return True
    return (
        size_bytes > n * _SMALLEST_SPLIT_BYTES
        and df.select(F.spark_partition_id()).distinct().count() > n
    )
