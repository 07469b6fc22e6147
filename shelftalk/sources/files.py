"""Readers and writers for JSON Lines and Parquet."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines from a file, directory or glob. If ``schema`` is omitted, it is inferred in an extra pass."""
    return spark.read.json(path, schema=schema, multiLine=False)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet from a file, directory or glob."""
    return spark.read.load(path, format="parquet", schema=schema)


def write_json(
    rows: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False
) -> None:
    """Write JSON Lines to a directory. ``mode`` is overwrite, append, ignore or errorifexists.

    Use ``single_file`` for small results intended for manual inspection.
    """
    _create_writer(rows, mode, single_file).json(path)


def write_parquet(
    rows: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False
) -> None:
    """Write Parquet to a directory. See ``write_json`` for the options."""
    _create_writer(rows, mode, single_file).parquet(path)


def write_lines(
    lines: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False
) -> None:
    """Write a single string column as lines of text. See ``write_json`` for the options."""
    _create_writer(lines, mode, single_file).text(path)


def _create_writer(rows: DataFrame, mode: str, single_file: bool) -> DataFrameWriter:
    # repartition(1) preserves upstream parallelism; coalesce(1) would also run the computation in a single task.
    return (rows.repartition(1) if single_file else rows).write.mode(mode)
