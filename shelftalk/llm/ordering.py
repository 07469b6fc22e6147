"""Global ranks and offsets, computed with the work balanced across partitions."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.functions.arrays import constant_array
from shelftalk.operators.ranking import with_range_bucket, with_prefix_sum
from shelftalk.sources.scratch import store

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based global row number ordered by ``order_by``. Ties get consecutive numbers.

    Rows are range-partitioned, sorted and materialized; only one count per partition is collected to the driver.
    The sort key is salted with the input partition id, so long runs of ties can be split.
    """
    partitioned = df.withColumn(output_col, F.spark_partition_id()).repartitionByRange(
        *order_by, output_col
    )
    indexed = store(
        partitioned.sortWithinPartitions(*order_by).withColumn(
            output_col, F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    row_index = F.col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    counts = dict(indexed.groupBy(partition_id).count().collect())
    partition_offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    return indexed.withColumn(
        output_col, constant_array(partition_offsets)[partition_id] + row_index
    )


def with_offset(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``value_col`` by ``order_by``. Ties accumulate row by row."""
    salted = df.withColumn("_task", F.spark_partition_id())
    sort_keys = [*order_by, "_task"]
    return with_prefix_sum(
        with_range_bucket(salted, sort_keys), sort_keys, F.col(value_col), output_col
    ).drop("_task")
