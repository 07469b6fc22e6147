"""Per-group top-k and prefix sums that avoid moving an entire group or table into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftalk.sources.scratch import store

# Number of tasks that merge the partial top-k results of a hot key.
_MERGE_FAN_IN = 512


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a one-based ``rank`` column.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, so each upstream task emits at most ``k``
    rows per group, regardless of group size.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k)


def prefilter_top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Reduce each group to a bounded set of candidates guaranteed to contain its top ``k`` rows.

    With many upstream tasks, even ``k`` rows from each can overload the single task that ranks a hot key. This step
    first merges them in a fixed number of tasks. Salting by upstream partition rather than by row keeps the
    pre-shuffle limit as selective as it is without salting.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.spark_partition_id(), F.lit(_MERGE_FAN_IN))
    )
    return top_k_per_group(salted, [*keys, "_salt"], order_by, k).drop("_salt", "rank")


def with_range_bucket(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by``, add the partition ID as ``range``, and materialize to keep boundaries stable."""
    return store(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )


def with_prefix_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
    below: int | None = None,
) -> DataFrame:
    """Replace ``range`` with ``output_col``, the exclusive prefix sum of the integer column ``value``.

    ``order_by`` must have no ties, and ``range`` must hold zero-based IDs for a bounded number of consecutive buckets
    in that order. Each bucket sums its own rows, offset by the total of the preceding buckets, so only one number per
    bucket is collected to the driver. If ``below`` is set, only rows with a smaller prefix sum are returned, and
    buckets that start at or above it are pruned before sorting.
    """
    bucket_sums = dict(df.groupBy("range").agg(F.sum(value)).collect())
    offsets = accumulate(
        (bucket_sums.get(bucket, 0) for bucket in range(max(bucket_sums, default=0))),
        initial=0,
    )
    offset = F.split(F.lit(" ".join(map(str, offsets))), " ").cast("array<bigint>")[
        F.col("range")
    ]
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = offset + F.sum(value).over(window) - value
    if below is None:
        return df.withColumn(output_col, prefix_sum).drop("range")
    return (
        df.filter(offset < below)
        .withColumn(output_col, prefix_sum)
        .filter(F.col(output_col) < below)
        .drop("range")
    )
