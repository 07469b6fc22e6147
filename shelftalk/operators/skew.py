"""Skew-tolerant joins and grouping, for data where one book or term accounts for a large share of the rows."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from shelftalk import settings
from shelftalk.operators.totals import compute_totals
from shelftalk.sources.scratch import store, store_sized

_FIELD_BYTES = 8


class LookupTable:
    """A materialized table with one row per key, for many-to-one joins.

    ``join`` picks a strategy from the statistics of the materialized table:

    * If the table fits within the broadcast limit, it is broadcast.
    * Otherwise, if there are no hot keys, both sides are shuffled.
    * Otherwise, the most frequent keys are broadcast and only rows with the remaining keys are shuffled.

    ``uses`` names the column holding the number of rows that will join to each key. If omitted, the counts are computed
    on demand. ``share`` is the fraction of the broadcast limit to apply. Lower it for narrow numeric rows, which take
    several times their raw size in the broadcast hash table.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        uses: str | None = None,
        share: float = 1,
    ):
        self.keys = list(keys)
        self.table, self._file_bytes = store_sized(table)
        self._uses = uses
        self._limit = settings.get_max_broadcast_bytes(table.sparkSession) * share

    @property
    def is_broadcast(self) -> bool:
        """Whether the whole table fits the broadcast limit. Checks file size first, so small tables need no job."""
        return (
            self._file_bytes <= self._limit
            or (self._measured.bytes or 0) <= self._limit
        )

    def join(
        self, df: DataFrame, how: str = "inner", costly: bool = False
    ) -> DataFrame:
        """Join the table's columns onto ``df``. ``how`` must be inner or left.

        The skew join scans ``df`` more than once. Set ``costly`` to materialize it first when that strategy is used.
        """
        if self.is_broadcast:
            return df.join(F.broadcast(self.table), self.keys, how)
        if self._uses and self._measured.most_uses <= settings.get_max_group_rows(
            self.table.sparkSession
        ):
            return df.join(self.table.hint("merge"), self.keys, how)
        df = store(df) if costly else df
        return (
            self._join_popular_keys_apart(df, how)
            if self._uses
            else self._count_uses_and_join(df, how)
        )

    @cached_property
    def _row_bytes(self) -> Column:
        return F.expr(
            " + ".join(
                _size_estimate_sql(f"`{field.name}`", field.dataType)
                for field in self.table.schema
            )
        )

    @cached_property
    def _measured(self) -> Row:
        uses = self._uses or F.lit(1)
        return compute_totals(
            self.table,
            bytes=F.sum(self._row_bytes),
            all_uses=F.sum(uses),
            most_uses=F.max(uses),
        )

    def _join_popular_keys_apart(self, df: DataFrame, how: str) -> DataFrame:
        # Broadcast a key if its share of all lookups is at least its share of the broadcast limit. The lookup shares
        # sum to 1, so these keys fit within the limit, and every remaining key matches a tiny fraction of the rows.
        is_frequent = (
            F.col(self._uses) / self._measured.all_uses * self._limit >= self._row_bytes
        )
        broadcast_lookup = self.table.filter(is_frequent)
        shuffle_lookup = self.table.filter(~is_frequent)
        broadcast_joined = df.join(F.broadcast(broadcast_lookup), self.keys)
        remaining = df.join(
            F.broadcast(broadcast_lookup.select(self.keys)), self.keys, "left_anti"
        )
        return broadcast_joined.unionByName(
            remaining.join(shuffle_lookup.hint("merge"), self.keys, how)
        )

    def _count_uses_and_join(self, df: DataFrame, how: str) -> DataFrame:
        # Include keys missing from the lookup table, since an unmatched key can also be hot.
        key_counts = df.groupBy(self.keys).agg(F.count("*").alias("_uses"))
        lookup = key_counts.join(
            self.table.withColumn("_found", F.lit(True)).hint("merge"),
            self.keys,
            "left",
        )
        joined = LookupTable(lookup, self.keys, uses="_uses").join(df, how)
        return (joined.filter("_found") if how == "inner" else joined).drop(
            "_uses", "_found"
        )


def _size_estimate_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-row size of ``expr`` in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"({2 * _FIELD_BYTES}L + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_estimate_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_size = _size_estimate_sql("element", data_type.elementType)
        return f"coalesce(aggregate({expr}, {3 * _FIELD_BYTES}L, (total, element) -> total + {element_size}), 0)"
    return f"{_FIELD_BYTES}L"


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into ``(regular, hot)`` rows. ``hot`` is None if there are no hot keys.

    A key is hot if it has more than ``max_rows`` rows, which defaults to the per-task row limit.
    """
    counted = _count_shards(
        df, keys, max_rows or settings.get_max_group_rows(df.sparkSession)
    )
    if counted is None:
        return df, None
    is_hot = F.col("n_shards") > 1
    return counted.filter(~is_hot).drop("n_shards"), counted.filter(is_hot).drop(
        "n_shards"
    )


def with_shard_count(
    df: DataFrame, keys: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Add ``n_shards``, the number of ``max_rows``-row shards each group needs. Defaults to the per-task row limit."""
    counted = _count_shards(
        df, keys, max_rows or settings.get_max_group_rows(df.sparkSession)
    )
    return (
        df.withColumn("n_shards", F.lit(1).cast("bigint"))
        if counted is None
        else counted
    )


def _count_shards(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    # The count scans only the key columns. Joining on their hash lets null keys match like any other group.
    hashed = df.withColumn("_group", F.xxhash64(*keys))
    hot_keys = (
        hashed.groupBy("_group")
        .agg(F.ceil(F.count("*") / max_rows).alias("n_shards"))
        .filter("n_shards > 1")
    )
    if hot_keys.isEmpty():
        return None
    shard_counts = LookupTable(hot_keys, ["_group"])
    counted = shard_counts.join(hashed, "left").select(
        *df.columns, F.coalesce("n_shards", F.lit(1)).alias("n_shards")
    )
    # Callers scan the result more than once, so materialize it to avoid repeating a shuffle join.
    return counted if shard_counts.is_broadcast else store(counted)


def assign_shard(*id_cols: Column | str) -> Column:
    """Hash ``id_cols`` to a shard number from 0 to ``n_shards`` - 1."""
    return F.pmod(F.xxhash64(*id_cols), F.col("n_shards"))


def explode_shards() -> Column:
    """Return a generator expression that replicates a row to every shard of its group."""
    return F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1))
