"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard has many virtual nodes on a hash ring. Keys are assigned in ring order, each to the next node clockwise
whose shard has spare capacity. No shard can exceed its capacity, and adding a shard reassigns few keys.

The keys between two nodes are assigned consecutively, so their count alone determines their shards. The driver
therefore collects only one count per node, regardless of table size, and each row's shard follows from its ring rank.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.functions.arrays import constant_array, lower_bound
from shelftalk.llm.ordering import with_rank


class _SlotRange(NamedTuple):
    """A range of consecutive key ranks mapped to consecutive slots of one shard."""

    last_rank: int
    shard: int
    last_slot: int


@dataclass(frozen=True)
class HashRing:
    """A hash ring of ``n_shards`` shards with a total capacity of ``1 + slack`` times the row count.

    With zero slack, shard sizes differ by at most one row. With more slack, fewer rows move when a shard is added.
    """

    n_shards: int
    virtual_nodes: int = 256
    slack: float = 0.0
    seed: int = 42

    def __post_init__(self) -> None:
        if self.n_shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                "A ring needs a shard, a virtual node per shard and a slack that is not negative."
            )

    def assign(
        self, df: DataFrame, key_col: str = "doc_id", ties: Sequence[str] = ()
    ) -> DataFrame:
        """Add or replace the columns ``shard`` and ``slot``, a contiguous 0-based index within the shard.

        Null keys are treated like any other key. Rows with the same key are ordered by the tie-breaker columns
        ``ties``, get separate slots and overflow to other shards, so the load bound holds even if all rows share a key.
        """
        node_positions, node_shards = zip(*self._nodes(df.sparkSession), strict=True)
        position = F.xxhash64(F.lit(self.seed), key_col)
        hashed = df.select(
            position.alias("position"),
            F.struct(key_col, *ties).alias("ties"),
            F.struct("*").alias("row"),
        )
        ranked = with_rank(hashed, ["position", "ties"], "rank")
        counts_by_node = ranked.groupBy(
            lower_bound(constant_array(node_positions), F.col("position")).alias("node")
        ).count()
        slot_ranges = list(self._fill(dict(counts_by_node.collect()), node_shards))

        with_range_index = ranked.withColumn(
            "run",
            lower_bound(
                constant_array(r.last_rank for r in slot_ranges), F.col("rank")
            ),
        )
        shard = constant_array(r.shard for r in slot_ranges)[F.col("run")].cast("int")
        slot = (
            F.col("rank")
            + constant_array(r.last_slot - r.last_rank for r in slot_ranges)[
                F.col("run")
            ]
        )
        assigned_row = F.col("row").withField("shard", shard).withField("slot", slot)
        return with_range_index.select(F.inline(F.array(assigned_row)))

    def write(self, df: DataFrame, path: str, key_col: str = "doc_id") -> None:
        """Write ``df`` as Parquet, partitioned by shard. ``path`` must not already exist."""
        self.assign(df, key_col).sortWithinPartitions(
            "shard", "slot"
        ).write.partitionBy("shard").parquet(path)

    def _nodes(self, spark: SparkSession) -> list[tuple[int, int]]:
        """Return each virtual node's position and shard in ring order. Positions do not depend on the shard count."""
        shard = F.expr(f"id div {self.virtual_nodes}")
        replica = F.col("id") % self.virtual_nodes
        nodes = spark.range(self.n_shards * self.virtual_nodes, numPartitions=1)
        return sorted(
            map(
                tuple,
                nodes.select(
                    F.xxhash64(F.lit(self.seed), shard, replica), shard
                ).collect(),
            )
        )

    def _fill(
        self, counts_by_node: Mapping[int, int], node_shards: Sequence[int]
    ) -> Iterator[_SlotRange]:
        """Allocate slot ranges for each node's keys, overflowing to the next node clockwise when a shard is full."""
        capacity, n_larger_shards = divmod(
            math.ceil(sum(counts_by_node.values()) * (1 + self.slack)), self.n_shards
        )
        loads, n_assigned = [0] * self.n_shards, 0
        for node, n_remaining in sorted(counts_by_node.items()):
            while n_remaining:
                shard = node_shards[node % len(node_shards)]
                if range_size := min(
                    n_remaining, capacity + (shard < n_larger_shards) - loads[shard]
                ):
                    loads[shard] += range_size
                    n_assigned += range_size
                    n_remaining -= range_size
                    yield _SlotRange(n_assigned - 1, shard, loads[shard] - 1)
                node += 1
