"""Test the consistent hash ring against a reference that assigns keys sequentially."""

import struct
import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelftalk.llm import queries
from shelftalk.llm.hash_ring import HashRing
from tests.comparing import assert_same_rows
from tests.llm import corpus


def ring_position(*values: int | None) -> int:
    digest = xxh64_intdigest(struct.pack("<i", 42), 42)
    for value in values:
        digest = (
            digest
            if value is None
            else xxh64_intdigest(struct.pack("<q", value), digest)
        )
    return digest ^ 2**63


@pytest.mark.usefixtures("without_python")
def test_assigns_keys_clockwise_to_first_shard_with_capacity(spark, any_corpus):
    texts = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in corpus.read_rows(any_corpus)
    ]
    ring = sorted(
        (ring_position(shard, replica), shard)
        for shard in range(40)
        for replica in range(256)
    )
    capacities = [len(texts) // 40 + (shard < len(texts) % 40) for shard in range(40)]
    loads, expected = Counter(), []
    for doc_id, text in sorted(
        texts, key=lambda row: (ring_position(row[0]), zlib.crc32(row[1]))
    ):
        start = bisect_left(ring, (ring_position(doc_id), 0))
        shard = next(
            shard
            for _, shard in ring[start:] + ring
            if loads[shard] < capacities[shard]
        )
        expected.append(
            (
                doc_id,
                len(text) + 16,
                zlib.crc32(text),
                "rows",
                shard,
                loads[shard],
                None,
            )
        )
        loads[shard] += 1
    assert_same_rows(queries.ring_shards(spark, any_corpus).collect(), expected)


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.07), (0.25, 0.035)])
def test_adding_shard_reassigns_few_keys(spark, slack, most_moved):
    keys_df = spark.range(20_000)
    before, after = (
        dict(HashRing(n, slack=slack).assign(keys_df, "id").drop("slot").collect())
        for n in (40, 41)
    )
    assert max(Counter(before.values()).values()) <= 500 * (1 + slack)
    assert sum(before[key] != after[key] for key in before) < most_moved * len(before)


def test_rows_with_same_key_are_distributed_evenly(spark):
    assignments = (
        HashRing(7)
        .assign(spark.range(100).select(F.lit(5).alias("doc_id")))
        .select("shard", "slot")
        .collect()
    )
    assert sorted(assignments) == sorted((i % 7, i // 7) for i in range(100))


def test_write_preserves_all_rows_and_passthrough_columns(spark, odd_docs, tmp_path):
    HashRing(3).write(odd_docs, f"{tmp_path}/shards")
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(
        written_df.drop("shard", "slot").collect(),
        odd_docs.drop("shard", "slot").collect(),
    )
