"""Tests for the operators that mitigate data skew caused by hot keys."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shelftalk import settings
from shelftalk.operators import ranking, skew
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return 3,000 skewed rows: 1,000 with the key 'hot', 1,000 with a null key, and the rest with two rows per key."""
    key = F.when(F.col("id") < 1000, "hot").when(
        F.col("id") >= 2000, F.floor(F.col("id") / 2).cast("string")
    )
    return spark.range(0, 3000, 1, 12).select("id", key.alias("key"))


def get_max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("uses", ["count", None])
@pytest.mark.usefixtures("either_limits")
def test_lookup_join_matches_regular_join(rows, how, uses):
    lookup_df = rows.filter("key != '1000'").groupBy("key").count()
    joined_df = skew.LookupTable(lookup_df, ["key"], uses).join(rows, how)
    expected_df = rows.join(lookup_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(joined_df.collect(), expected_df.collect())


@pytest.mark.parametrize("listed", ["true", "key != 'hot'"])
@pytest.mark.usefixtures("tight_limits")
def test_large_lookup_avoids_partition_skew_and_respects_broadcast_limit(
    rows, monkeypatch, listed
):
    original_broadcast = F.broadcast
    broadcast_row_counts = []
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_row_counts.append(df.count()) or original_broadcast(df),
    )
    lookup = skew.LookupTable(
        rows.dropna().filter(listed).groupBy("key").count(), ["key"]
    )
    assert not lookup.is_broadcast
    assert (
        get_max_partition_size(
            lookup.join(rows.dropna(), "left").filter("count IS NULL OR count > 0")
        )
        < 500
    )
    assert (
        0
        < max(broadcast_row_counts)
        < settings.get_max_broadcast_bytes(rows.sparkSession) / 24
    )


@pytest.mark.usefixtures("tight_limits")
def test_skew_join_evaluates_expensive_input_once(spark, rows):
    lookup = skew.LookupTable(rows.dropna().groupBy("key").count(), ["key"], "count")
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    assert (
        len(
            lookup.join(
                rows.mapInArrow(count_rows, rows.schema), "left", costly=True
            ).collect()
        )
        == 3000
    )
    assert row_counter.value == 3000


def test_broadcast_limit_accounts_for_row_width(spark, configure):
    configure({settings.BROADCAST_BYTES_KEY: 1000})
    for padding, should_broadcast in ((10, True), (400, False)):
        wide_col = F.array_repeat(F.struct(F.lit("x" * padding).alias("text")), 3)
        assert (
            skew.LookupTable(
                spark.range(1).withColumn("wide", wide_col), ["id"]
            ).is_broadcast
            == should_broadcast
        )


def test_hot_keys_are_isolated_and_sharded(rows, configure):
    assert skew.split_hot_keys(rows, ["key"])[1] is None
    configure({settings.GROUP_ROWS_KEY: 100})
    non_hot_df, hot_df = skew.split_hot_keys(rows, ["key"])
    assert (non_hot_df.count(), {row.key for row in hot_df.collect()}) == (
        1000,
        {"hot", None},
    )
    shard_sizes_df = (
        skew.with_shard_count(rows, ["key"])
        .groupBy("key", skew.assign_shard("id"))
        .count()
    )
    total_rows, max_shard_size = shard_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 3000
    assert max_shard_size < 150


def test_hot_keys_are_detected_when_too_many_to_broadcast(rows, configure):
    configure({settings.GROUP_ROWS_KEY: 1, settings.BROADCAST_BYTES_KEY: 500})
    non_hot_df, hot_df = skew.split_hot_keys(rows.filter("id < 2999"), ["key"])
    assert ([row.id for row in non_hot_df.collect()], hot_df.count()) == ([2998], 2998)


def test_prefilter_retains_top_k_of_every_group(rows):
    order_by = [F.xxhash64("id")]
    candidates_df = ranking.prefilter_top_k(rows, ["key"], order_by, 3)
    assert candidates_df.filter("key = 'hot'").count() <= 3 * 12
    assert_same_rows(
        *(
            ranking.top_k_per_group(df, ["key"], order_by, 3).collect()
            for df in (candidates_df, rows)
        )
    )


@pytest.mark.usefixtures("either_limits")
def test_prefix_sum_spans_range_buckets_without_int32_overflow(rows):
    order_by = [F.desc("id")]
    sums_df = ranking.with_prefix_sum(
        ranking.with_range_bucket(rows, order_by),
        order_by,
        F.col("id") * 10**6,
        "before",
    )
    expected = list(accumulate((i * 10**6 for i in range(2999, 0, -1)), initial=0))
    assert [row.before for row in sums_df.orderBy(F.desc("id")).collect()] == expected
