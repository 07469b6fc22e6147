"""Near-duplicate line detection: MinHash LSH candidates, verified by exact Jaccard similarity of character shingles.

Each shingle is hashed into one of ``2 * rows`` bins, and a band consists of the minimum hash values of half of the
bins (one-permutation hashing; Li et al., 2012). As in standard MinHash, two lines with similarity J collide in a band
with probability about J ** rows, but each shingle costs one comparison per two bands instead of one per band and row.

An LSH bucket is never expanded into all of its pairs. Each line is first compared with the bucket's pivot, its most
frequent line, which connects almost all near-duplicates. To avoid missing edges, lines outside the bucket's largest
connected component are then compared with the lines of the other components, in tiles distributed across tasks.
"""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.functions.evaluation import let, with_column_once
from shelftalk.llm.line_signing import compute_band_hashes
from shelftalk.llm.union_find import UnionFind
from shelftalk.llm.workers import apply_to_batches, sanitize_utf8
from shelftalk.operators.skew import LookupTable, explode_shards, assign_shard
from shelftalk.operators.totals import compute_totals
from shelftalk.sources.scratch import store


class _FixedWidthEncoding(NamedTuple):
    """An encoding with fixed-width code units, so a shingle can be sliced without scanning the preceding characters."""

    encoding: str
    n_bytes: int

    def starts(self, encoded: Column, n_units: int) -> Column:
        last_start = F.greatest(
            F.length(encoded) - n_units * self.n_bytes + 1, F.lit(1)
        )
        return F.sequence(F.lit(1), last_start, F.lit(self.n_bytes))

    def hash_at(self, encoded: Column, start: Column, n_units: int) -> Column:
        return F.xxhash64(F.substring(encoded, start, F.lit(n_units * self.n_bytes)))


_CODE_POINTS = _FixedWidthEncoding("UTF-32", 4)
_CODE_UNITS = _FixedWidthEncoding("UTF-16LE", 2)
_LATIN_1 = _FixedWidthEncoding("ISO-8859-1", 1)
_PARITY_WORDS = 16
# One 64-bit hash yields several nearly independent permutations, each read from a different bit offset.
_ORDERS_PER_HASH, _BITS_BETWEEN_ORDERS = 8, 5
_SHORT_LINE, _MOST_REPEATS = 80, 3
_SPLITS_PER_PARTITION = 3
# A task has far more groups (one per line and bin) than fit in Spark's first-level aggregation hash map. That map would
# only add overhead and hold memory that cannot be spilled.
_DISABLE_TWO_LEVEL_MAP_CONF = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": False
}
# Bucket lists cannot be spilled, so limit each task to about a million entries regardless of corpus size.
_ENTRIES_PER_TASK, _LISTS_PER_TASK = 2**20, 16
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 8 * 2**20}
# A bucket is hot if it has at least 32 entries in a 1-in-128 sample of lines, i.e. about 4,000 lines or more in total.
_LINES_PER_PROBE, _HOT_PROBES = 128, 32
# A narrow numeric row takes several times its stored size in a broadcast hash table.
_NARROW_BROADCAST_FRACTION = 1 / 8
_LINES_PER_TILE = 256
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LineMatchConfig:
    """Near-duplicate settings. Lines match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    A shingle is ``shingle_chars`` consecutive characters; a shorter line is a single shingle. The default bands give
    a candidate recall of 99.8% at similarity 0.8 and 99.99% at 0.85. ``sign_with_numpy`` computes band hashes faster
    but requires Python on the executors. It does not affect any other step.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 16
    rows: int = 5
    sign_with_numpy: bool = False

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "The threshold lies above 0 and at most at 1, and all sizes are at least 1."
            )


def line_key() -> Column:
    """Return a 96-bit hash key for the ``line`` column."""
    return F.struct(
        F.xxhash64("line").alias("id"),
        F.crc32(F.col("line").cast("binary")).alias("check"),
    )


def group_similar_lines(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Replace each row's ``line`` with the ``root`` key of its connected component of identical or similar lines.

    Known singletons, whose line has no exact duplicate and shares no bucket, are omitted.
    """
    passthrough_cols = lines.drop("line").columns
    lines = lines.withColumn("id", line_key()["id"])
    with _temporary_conf(lines.sparkSession, _SMALL_ROW_GROUP_OPTIONS):
        signatures = _materialize_band_buckets(_distinct_lines(lines), matching)
    entries = signatures.select(
        "id", "n_copies", F.explode("buckets").alias("bucket")
    ).filter(F.isnotnull("bucket"))
    members = store(_find_shared_buckets(entries).join(entries))

    # A single extra scan fetches both the potential duplicate rows and the texts needed for verification.
    exact_duplicates = signatures.filter("n_copies > 1").select(
        "id", "n_copies", F.lit(False).alias("is_proposed")
    )
    candidates_by_id = exact_duplicates.union(
        members.select("id", "n_copies", F.lit(True))
    ).groupBy("id", "n_copies")
    joined_lines = LookupTable(
        candidates_by_id.agg(F.max("is_proposed").alias("is_proposed")),
        ["id"],
        uses="n_copies",
    ).join(lines)
    checksum = line_key()["check"].alias("check")
    candidate_rows = store(
        joined_lines.select(
            *passthrough_cols,
            "id",
            checksum,
            F.expr("if(is_proposed, line, NULL) AS line"),
        )
    )
    texts = store(
        _distinct_lines(candidate_rows.filter(F.isnotnull("line"))).select(
            "id", checksum, "n_copies", "line"
        )
    )

    # There is one text per id, so components are built on ids, which Spark joins much faster than full keys. Roots are
    # joined back on the full key so that a different line with a colliding id is not assigned to the component.
    linked = (
        _find_connected_components(members, texts, matching)
        .find(texts.drop("line"), "id")
        .filter("root != id")
    )
    root_keys = texts.select(
        F.col("id").alias("root"), F.struct("id", "check").alias("root_key")
    )
    roots = LookupTable(
        linked.join(root_keys.hint("merge"), "root").drop("root"),
        ["id", "check"],
        "n_copies",
        _NARROW_BROADCAST_FRACTION,
    )
    return roots.join(candidate_rows, "left").select(
        *passthrough_cols, F.coalesce("root_key", F.struct("id", "check")).alias("root")
    )


def _distinct_lines(lines: DataFrame) -> DataFrame:
    return lines.groupBy("id").agg(
        F.min("line").alias("line"), F.count("*").alias("n_copies")
    )


def _find_shared_buckets(entries: DataFrame) -> LookupTable:
    """Return each ``bucket`` with more than one entry and its entry count ``n``, which is estimated for hot buckets.

    Almost all buckets are singletons, and an aggregation group and a shuffle row for each would cost far more than the
    8-byte hash itself. Entries are therefore shuffled in lists, which are sorted to find adjacent duplicates. Hot
    buckets would skew the list sizes, so they are detected from a sample, counted as shared, and skip this shuffle.
    """
    sample_counts = (
        entries.filter(F.col("id") % _LINES_PER_PROBE == 0)
        .groupBy("bucket")
        .agg(F.count("*").alias("n"))
    )
    estimates = store(sample_counts.withColumn("n", F.col("n") * _LINES_PER_PROBE))
    hot_buckets = LookupTable(
        estimates.filter(F.col("n") >= _HOT_PROBES * _LINES_PER_PROBE),
        ["bucket"],
        "n",
        _NARROW_BROADCAST_FRACTION,
    )
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = max(
        n_partitions,
        (compute_totals(estimates, n=F.sum("n")).n or 0) // _ENTRIES_PER_TASK,
    )
    n_lists = n_tasks * _LISTS_PER_TASK

    cold_entries = hot_buckets.join(entries, "left").filter(F.isnull("n"))
    bucket_lists = cold_entries.groupBy(F.pmod("bucket", F.lit(n_lists))).agg(
        F.collect_list("bucket").alias("list")
    )
    sorted_lists = with_column_once(bucket_lists, "list", F.sort_array("list"))
    adjacent_pairs = sorted_lists.select(
        F.inline(F.arrays_zip("list", F.slice("list", 2, F.size("list"))))
    )
    collisions = (
        adjacent_pairs.toDF("bucket", "next").filter("bucket = next").groupBy("bucket")
    )
    list_agg_conf = {
        "spark.sql.shuffle.partitions": n_tasks,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_tasks,
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": n_lists + 1,
    }
    with _temporary_conf(entries.sparkSession, _SMALL_PARTITION_CONF | list_agg_conf):
        return LookupTable(
            collisions.agg((F.count("*") + 1).alias("n")).union(hot_buckets.table),
            ["bucket"],
            uses="n",
        )


def _find_connected_components(
    members: DataFrame, texts: DataFrame, matching: LineMatchConfig
) -> UnionFind:
    """Group the ids of similar lines into connected components, given the ``n`` members of each ``bucket``."""
    pivot_pairs = store(_pairs_with_pivots(members.drop("n")))
    components = UnionFind().union(
        _verify_candidate_pairs(pivot_pairs, texts, matching)
    )
    # Buckets with two members are already fully covered by the pivot pairs.
    large_bucket_members = store(
        components.find(members.filter("n > 2").select("bucket", "id"), "id")
    )
    remaining_pairs = store(
        _pairs_across_components(large_bucket_members, texts, matching).join(
            pivot_pairs, ["a", "b"], "left_anti"
        )
    )
    return components.union(_verify_candidate_pairs(remaining_pairs, texts, matching))


def band_buckets(distinct: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return rows of ``id`` and ``buckets`` for each ``line``: one hash per band, omitted or null for an empty band.

    In a short line, a single shingle can determine a bin and cause half the bands to mismatch, so short lines get
    several signatures with different bin assignments. Other columns are preserved. Input already partitioned by
    ``id`` is not shuffled.
    """
    return (_buckets_by_numpy if matching.sign_with_numpy else _buckets_by_aggregation)(
        distinct, matching
    )


def _explode_repetitions(length: Column) -> Column:
    n_repeats = F.least(
        F.floor(_SHORT_LINE / F.greatest(length, F.lit(1))), F.lit(_MOST_REPEATS)
    )
    return F.explode(F.sequence(F.lit(0), n_repeats))


def _buckets_by_numpy(distinct: DataFrame, matching: LineMatchConfig) -> DataFrame:
    minhash_params = matching.shingle_chars, matching.bands, matching.rows

    def hash_batch(batch: pa.StructArray) -> pa.ListArray:
        return compute_band_hashes(
            batch.field("line").to_numpy(zero_copy_only=False),
            batch.field("repeat").to_numpy(),
            *minhash_params,
        )

    # A prefix is enough to detect short lines and avoids counting every character of long ones.
    repeated = distinct.withColumn(
        "repeat", _explode_repetitions(F.length(F.left("line", F.lit(_SHORT_LINE + 1))))
    )
    buckets = apply_to_batches(
        hash_batch,
        F.struct(sanitize_utf8("line").alias("line"), "repeat"),
        "array<bigint>",
    )
    return repeated.select(*distinct.drop("line").columns, buckets.alias("buckets"))


def _buckets_by_aggregation(
    distinct: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Compute band hashes in Spark SQL. Uses UTF-16, which is cheaper to hash but counts an emoji as two characters."""
    units = F.col("units")
    shingle = F.col("shingle")
    n_permutations = (matching.bands + 1) // 2
    n_bins = 2 * matching.rows
    key_cols = distinct.drop("line").columns
    encoded = distinct.select(
        *key_cols, F.encode("line", _CODE_UNITS.encoding).alias("units")
    )
    repeated = encoded.withColumn(
        "repeat", _explode_repetitions(F.length(units) / _CODE_UNITS.n_bytes)
    )
    starts = repeated.withColumn(
        "start", F.explode(_CODE_UNITS.starts(units, matching.shingle_chars))
    )
    shingled = starts.withColumn(
        "shingle", _CODE_UNITS.hash_at(units, F.col("start"), matching.shingle_chars)
    )
    hashed = shingled.withColumn(
        "shingle",
        F.when(F.col("repeat") == 0, shingle).otherwise(F.xxhash64("repeat", shingle)),
    )

    def min_hash(permutation: int) -> Column:
        hash_index, shift_index = divmod(permutation, _ORDERS_PER_HASH)
        hash_value = F.xxhash64(F.lit(hash_index), shingle) if hash_index else shingle
        return F.min(F.shiftleft(hash_value, shift_index * _BITS_BETWEEN_ORDERS)).alias(
            f"least_{permutation}"
        )

    def band_hash(permutation: int) -> Column:
        band = (2 * permutation + F.col("part") % 2).cast("int")
        return F.bit_xor(
            F.when(band < matching.bands, F.xxhash64(band, f"least_{permutation}"))
        )

    bin_index = F.col("repeat") * n_bins + F.shiftright(
        shingle.bitwiseAND(0xFFF) * n_bins, 12
    )
    min_hashes = hashed.groupBy(*key_cols, bin_index.alias("part")).agg(
        *map(min_hash, range(n_permutations))
    )
    band_groups = min_hashes.groupBy(
        *key_cols, F.expr(f"part div {n_bins} * 2 + part % 2")
    )
    return band_groups.agg(
        F.array(*map(band_hash, range(n_permutations))).alias("buckets")
    ).select(*key_cols, "buckets")


def shingles(
    line: Column | str,
    matching: LineMatchConfig,
    codec: _FixedWidthEncoding = _CODE_POINTS,
) -> Column:
    """Return a line's 64-bit shingle hashes, including duplicates. Each character must fit one code unit of ``codec``."""

    def hash_shingles(encoded: Column) -> Column:
        starts = codec.starts(encoded, matching.shingle_chars)
        return F.transform(
            starts, lambda start: codec.hash_at(encoded, start, matching.shingle_chars)
        )

    return let(F.encode(line, codec.encoding), hash_shingles)


def _materialize_band_buckets(
    distinct: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Compute ``band_buckets`` and write the result to scratch storage.

    The aggregation state is several times larger than the input, so the Spark SQL path uses small splits. They are
    coalesced so that each task processes several in sequence, which avoids writing one file per split.
    """
    if matching.sign_with_numpy:
        return store(band_buckets(distinct, matching))
    n_tasks = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    small_split_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_tasks
        * _SPLITS_PER_PARTITION,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    }
    with _temporary_conf(
        distinct.sparkSession, _DISABLE_TWO_LEVEL_MAP_CONF | small_split_conf
    ):
        return store(band_buckets(distinct, matching).coalesce(n_tasks))


@contextmanager
def _temporary_conf(
    spark: SparkSession, values: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """A block in which the session has other settings."""
    with ExitStack() as stack:
        for key, value in values.items():
            if (previous_value := spark.conf.get(key, None)) is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield


def _distinct_pairs(df: DataFrame, one: str, other: str) -> DataFrame:
    return df.select(
        F.least(one, other).alias("a"), F.greatest(one, other).alias("b")
    ).distinct()


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold. Spark's skew join handles lines that occur in many pairs."""
    for side in ("a", "b"):
        pairs = pairs.join(
            texts.select("id", "line").toDF(side, f"line_{side}").hint("merge"), side
        )
    pair_text = F.concat("line_a", "line_b")
    n_bytes = (
        F.when(~pair_text.rlike(r"[^\x00-\xFF]"), 1)
        .when(~pair_text.rlike(r"[\x{10000}-\x{10FFFF}]"), 2)
        .otherwise(4)
    )

    # The narrowest encoding that fits every character of both lines gives equivalent sets and is the cheapest to hash.
    def hash_shingles(line_col: str) -> Column:
        codecs = _LATIN_1, _CODE_UNITS, _CODE_POINTS
        return F.coalesce(
            *(
                F.when(
                    F.col("n_bytes") == codec.n_bytes,
                    shingles(line_col, matching, codec),
                )
                for codec in codecs
            )
        )

    # Keep the arrays in their own columns, outside any lambda, so that the comparison uses codegen.
    pairs_with_width = pairs.withColumn("n_bytes", n_bytes)
    shingled = pairs_with_width.select(
        "a",
        "b",
        hash_shingles("line_a").alias("one"),
        hash_shingles("line_b").alias("other"),
    )
    with_union_size = with_column_once(
        shingled, "n_united", F.size(F.array_union("one", "other"))
    )

    def meets_threshold(one: Column | str, other: Column | str) -> Column:
        return (F.size(one) + F.size(other) - F.col("n_united")) / F.col(
            "n_united"
        ) >= matching.threshold

    # Counting duplicate shingles gives an upper bound on similarity, so most dissimilar pairs skip array_distinct.
    return with_union_size.filter(
        meets_threshold("one", "other")
        & meets_threshold(F.array_distinct("one"), F.array_distinct("other"))
    )


def _pairs_with_pivots(members: DataFrame) -> DataFrame:
    # The id, scaled to a fraction, breaks ties consistently across buckets so that they mostly yield the same pairs.
    most_frequent = F.max_by("id", F.col("n_copies") + F.col("id") / 2.0**65)
    pivots = members.groupBy("bucket").agg(
        most_frequent.alias("pivot"), F.count("*").alias("n")
    )
    return _distinct_pairs(
        LookupTable(pivots, ["bucket"], uses="n").join(members).filter("id != pivot"),
        "id",
        "pivot",
    )


def _pairs_across_components(
    members: DataFrame, texts: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Return candidate pairs that share a bucket but not a ``root``, pruning those that cannot meet the threshold."""
    bucket_stats = (
        members.groupBy("bucket", "root")
        .agg(F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            F.max_by("root", "n").alias("largest"),
            F.sum("n").alias("n"),
            F.count("*").alias("n_sets"),
        )
    )
    unresolved_members = store(
        LookupTable(bucket_stats.filter("n_sets > 1"), ["bucket"], uses="n").join(
            members
        )
    )
    sketches = _build_parity_sketches(
        texts.join(unresolved_members, "id", "left_semi"), matching
    )
    member_sketches = store(
        unresolved_members.join(sketches, "id").withColumn(
            "n_shards", F.ceil(F.col("n") / _LINES_PER_TILE)
        )
    )

    outside_largest = (
        member_sketches.filter("root != largest")
        .withColumn("shard", explode_shards())
        .alias("x")
    )
    tiles = member_sketches.withColumn("shard", assign_shard("id")).alias("y")
    # Each shingle unique to one line flips one parity bit, so the Hamming distance is a lower bound on their count.
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(x.parities[{i}] ^ y.parities[{i}])"
            for i in range(_PARITY_WORDS)
        )
    )
    max_distance = F.expr("x.size + y.size") * (
        (1 - matching.threshold) / (1 + matching.threshold) + _ROUNDING_TOLERANCE
    )
    is_candidate = (F.expr("abs(x.size - y.size)") <= max_distance) & (
        hamming_distance <= max_distance
    )
    pairs = outside_largest.join(tiles, ["bucket", "shard"]).filter(
        "y.root = y.largest OR x.root < y.root"
    )
    return _distinct_pairs(pairs.filter(is_candidate), "x.id", "y.id")


def _build_parity_sketches(texts: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return each line's shingle set ``size`` and ``parities``, a bitmap of the shingle count modulo 2 per hash bin."""
    shingle_sets = texts.select(
        "id", F.array_distinct(shingles("line", matching)).alias("shingles")
    )
    # With a plain explode, Spark would add a filter for empty arrays and compute each set twice.
    exploded = shingle_sets.select("id", F.explode_outer("shingles").alias("shingle"))
    bits = exploded.select(
        "id", F.pmod(F.hash("shingle"), F.lit(64 * _PARITY_WORDS)).alias("bit")
    )
    parity_words = (
        F.expr(f"bit_xor(if(bit >> 6 = {i}, shiftleft(1L, bit & 63), 0L))")
        for i in range(_PARITY_WORDS)
    )
    return bits.groupBy("id").agg(
        F.count("*").alias("size"), F.array(*parity_words).alias("parities")
    )
