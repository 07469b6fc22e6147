"""Near-duplicate detection using SimHash fingerprints and Golay-code join keys.

Fingerprints are deduplicated first. Each is bucketed by its home keys and joined to fingerprints with a matching fuzzy
key; candidate pairs are then verified by Hamming distance. Hot keys are sharded across tasks, and each task emits only
a spanning forest of the edges it finds, so a large component never expands into all of its pairs.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.llm import golay
from shelftalk.llm.documents import document_key, filter_kept_documents, null_to_empty
from shelftalk.llm.union_find import UnionFind
from shelftalk.llm.workers import apply_to_batches
from shelftalk.operators.skew import LookupTable, explode_shards, assign_shard
from shelftalk.sources.scratch import store

SHINGLE_WORDS = 3
_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_HOME_FINGERPRINTS_PER_ROW = 256
# Components are joined to rows without text, so shuffling those rows is cheaper than building a large broadcast.
_BROADCAST_FRACTION = 1 / 32


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the signed 64-bit SimHash: the bits set in over half of the XXH64 hashes of the text's word shingles.

    Text is ASCII-lowercased and split on ASCII whitespace, and every occurrence of a shingle counts. A text shorter
    than ``shingle_words`` words forms one shingle. Null or blank text has fingerprint zero.
    """

    def hash_batch(texts: pa.Array) -> np.ndarray:
        return np.frombuffer(
            b"".join(
                _compute_fingerprint(data, shingle_words) for data in texts.to_pylist()
            ),
            "<i8",
        )

    return apply_to_batches(hash_batch, null_to_empty(text).cast("binary"), "bigint")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = golay.MAX_DISTANCE
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all near-duplicate ``fingerprint`` pairs."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"The keys find fingerprints that differ in 0 to {golay.MAX_DISTANCE} bits."
        )
    distinct = store(fingerprints.select("fingerprint").distinct())
    keys = distinct.mapInArrow(
        _generate_fuzzy_keys, "fingerprint bigint, key bigint, is_home boolean"
    )
    home_keys = keys.filter("is_home")
    shard_counts = home_keys.groupBy("key").agg(
        F.ceil(F.count("*") / _HOME_FINGERPRINTS_PER_ROW).alias("n_shards")
    )
    hot_keys = LookupTable(shard_counts.filter("n_shards > 1"), ["key"])

    def with_shard(df: DataFrame, shard: Column) -> DataFrame:
        return (
            hot_keys.join(df, "left")
            .fillna({"n_shards": 1})
            .select("fingerprint", "key", shard.alias("shard"))
        )

    def is_match(candidate: Column) -> Column:
        return F.bit_count(candidate.bitwiseXOR(F.col("fingerprint"))).between(
            1, max_distance
        )

    bucket_members = F.collect_list("fingerprint").alias("residents")
    buckets = (
        with_shard(home_keys, assign_shard("fingerprint"))
        .groupBy("key", "shard")
        .agg(bucket_members)
    )
    candidates = with_shard(keys, explode_shards()).join(buckets, ["key", "shard"])
    verified = candidates.select(
        "fingerprint", F.filter("residents", is_match).alias("near")
    ).filter(F.size("near") > 0)
    return verified.mapInArrow(_spanning_edges, "a bigint, b bigint")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Return the ``fingerprint``, ``component_id`` and ``component_size`` for each row of ``docs``.

    Connected components link fingerprints within Hamming distance ``max_distance``. Each is identified by its smallest
    ``doc_id`` (nulls last), and that document is marked ``kept``. Texts with no words form an ordinary component.
    Duplicate rows get the same result.
    """
    hashed = store(
        docs.select(
            document_key().alias("identity"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    doc_roots = store(
        UnionFind()
        .union(find_near_duplicate_edges(hashed, max_distance))
        .find(hashed, "fingerprint")
    )
    components = doc_roots.groupBy("root").agg(
        F.min("identity").alias("first"), F.count("*").alias("size")
    )
    canonical_key = F.coalesce("first", "identity")
    return (
        LookupTable(
            components.filter("size > 1"),
            ["root"],
            uses="size",
            share=_BROADCAST_FRACTION,
        )
        .join(doc_roots, "left")
        .select(
            "identity.doc_id",
            "fingerprint",
            canonical_key["doc_id"].alias("component_id"),
            F.coalesce("size", F.lit(1)).alias("component_size"),
            (F.col("identity") == canonical_key).alias("kept"),
            "identity",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per component from ``find_near_duplicates``, preserving all columns."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def _compute_fingerprint(data: bytes, shingle_words: int) -> bytes:
    words = data.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while batch := b"".join(islice(digests, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return np.packbits(2 * bit_counts > n_shingles)[::-1].tobytes()


def _generate_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, keys, is_home = golay.fuzzy_keys(
            batch["fingerprint"].to_numpy().view(np.uint64)
        )
        yield pa.record_batch(
            {
                "fingerprint": hashes.view(np.int64),
                "key": keys.view(np.int64),
                "is_home": is_home,
            }
        )


def _spanning_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each batch's edges to a spanning forest that links each fingerprint to the smallest in its component."""
    for batch in batches:
        matches = batch["near"]
        endpoints = (
            np.repeat(
                batch["fingerprint"].to_numpy(), matches.value_lengths().to_numpy()
            ),
            matches.flatten().to_numpy(),
        )
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        edges = node_indices.reshape(2, -1)
        roots = np.arange(len(nodes))
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        is_child = roots != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[roots[is_child]], "b": nodes[is_child]})
