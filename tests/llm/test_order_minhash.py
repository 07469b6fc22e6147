"""Tests for Order MinHash against a slot-by-slot reference implementation in plain Python."""

import random
import re
import struct
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from shelftalk.llm.order_minhash import (
    CHAR_PATTERN,
    OrderMinHash,
    signature_similarity,
    to_hex,
)
from tests.llm import corpus


def chained_hash(*parts: bytes) -> int:
    """Compute Spark's multi-column ``xxhash64``, keeping only the high 32 bits."""
    value = 42
    for part in parts:
        value = xxh64_intdigest(part, value)
    return value >> 32 << 32


def sampled_tuples(text: str | None, sketch: OrderMinHash) -> list[tuple]:
    tokens = [token.encode() for token in re.findall(sketch.unit, text or "")] or [b""]
    occurrences, hashed_kmers = Counter(), []
    for position in range(len(tokens)):
        kmer = chained_hash(*tokens[max(0, position + 1 - sketch.k) : position + 1])
        parts = (
            struct.pack("<i", sketch.seed),
            struct.pack("<Q", kmer),
            struct.pack("<i", occurrences[kmer]),
        )
        hashed_kmers.append((chained_hash(*parts), position, (kmer, occurrences[kmer])))
        occurrences[kmer] += 1
    tuples = []
    for slot in range(sketch.n_slots):
        origin = slot * 2**64 // sketch.n_slots + 2**63
        in_hash_order = sorted(
            ((value + position - origin) % 2**64, position, kmer)
            for value, position, kmer in hashed_kmers
        )
        in_text_order = sorted(
            entry[1:]
            for entry in (in_hash_order * sketch.tuple_size)[: sketch.tuple_size]
        )
        tuples.append(tuple(kmer for _, kmer in in_text_order))
    return tuples


def estimate_similarities(
    spark, sketch: OrderMinHash, text: str, candidates: list[str]
) -> list[float]:
    pairs_df = spark.createDataFrame(
        [(text, candidate) for candidate in candidates], "a string, b string"
    )
    signatures_df = pairs_df.select(
        sketch.signature("a").alias("a"), sketch.signature("b").alias("b")
    )
    return [
        value
        for [value] in signatures_df.select(signature_similarity("a", "b")).collect()
    ]


@pytest.mark.parametrize(
    "sketch", [OrderMinHash(n_slots=16), OrderMinHash(3, 3, 2, CHAR_PATTERN, seed=7)]
)
@pytest.mark.usefixtures("without_python")
def test_slot_values_map_one_to_one_to_sampled_tuples(odd_docs, sketch):
    rows = odd_docs.select("text", sketch.signature("text")).collect()
    pairs = {
        pair
        for text, slots in rows
        for pair in zip(slots, sampled_tuples(text, sketch), strict=True)
    }
    assert (
        len(pairs)
        == len({slot for slot, _ in pairs})
        == len({sampled for _, sampled in pairs})
    )


def test_similarity_decreases_with_more_edits(spark):
    rng = random.Random(1)
    text = corpus.generate_text(rng, 1000)
    candidates = [
        *(corpus.apply_random_edits(rng, text, n_edits) for n_edits in (0, 5, 30, 120)),
        corpus.generate_text(rng, 1000),
    ]
    similarities = estimate_similarities(
        spark, OrderMinHash(n_slots=256), text, candidates
    )
    assert similarities == sorted(set(similarities), reverse=True)
    assert (similarities[0], similarities[-1]) == (1, 0)


def test_order_and_repetition_affect_similarity_for_identical_kmer_sets(spark):
    words = [f"w{i}" for i in range(2000)]
    candidates = [
        " ".join(variant)
        for variant in (words[::-1], words[1000:] + words[:1000], words + words)
    ]
    similarities = estimate_similarities(
        spark, OrderMinHash(k=1, n_slots=512), " ".join(words), candidates
    )
    assert similarities == pytest.approx([0, 0.5, 0.25], abs=0.07)


def test_null_empty_and_blank_texts_share_a_fingerprint(spark):
    texts_df = spark.createDataFrame([(None,), ("",), (" \n",), ("a",)], "text string")
    signatures_df = texts_df.select(to_hex(OrderMinHash().signature("text")))
    null, empty, blank, word = (value for [value] in signatures_df.collect())
    assert null == empty == blank != word
    assert re.fullmatch("[0-9a-f]{512}", word)
    assert signatures_df.limit(0).collect() == []
