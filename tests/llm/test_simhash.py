"""Tests for SimHash clustering against an all-pairs comparison, with exhaustive bit-flip checks of the Golay keys."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelftalk.llm import golay, queries, simhash
from tests.comparing import assert_same_rows
from tests.llm import corpus


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_clusters(fingerprints, max_distance: int = 3) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return corpus.connected_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def test_nearby_indices_match_codewords_of_one_bit_neighbours():
    words = np.random.default_rng(0).integers(0, 2**23, 2000, dtype=np.uint64)
    neighbours = np.column_stack(
        [golay.nearby_indices(words ^ np.uint64(1 << bit))[:, 0] for bit in range(23)]
    )
    assert list(map(set, golay.nearby_indices(words))) == list(map(set, neighbours))
    assert {len(set(row)) for row in neighbours} == {1, 6}


@pytest.mark.parametrize(
    "original", [0, 2**64 - 1, 0x0B3D86FD5A5FC501, 0xCB33051D4B89A2CB]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(original):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for weight in (1, 2, 3)
        for bits in combinations(range(64), weight)
    ]
    _, original_keys, original_is_primary = golay.fuzzy_keys(
        np.array([original], np.uint64)
    )
    row_indices, keys, is_primary = golay.fuzzy_keys(
        np.array(flip_masks, np.uint64) ^ np.uint64(original)
    )
    is_match = np.isin(keys, original_keys[original_is_primary]) | is_primary & np.isin(
        keys, original_keys
    )
    assert len(set(row_indices[is_match].tolist())) == len(flip_masks)


def test_clusters_match_brute_force(spark, any_corpus):
    fingerprints = [
        (row["doc_id"], reference_simhash(row["text"]))
        for row in corpus.read_rows(any_corpus)
    ]
    clusters = brute_force_clusters([value for _, value in fingerprints])
    expected = []
    for doc_id, value in fingerprints:
        members = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in clusters[value]
        ]
        expected.append(
            (doc_id, f"{value:016x}", min(members, key=corpus.id_order), len(members))
        )
    assert_same_rows(
        queries.simhash_groups(spark, any_corpus).drop("kept").collect(), expected
    )


@pytest.mark.parametrize("max_distance", [1, 3])
@pytest.mark.usefixtures("tight_limits")
def test_dense_cluster_is_connected_by_few_edges(spark, max_distance):
    rng = random.Random(5)
    noisy_bits = [*range(9), 23, 24, 46, 55]
    dense_cluster = {
        -77 ^ sum(1 << bit for bit in noisy_bits if rng.random() < 0.3)
        for _ in range(2500)
    }
    chain = {2**length - 1 for length in range(0, 50, 3)}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in dense_cluster | chain], "fingerprint long"
    )
    edges = simhash.find_near_duplicate_edges(fingerprints_df, max_distance).collect()
    assert corpus.connected_components(
        dense_cluster | chain, edges
    ) == brute_force_clusters(dense_cluster | chain, max_distance)
    assert len(edges) < 10 * len(dense_cluster)


def test_dedup_keeps_one_full_row_per_cluster(odd_docs):
    rows = odd_docs.collect()
    fingerprints = {row: reference_simhash(row.text) for row in rows}
    clusters = brute_force_clusters(list(fingerprints.values()))
    rows_by_id_desc = sorted(
        rows, key=lambda row: corpus.id_order(row.doc_id), reverse=True
    )
    representatives = {min(clusters[fingerprints[row]]): row for row in rows_by_id_desc}
    assert_same_rows(
        simhash.drop_near_duplicates(odd_docs).collect(), list(representatives.values())
    )
