"""Tests for line deduplication against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelftalk.llm import line_dedup, line_minhash, queries
from shelftalk.llm.line_minhash import LineMatchConfig, band_buckets
from shelftalk.operators import skew
from shelftalk.sources.scratch import store, store_sized
from tests.comparing import assert_same_rows, collect_rows
from tests.llm import corpus


@pytest.fixture(params=[False, True], ids=["aggregation", "numpy"])
def matching(request):
    """Run a test with each MinHash signature implementation."""
    return LineMatchConfig(sign_with_numpy=request.param)


@pytest.fixture
def stored(monkeypatch, capsys):
    """Capture each intermediate table and its codegen output, which is only available with AQE disabled."""
    tables = []

    def spy_store(df):
        df.explain("codegen")
        tables.append((store(df), capsys.readouterr().out))
        return tables[-1][0]

    for module in (line_dedup, line_minhash):
        monkeypatch.setattr(module, "store", spy_store)
    return tables


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard(left: set, right: set) -> float:
    n_shared = len(left & right)
    return n_shared / (len(left) + len(right) - n_shared)


def brute_force_dedup(docs: list[dict]) -> list[dict]:
    doc_lines = [(doc, (doc["text"] or "").split("\n")) for doc in docs]
    shingle_sets = {
        line: shingles(line)
        for _, lines in doc_lines
        for line in lines
        if line.encode().strip()
    }
    clusters = corpus.connected_components(
        shingle_sets,
        (
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
        ),
    )
    first_seen = {}
    for doc, lines in sorted(
        doc_lines, key=lambda entry: corpus.id_order(entry[0]["doc_id"])
    ):
        for line_no, line in enumerate(lines):
            if line in shingle_sets:
                first_seen.setdefault(min(clusters[line]), (doc["doc_id"], line_no))
    results = []
    for doc, lines in doc_lines:
        removed = [
            n
            for n, line in enumerate(lines)
            if line in shingle_sets
            and first_seen[min(clusters[line])] != (doc["doc_id"], n)
        ]
        text = doc["text"] and "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results.append(doc | {"text": text, "removed_lines": removed})
    return results


def test_dedup_matches_brute_force_on_edge_cases(
    request, odd_docs, odd_corpus, matching
):
    if not matching.sign_with_numpy:
        request.getfixturevalue("without_python")
    deduped_df = line_dedup.drop_duplicate_lines(odd_docs, matching)
    assert_same_rows(
        collect_rows(deduped_df), brute_force_dedup(corpus.read_rows(odd_corpus))
    )


@pytest.mark.usefixtures("tight_limits")
def test_near_duplicate_chains_and_dense_clusters_stay_connected(
    spark, tmp_path, matching
):
    rng = random.Random(8)
    original = corpus.generate_text(rng, 50)
    chain = [corpus.generate_text(rng, 60, "cc")]
    for _ in range(15):
        chain.append(corpus.apply_random_edits(rng, chain[-1], 1))
    variants = [
        corpus.apply_random_edits(rng, original, rng.choice([1, 1, 1, 1, 4]))
        for _ in range(600)
    ]
    lines = [original] * 3 + chain + variants + [f"{line}!" for line in variants[:60]]
    rng.shuffle(lines)
    docs = [
        corpus.make_document(doc_id, f"{corpus.generate_text(rng, 9)}\n\n{line}")
        for doc_id, line in enumerate(lines)
    ]
    expected = [
        (doc["doc_id"], doc["text"], doc["removed_lines"])
        for doc in brute_force_dedup(docs)
    ]
    result_df = queries.deduplicated_lines(
        spark, corpus.write_documents(tmp_path, docs), matching
    )
    assert_same_rows(result_df.drop("n_removed").collect(), expected)


@pytest.mark.parametrize("n_words", [4, 10, 60])
def test_lsh_has_high_recall_at_threshold_and_no_unrelated_candidates(
    spark, n_words, matching
):
    rng, lines = random.Random(9), []
    for _ in range(8000):
        line = corpus.generate_text(rng, n_words)
        variant = corpus.apply_random_edits(rng, line, n_words // 30)[
            rng.randrange(n_words) :
        ] + "x" * rng.randrange(6)
        if 0.8 <= jaccard(shingles(line), shingles(variant)) < 0.83:
            lines += [line, variant]
    assert len(lines) > 1000
    buckets = [set() for _ in lines]
    for row in band_buckets(
        spark.createDataFrame(enumerate(lines), "id long, line string"), matching
    ).collect():
        buckets[row.id].update(filter(None, row.buckets))
    assert (
        np.mean(
            [
                bool(left & right)
                for left, right in zip(buckets[::2], buckets[1::2], strict=True)
            ]
        )
        > 0.99
    )
    assert not any(left & right for left, right in zip(buckets, buckets[2:]))


def test_emoji_count_as_one_character_and_repeated_shingles_count_once(
    spark, tmp_path, matching
):
    # Synthetic data: emoji lines and repeated-phrase lines, with unique suffixes of increasing length.
    rng = random.Random(10)

    def generate_emoji(length: int) -> str:
        return "".join(chr(rng.randrange(0x1F600, 0x1F650)) for _ in range(length))

    lines = [" \t\v\f\r", " \t\v\f\r", "\u00a0", "\u00a0"]
    for suffix_length in range(1, 16):
        for line in (generate_emoji(47), corpus.generate_text(rng, 6) * 9):
            lines += [line, line + generate_emoji(suffix_length)]
    docs = [corpus.make_document(doc_id, line) for doc_id, line in enumerate(lines)]
    expected = [
        (doc["doc_id"], doc["text"], doc["removed_lines"])
        for doc in brute_force_dedup(docs)
    ]
    original_conf = spark.conf.getAll
    result_df = queries.deduplicated_lines(
        spark, corpus.write_documents(tmp_path, docs), matching
    )
    assert_same_rows(result_df.drop("n_removed").collect(), expected)
    assert spark.conf.getAll == original_conf


def test_empty_input_returns_no_rows(spark, empty_corpus, matching):
    assert queries.deduplicated_lines(spark, empty_corpus, matching).collect() == []


@pytest.mark.usefixtures("without_python")
def test_default_query_runs_without_python_workers(spark, tmp_path):
    docs = [
        corpus.make_document(doc_id, "The same line in both documents.")
        for doc_id in range(2)
    ]
    result_df = queries.deduplicated_lines(
        spark, corpus.write_documents(tmp_path, docs)
    )
    assert sorted((row.doc_id, row.n_removed) for row in result_df.collect()) == [
        (0, 0),
        (1, 1),
    ]


@pytest.fixture
def mostly_unique_docs(spark):
    """Return 200 unrelated lines, then an exact duplicate of the first and a near-duplicate of the second."""
    rng = random.Random(11)
    lines = [corpus.generate_text(rng, 30) for _ in range(200)]
    return spark.createDataFrame(
        enumerate([*lines, lines[0], f"{lines[1]}!"]), "doc_id long, text string"
    )


def test_signature_aggregation_avoids_non_spillable_hash_map(
    mostly_unique_docs, configure, stored
):
    configure({"spark.sql.adaptive.enabled": False})
    line_dedup.find_duplicate_lines(mostly_unique_docs)
    [code] = [code for table, code in stored if "buckets" in table.columns]
    assert "UnsafeFixedWidthAggregationMap" in code
    assert code.count("FastHashMap") == 0


def test_signature_stage_with_small_splits_writes_one_file_per_shuffle_partition(
    mostly_unique_docs, configure, stored
):
    coalesce_prefix = "spark.sql.adaptive.coalescePartitions"
    configure(
        {
            "spark.sql.shuffle.partitions": 2,
            f"{coalesce_prefix}.minPartitionSize": 1,
            f"{coalesce_prefix}.minPartitionNum": 99,
        }
    )
    line_dedup.find_duplicate_lines(mostly_unique_docs)
    assert [
        len(table.inputFiles()) for table, _ in stored if "buckets" in table.columns
    ] == [2]


def test_positions_are_stored_only_for_duplicates_and_lsh_candidates(
    mostly_unique_docs, stored
):
    removed = line_dedup.find_duplicate_lines(mostly_unique_docs).collect()
    assert sorted((row.doc_id, row.kept_doc_id) for row in removed) == [
        (200, 0),
        (201, 1),
    ]
    assert {table.count() for table, _ in stored if "place" in table.columns} == {4}


def test_buckets_are_shuffled_in_lists_and_pivots_chosen_without_sorting(
    mostly_unique_docs, monkeypatch, capsys
):
    plans = {}

    def spy_store_sized(df):
        df.explain()
        plans[tuple(df.columns)] = capsys.readouterr().out
        return store_sized(df)

    monkeypatch.setattr(skew, "store_sized", spy_store_sized)
    line_dedup.find_duplicate_lines(mostly_unique_docs)
    assert "partial_collect_list(bucket" in plans["bucket", "n"]
    assert "Sort" not in plans["bucket", "pivot", "n"]


def test_every_shared_bucket_is_found_once_regardless_of_skew(spark):
    rng = random.Random(12)
    buckets = [0, -(2**63), 2**63 - 1] * 2 + [
        rng.randrange(-9000, 9000) for _ in range(9000)
    ]
    hot_bucket = 10**12
    unsampled_hot_bucket = -(10**12)
    entries = [*enumerate(buckets), *((i, hot_bucket) for i in range(6400))]
    entries += [(2 * i + 1, unsampled_hot_bucket) for i in range(6400)]
    shared_df = line_minhash._find_shared_buckets(
        spark.createDataFrame(entries, "id long, bucket long")
    ).table
    counts = Counter(bucket for _, bucket in entries)
    assert sorted(map(tuple, shared_df.collect())) == sorted(
        (bucket, n) for bucket, n in counts.items() if n > 1
    )


def test_pair_verification_is_exact_for_ascii_and_multibyte_characters(spark):
    # Synthetic data: suffixes with increasingly high code points that put each pair at or just below the threshold.
    rng, lines = random.Random(13), []
    for character in "#\u00ff\u0100\ufeff\uffff\U00010000":
        for suffix_length in (20, 21):
            line = "".join(rng.choices("abcdefghij\u00e9\u00f1", k=87))
            lines += [
                line,
                line
                + "".join(f"{character}{letter}" for letter in "ABCDEFGHIJK")[
                    :suffix_length
                ],
            ]
    pairs_df = spark.range(0, len(lines), 2).selectExpr("id AS a", "id + 1 AS b")
    lines_df = spark.createDataFrame(enumerate(lines), "id long, line string")
    matches = (
        line_minhash._verify_candidate_pairs(pairs_df, lines_df, LineMatchConfig())
        .select("a")
        .collect()
    )
    assert sorted(row.a for row in matches) == list(range(0, len(lines), 4))


def test_id_collision_does_not_cluster_different_lines(spark, monkeypatch):
    colliding_key = F.struct(
        F.length("line").cast("bigint").alias("id"),
        line_minhash.line_key()["check"].alias("check"),
    )
    monkeypatch.setattr(line_minhash, "line_key", lambda: colliding_key)
    line = corpus.generate_text(random.Random(14), 30)
    lines = [
        line,
        f"{line}!",
        "~" * len(line),
        "~!" + "".join(random.Random(15).choices("0123", k=len(line) - 1)),
    ]
    removed = line_dedup.find_duplicate_lines(
        spark.createDataFrame(enumerate(lines), "doc_id long, text string")
    ).collect()
    assert [(row.doc_id, row.kept_doc_id) for row in removed] == [(1, 0)]
