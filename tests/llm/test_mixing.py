"""Tests for corpus mixing against plain-Python budget redistribution and sequential block allocation."""

from collections import Counter, defaultdict

import pytest

from shelftalk.llm import queries
from shelftalk.llm.mixing import CorpusMix, MixConfig
from tests.comparing import assert_same_rows
from tests.llm import corpus


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def redistributed_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_words, remaining_weight = 1.5 * sizes.total() - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        targets = {
            source: remaining_words * weights[source] / remaining_weight
            for source in sizes
            if source not in capped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in targets
                if targets[source] > 2 * sizes[source]
            }
        ):
            return targets | capped
        capped |= newly_capped


@pytest.mark.usefixtures("without_python")
def test_every_source_is_within_one_block_of_its_target(spark, any_corpus):
    docs = [
        (row["doc_id"], count_words(row["text"]), row["source"])
        for row in corpus.read_rows(any_corpus)
    ]
    rows = queries.source_mix(spark, any_corpus).collect()
    assert_same_rows([(row.doc_id, row.size, row.source) for row in rows], docs)
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = redistributed_targets(sizes)
    assert dict(sampled_words) == pytest.approx(
        targets, abs=queries.MIX_CONFIG.block_words
    )
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            sampled_words[row.source] // max(row.source_size, 1) * row.size
            <= row.taken
            <= 2 * row.size
        )
    assert (
        max(
            Counter(
                row.source for row in rows if row.size and row.taken % row.size
            ).values(),
            default=0,
        )
        <= 2
    )


def test_mix_is_independent_of_partitioning_and_query_plan(spark, odd_docs, request):
    expected = queries.standard_mix(odd_docs).usage().collect()
    request.getfixturevalue("tight_limits")
    assert_same_rows(
        queries.standard_mix(odd_docs.repartition(5)).usage().collect(), expected
    )


def test_blocks_follow_sainte_lague_allocation_and_fill_quotas(spark):
    weights = {"a": 53.0, "b": 24.0, "c": 23.0}
    rows = [
        (doc_id, "word " * 25, source)
        for doc_id, source in enumerate([*weights, "unwanted"] * 8)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights_df = spark.createDataFrame(weights.items(), "source string, weight double")
    mix = CorpusMix(
        docs_df, weights_df, MixConfig(budget=0.5, block_words=10, blocks_per_shard=7)
    )

    allocated, expected = Counter(), Counter()
    for block in range(40):
        source = max(
            weights, key=lambda source: weights[source] / (2 * allocated[source] + 1)
        )
        allocated[source] += 1
        expected[block // 7, source] += 1
    quotas = {(row.shard, row.source): row.n_blocks for row in mix.quotas().collect()}
    assert quotas == expected
    assert [quotas[0, source] for source in weights] == [3, 2, 2]

    word_counts = Counter()
    word_usage = defaultdict(Counter)
    for span in mix.spans().collect():
        word_counts[span.shard, span.source] += span.n_words
        assert 0 <= span.first_word < span.first_word + span.n_words <= 25
        word_usage[span.source].update(
            (span.doc_id, span.first_word + offset) for offset in range(span.n_words)
        )
    assert word_counts == {key: 10 * n_blocks for key, n_blocks in expected.items()}
    assert {source: len(words) for source, words in word_usage.items()} == {
        s: min(10 * allocated[s], 200) for s in weights
    }


def test_different_seeds_sample_different_whole_documents(spark, odd_docs):
    weights_df = spark.createDataFrame([("books", 1)], "source string, weight int")
    sample_a, sample_b = (
        CorpusMix(odd_docs, weights_df, MixConfig(0.02, seed=seed))
        .documents()
        .collect()
        for seed in (1, 2)
    )
    assert set(sample_a) != set(sample_b)
    assert {*sample_a, *sample_b} < set(odd_docs.filter("source = 'books'").collect())
