"""Tests for approximate counts against exact counts, and for book similarity search against an all-pairs comparison."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelftalk.operators.estimates import estimate_frequent_terms
from shelftalk.operators.similar_books import find_similar_books
from shelftalk.plans import estimates
from tests import brute_force
from tests.comparing import assert_same_rows


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_vocabulary_sizes(spark, folder):
    tokens = defaultdict(list, {("corpus", None): []})
    for row in brute_force.sentences(folder):
        for scope in (("book", row.asin), ("corpus", None)) if row.tokens else ():
            tokens[scope] += row.tokens
    actual = estimates.approx_vocabulary_size(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(*scope, len(words)) for scope, words in tokens.items()],
    )
    for row in actual:
        assert row.n_terms == pytest.approx(
            len(set(tokens[row.scope, row.asin])), rel=0.03
        )


def test_frequent_terms(spark, folder):
    sentences = brute_force.sentences(folder)
    doc_freq = Counter(term for row in sentences for term in row.vector)
    n = len(sentences)
    actual = dict(estimates.approx_frequent_terms(spark, folder).collect())
    assert {term for term in doc_freq if doc_freq[term] >= 0.002 * n} <= actual.keys()
    assert all(
        doc_freq[term] >= 0.001 * n and abs(estimate - doc_freq[term]) <= 0.001 * n
        for term, estimate in actual.items()
    )


def test_frequent_terms_when_cardinality_far_exceeds_sketch_capacity(spark):
    rare_terms = F.transform(
        F.sequence(F.lit(1), F.lit(30)), lambda i: F.concat_ws("x", "id", i)
    )
    injected_terms = F.array(
        F.lit("all"),
        F.when(F.col("id") < 20, "twenty"),
        F.when(F.col("id") < 9, "nine"),
    )
    sentences_df = spark.range(10_000).select(
        F.concat(rare_terms, F.array_compact(injected_terms)).alias("tokens")
    )
    assert dict(estimate_frequent_terms(sentences_df).collect()) == pytest.approx(
        {"all": 10_000, "twenty": 20}, abs=10
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.9])
@pytest.mark.usefixtures("either_limits")
def test_similar_books_match_brute_force(spark, threshold):
    rng = np.random.default_rng(3)
    matrix = rng.exponential(size=(150, 80)) ** 2 * (
        rng.random((150, 80)) < 2 / np.arange(2, 82)
    )
    matrix[1], matrix[2] = matrix[0], 0
    n_books = (matrix > 0).sum(axis=0)
    entries = [
        (f"{i:03}", f"t{j}", int(n_books[j]), float(matrix[i, j]))
        for i, j in np.argwhere(matrix)
    ]
    entries.append(("002", "zero", 1, 0.0))
    vectors_df = spark.createDataFrame(
        entries, "asin string, term string, n_books long, tfidf double"
    )

    similarities = np.triu(brute_force.unit(matrix) @ brute_force.unit(matrix).T, 1)
    pairs = zip(*np.nonzero(similarities.round(9) >= threshold), strict=True)
    expected = [(f"{i:03}", f"{j:03}", float(similarities[i, j])) for i, j in pairs]
    assert expected
    assert_same_rows(find_similar_books(vectors_df, threshold).collect(), expected)
