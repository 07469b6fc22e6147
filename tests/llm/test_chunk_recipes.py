"""Test exact deduplication against a reference that groups by the full text."""

import random

import numpy as np
import pytest

from shelftalk.llm import chunk_recipes, queries
from shelftalk.llm.chunk_recipes import Chunker
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm import corpus


def test_chunks_are_content_defined_and_within_size_limits():
    data = corpus.generate_text(random.Random(1), 20_000).encode()
    boundaries = list(Chunker().cuts(data))
    shifted = {offset - 7 for offset in Chunker().cuts(b"prefix " + data)}
    assert boundaries[-1] == len(data)
    assert all(512 <= size <= 8192 for size in np.diff([0, *boundaries[:-1]]))
    assert len(shifted.intersection(boundaries)) >= len(boundaries) - 2 > 30
    assert (list(Chunker().cuts(b"")), list(Chunker().cuts(b"a" * 9000))[-1]) == (
        [0],
        9000,
    )


def test_duplicate_groups_match_sql(spark, any_corpus):
    assert_matches_sql(
        queries.exact_copies(spark, any_corpus), queries.EXACT_COPIES_SQL, any_corpus
    )


def test_chunk_order_and_count_distinguish_texts(spark):
    texts = ["aabb", "bbaa", "aabbbb", "aabb", "aabb ", "AABB", None, ""]
    docs_df = spark.createDataFrame(enumerate(texts), "doc_id int, text string")
    rows = sorted(
        chunk_recipes.find_exact_duplicates(docs_df, Chunker(2, 2, 2)).collect()
    )
    assert [row.keep_id for row in rows] == [3, 1, 2, 3, 4, 5, 7, 7]


@pytest.mark.usefixtures("tight_limits")
def test_hash_collisions_do_not_merge_distinct_texts(odd_docs):
    sorted_rows = sorted(
        odd_docs.collect(), key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )
    expected = list({row.text or "": row for row in sorted_rows}.values())
    assert_same_rows(
        chunk_recipes.drop_exact_duplicates(odd_docs, Chunker(digest_bits=3)).collect(),
        expected,
    )
