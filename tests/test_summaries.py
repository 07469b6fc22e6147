"""Test the iterative summarizers against dense, single-machine reference implementations."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shelftalk import settings
from shelftalk.operators.nesting import build_keyless_corpus, nest_by_book
from shelftalk.operators.preprocessing import preprocess
from shelftalk.plans import sampling, summaries
from tests import brute_force, by_hand, made_up
from tests.comparing import assert_same_rows


@pytest.fixture(params=["odd_dir", "uniform_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def group_by_book(df) -> dict[str, list]:
    grouped = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: (row.review_id, row.pos)):
        grouped[row.asin].append(row)
    return grouped


@pytest.mark.usefixtures("either_limits")
def test_diverse_summary(spark, folder):
    expected = []
    for asin, rows in brute_force.books(folder).items():
        matrix = brute_force.to_dense_matrix(rows)
        normalized = brute_force.unit(matrix)
        similarity = normalized @ brute_force.unit(matrix.mean(axis=0))
        texts = [row.text for row in rows]
        candidates, selected = sorted(map(texts.index, set(texts))), []
        while candidates and len(selected) < 5:
            mmr_scores = 0.7 * similarity - 0.3 * (
                normalized @ normalized[selected].T
            ).max(axis=1, initial=0)
            selected.append(candidates.pop(mmr_scores[candidates].round(9).argmax()))
        expected += [
            (asin, rank, *rows[i][:2], texts[i], float(similarity[i]))
            for rank, i in enumerate(selected, 1)
        ]
    assert_same_rows(summaries.book_summary_diverse(spark, folder).collect(), expected)


@pytest.mark.usefixtures("either_limits")
def test_budgeted_summary(spark, folder):
    expected = []
    for asin, rows in brute_force.books(folder).items():
        uncovered = {
            term: sum(other.vector.get(term, 0) for other in rows)
            for row in rows
            for term in row.vector
        }
        remaining_chars = 500
        for rank in range(1, len(rows) + 1):
            gains = [
                sum(uncovered[term] for term in row.vector)
                * (len(row.text) <= remaining_chars)
                for row in rows
            ]
            best_idx = np.round(gains, 6).argmax()
            if round(gains[best_idx], 6) <= 0:
                break
            expected.append(
                (asin, rank, *rows[best_idx][:2], rows[best_idx].text, gains[best_idx])
            )
            remaining_chars -= len(rows[best_idx].text)
            uncovered.update(dict.fromkeys(rows[best_idx].vector, 0))
    assert_same_rows(summaries.book_summary_budgeted(spark, folder).collect(), expected)


@pytest.mark.usefixtures("either_limits")
def test_main_theme_is_the_leading_singular_pair(spark, folder):
    actual = group_by_book(summaries.book_main_theme(spark, folder))
    books = brute_force.books(folder)
    assert actual.keys() == books.keys()
    for asin, rows in books.items():
        assert [row[:2] for row in actual[asin]] == [row[:2] for row in rows]
        matrix = brute_force.to_dense_matrix(rows)
        weights = np.array([row.weight for row in actual[asin]])
        [singular_value] = {row.strength for row in actual[asin]}
        assert singular_value == pytest.approx(np.linalg.norm(matrix, 2), rel=1e-4)
        assert np.linalg.norm(weights @ matrix) == pytest.approx(
            singular_value, rel=1e-4
        )
        assert weights @ weights == pytest.approx(1)
        assert weights.min() >= 0


def solve_page_rank(matrix: np.ndarray) -> np.ndarray:
    normalized = brute_force.unit(matrix)
    n = len(matrix)
    adjacency = (
        (normalized @ normalized.T)
        * ((normalized @ normalized.T).round(9) >= 0.2)
        * (1 - np.eye(n))
    )
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    return np.linalg.solve(np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n))


def compute_reference_page_ranks(
    data_dir: str,
) -> dict[str, list[tuple[brute_force.Sentence, float]]]:
    books = by_hand.graph_nodes(data_dir).items()
    return {
        asin: list(
            zip(nodes, solve_page_rank(brute_force.to_dense_matrix(nodes)).tolist())
        )
        for asin, nodes in books
    }


def test_hot_key_handling_does_not_change_aspects(spark, data_dir, configure):
    expected = summaries.book_summary_by_aspect(spark, data_dir).collect()
    configure({settings.GROUP_ROWS_KEY: 60})
    assert_same_rows(
        summaries.book_summary_by_aspect(spark, data_dir).collect(), expected
    )


def test_aspects_account_for_every_sentence(spark, folder):
    actual = group_by_book(summaries.book_summary_by_aspect(spark, folder))
    books = brute_force.books(folder)
    assert actual.keys() == books.keys()
    for asin, rows in books.items():
        aspects = actual[asin]
        assert sorted(aspect.rank for aspect in aspects) == list(
            range(1, len(aspects) + 1)
        )
        assert len({aspect.sentence for aspect in aspects}) == len(aspects) <= 5
        assert sum(aspect.n_sentences for aspect in aspects) == len(rows)
        assert {(a.review_id, a.pos, a.sentence) for a in aspects} <= {
            (*row[:2], row.text) for row in rows
        }
        assert all(
            aspect.terms and 0 <= aspect.similarity <= 1 + 1e-9 for aspect in aspects
        )


def test_aspects_recover_synthetic_topics(spark, tmp_path):
    texts = made_up.generate_topic_texts(n_subjects=5, n_texts=100)
    reviews = [
        made_up.make_review(i, "BOOK", text) for i, (_, text) in enumerate(texts)
    ]
    aspects = summaries.book_summary_by_aspect(
        spark, made_up.write_tables(tmp_path, reviews=reviews)
    ).collect()
    topics = [
        {
            made_up.get_word_topic(word)
            for word in aspect.terms + aspect.sentence.split()
        }
        for aspect in aspects
    ]
    assert sorted(map(tuple, topics)) == [(topic,) for topic in range(5)]
    assert [aspect.share for aspect in aspects] == pytest.approx([0.2] * 5)
