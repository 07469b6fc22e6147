"""Test TF-IDF scoring and the nesting of reviews by book."""

import json
import math
from collections import Counter, defaultdict

import pytest

from shelftalk.operators import nesting
from shelftalk.operators.tfidf import Corpus
from shelftalk.operators.vocabulary import Vocabulary
from shelftalk.plans import exports, scoring
from shelftalk.sources.stop_words import ENGLISH
from tests import brute_force, made_up
from tests.comparing import assert_same_rows

# Four sentences; the last has no tokens. Document frequency is 2 for 'great' and 'dragons', and 1 for all other terms.
REVIEWS = [
    (1, "b1", "Great story about dragons. Great ending overall."),
    (2, "b2", "Dragons returned again."),
    (3, "b2", "I am so so."),
]
TWICE = math.log(5 / 3) / 3
ONCE = math.log(5 / 2) / 3


def make_corpus(spark, rows, stop_words=ENGLISH, **options):
    return Corpus(
        spark.createDataFrame(rows, "review_id bigint, asin string, text string"),
        stop_words,
        **options,
    )


def test_scores_match_hand_computed_values(spark):
    corpus = make_corpus(spark, REVIEWS)
    assert (corpus.vocabulary.n_sentences, corpus.vocabulary.n_terms) == (4, 7)
    assert_same_rows(
        corpus.vectors().select("review_id", "pos", "tfidf_vector").collect(),
        [
            (1, 0, [("dragons", TWICE), ("great", TWICE), ("story", ONCE)]),
            (1, 1, [("ending", ONCE), ("great", TWICE), ("overall", ONCE)]),
            (2, 0, [("again", ONCE), ("dragons", TWICE), ("returned", ONCE)]),
        ],
    )


def test_lower_min_token_length_includes_shorter_tokens(spark):
    corpus = make_corpus(spark, REVIEWS, stop_words=(), min_token_length=2)
    assert_same_rows(
        corpus.vectors().filter("review_id = 3").first().tfidf_vector,
        [("am", ONCE), ("so", 2 * ONCE)],
    )


def test_loaded_vocabulary_scores_new_sentences_with_saved_settings(spark, tmp_path):
    make_corpus(spark, REVIEWS, {"wyverns"}, min_token_length=5).vocabulary.save(
        f"{tmp_path}/frozen"
    )
    vocabulary = Vocabulary.load(spark, f"{tmp_path}/frozen")
    new_corpus = make_corpus(
        spark, [(9, "b9", "Dragons, orcs, wyverns, people!")], frozen=vocabulary
    )
    expected = [("dragons", math.log(5 / 3) / 2), ("people", math.log(5) / 2)]
    assert_same_rows(new_corpus.scores().select("term", "tfidf").collect(), expected)
    assert_same_rows(new_corpus.vectors().first().tfidf_vector, expected)


@pytest.mark.usefixtures("either_limits")
def test_sentence_vectors_match_python_reference(spark, odd_dir):
    expected = [
        (*row[:4], list(row.vector.items()))
        for row in brute_force.sentences(odd_dir)
        if row.tokens
    ]
    assert_same_rows(scoring.sentence_vectors(spark, odd_dir).collect(), expected)


def test_every_sentence_has_a_term_frequency_map(spark, odd_dir):
    assert {
        (row.review_id, row.pos): row.tf
        for row in scoring.term_frequency_map(spark, odd_dir).collect()
    } == {
        row[:2]: {term: n / len(row.tokens) for term, n in Counter(row.tokens).items()}
        for row in brute_force.sentences(odd_dir)
    }


def test_generated_ids_are_deterministic_and_unique_across_duplicate_reviews(
    spark, odd_dir
):
    sentences_df = exports.assign_sentence_ids(spark, odd_dir)
    rows = sorted(sentences_df.collect(), key=lambda row: row.pos)
    assert len({row.sentence_id for row in rows}) == len(rows)
    assert_same_rows(sentences_df.repartition(5).collect(), rows)

    sentences_by_review = defaultdict(list)
    for row in rows:
        sentences_by_review[row.review_id].append((row.asin, row.pos, row.sentence))
    lines = (row["raw_line"] for row in brute_force.table(odd_dir, "review_lines"))
    records = [
        json.loads(line) for line in lines if line not in made_up.MALFORMED_LINES
    ]
    cleaned = [
        (record.get("asin"), brute_force.clean(record.get("text")))
        for record in records
    ]
    expected = [
        [(asin, pos, sentence) for pos, sentence in enumerate(brute_force.split(text))]
        for asin, text in cleaned
        if 50 <= len(text) <= 2000
    ]
    assert_same_rows(list(sentences_by_review.values()), list(filter(None, expected)))


def test_nested_reviews_are_sorted_by_full_text(spark):
    texts = [
        "Ok. All but its fragment would be first.",
        "I am so so. Zero tokens begin this one.",
        "Middle by text.",
    ]
    reviews_df = spark.createDataFrame(
        [(None, text) for text in [*texts, texts[2]]], "asin string, text string"
    )
    [book] = nesting.nest_by_book(nesting.build_keyless_corpus(reviews_df)).collect()
    assert [sentence.sentence.split()[0] for [sentence] in book.reviews] == [
        "Zero",
        "Middle",
        "Middle",
        "All",
    ]
