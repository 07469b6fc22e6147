"""Test text cleaning, sentence splitting, tokenization and term counts. The edge-case strings are synthetic."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelftalk.functions import text, weights
from shelftalk.operators.tfidf import term_frequency_rows
from shelftalk.sources.stop_words import ENGLISH
from tests import brute_force, made_up

CLEANING_CASES = {
    "a<br />b": "ab",
    "1 < 2 and 3 > 2 fine": "1 2 fine",
    "<> kept <unclosed": "<> kept <unclosed",
    "<<a> b <c\nd> e $1 \\ <": "b e $1 \\ <",
    "awww nice awwwesome http://x.y/z end": "awww nice a end",
    "ht<b>tp://joined by a tag": "by a tag",
    "http only": "http only",
    "HTTP://UP.CASE x": "HTTP://UP.CASE x",
    "\x01 ctl \x01": "ctl",
    "nbsp here ": "nbsp here ",
    "vt\x0bsep.  \t next": "vt sep. next",
    "": "",
    None: "",
}
SENTENCE_SPLIT_CASES = {
    "Hi! OK. This is long enough. x": ["This is long enough."],
    "Wait... what?! Really now.Yes indeed": ["Really now.Yes indeed"],
    "Dr. Smith said so. It was true!": ["Smith said so.", "It was true!"],
    "\U0001f600\U0001f600 nice.": ["\U0001f600\U0001f600 nice."],
    "ééé nice.": [],
    "  Leading sentence here. ": ["Leading sentence here."],
    "a line\nbreak.\n\x01Another line": ["a line\nbreak.", "Another line"],
    "": [],
    None: [],
}
TOKENIZATION_CASES = {
    "cafés don't 3.14abc": ["caf", "don", "14abc"],
    "The LONG long_way was long": ["long", "long", "long"],
    "İstanbul Kelvin": ["stanbul", "kelvin"],
    "nbsp here": ["nbsp", "here"],
    "I am so so.": [],
    None: [],
}
TEXT_FRAGMENTS = [
    *"<>.!? \t\n\r\x0b\x00\x1f  İKé\U0001f600",
    "http",
    "www",
    "The",
    "story",
    "a1",
    "Ab",
]


def evaluate(spark, texts, column):
    rows = (
        spark.createDataFrame([(value,) for value in texts], "text string")
        .select("text", column)
        .collect()
    )
    return dict(map(tuple, rows))


def test_clean_text(spark):
    assert evaluate(spark, CLEANING_CASES, text.clean_text("text")) == CLEANING_CASES


def test_split_sentences(spark):
    assert (
        evaluate(spark, SENTENCE_SPLIT_CASES, text.split_sentences("text"))
        == SENTENCE_SPLIT_CASES
    )


def test_tokenize(spark):
    assert (
        evaluate(spark, TOKENIZATION_CASES, text.tokenize("text", ENGLISH))
        == TOKENIZATION_CASES
    )


def test_minimum_lengths_are_configurable(spark):
    line = "I am an ox. No! "
    assert evaluate(spark, [line], text.tokenize("text", {"an"}, min_length=2)) == {
        line: ["am", "ox", "no"]
    }
    assert evaluate(spark, [line], text.split_sentences("text", min_length=0)) == {
        line: ["I am an ox.", "No!"]
    }


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=4, max_size=30).map("".join),
        min_size=60,
        max_size=60,
    )
)
def test_text_functions_match_python_reference(spark, texts):
    texts = texts + made_up.EDGE_CASE_TEXTS
    result_col = F.struct(
        text.clean_text("text"),
        text.split_sentences("text"),
        text.tokenize("text", {"the"}),
    )
    assert {
        line: tuple(result)
        for line, result in evaluate(spark, texts, result_col).items()
    } == {
        line: (
            brute_force.clean(line),
            brute_force.split(line),
            brute_force.tokenize(line, {"the"}),
        )
        for line in texts
    }


def test_clean_text_handles_unclosed_brackets_without_excessive_backtracking(spark):
    brackets = F.repeat(F.lit("<"), F.col("id").cast("int") + 1_000_000)
    length_df = spark.range(1).select(F.length(text.clean_text(brackets)))
    assert length_df.first()[0] == 1_000_000


@pytest.mark.parametrize(
    "tokens",
    [[], ["one"], ["b", "a", "b", "10", "b"], [f"w{i % 5000}" for i in range(20_001)]],
    ids=len,
)
def test_term_counts_and_frequencies(spark, tokens):
    df = spark.createDataFrame([(tokens,)], "tokens array<string>")
    counts, frequencies = df.select(
        weights.term_counts("tokens"), weights.term_frequency_map("tokens")
    ).first()
    assert list(map(tuple, counts)) == sorted(Counter(tokens).items())
    assert frequencies == {term: n / len(tokens) for term, n in Counter(tokens).items()}
    assert sorted(term_frequency_rows(df).collect()) == [
        (term, n, n / len(tokens)) for term, n in counts
    ]


def test_l2_normalize_preserves_zero_vectors(spark):
    df = spark.createDataFrame([([3.0, 4.0],), ([0.0, 0.0],)], "values array<double>")
    assert [row[0] for row in df.select(weights.l2_normalize("values")).collect()] == [
        [0.6, 0.8],
        [0.0, 0.0],
    ]
