"""Brute-force Python reference implementations of text preprocessing and TF-IDF, used to verify the library."""

import math
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow.parquet as pq

WHITE_SPACE = " \t\n\x0b\x0c\r"
TRIM_CHARS = "".join(map(chr, range(33)))


class Sentence(NamedTuple):
    review_id: int
    pos: int
    asin: str | None
    text: str
    tokens: list[str]
    vector: dict[str, float]


def strip_tags(text: str | None) -> str:
    stripped, rest = "", text or ""
    while rest:
        tag_end = rest.find(">") if rest[0] == "<" else -1
        stripped, rest = (
            (stripped, rest[tag_end + 1 :])
            if tag_end > 1
            else (stripped + rest[0], rest[1:])
        )
    return stripped


def clean(text: str | None) -> str:
    words = []
    for is_space, chars in groupby(strip_tags(text), WHITE_SPACE.__contains__):
        word = "".join(chars)
        url_starts = [
            word.find(prefix) for prefix in ("http", "www") if prefix in word[:-1]
        ]
        words.append("" if is_space else word[: min(url_starts, default=None)])
    return " ".join(filter(None, words)).strip(TRIM_CHARS)


def split(text: str | None) -> list[str]:
    parts = [""]
    for character in text or "":
        if character in WHITE_SPACE and parts[-1].endswith((".", "!", "?")):
            parts.append("")
        parts[-1] += character
    return [
        part
        for part in (part.strip(TRIM_CHARS) for part in parts)
        if len(part.encode("utf-16-be")) >= 20
    ]


def tokenize(text: str | None, stop_words=(), min_length: int = 3) -> list[str]:
    normalized = "".join(
        c if c in string.ascii_lowercase + string.digits else " "
        for c in (text or "").lower()
    )
    return [
        word
        for word in normalized.split()
        if len(word) >= min_length and word not in stop_words
    ]


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def stop_list(data_dir: str) -> set[str]:
    return {
        row["raw_line"].strip(TRIM_CHARS).lower()
        for row in table(data_dir, "stop_word_lines")
    } - {""}


@cache
def kept_reviews(data_dir: str) -> list[dict]:
    cleaned = (
        {**row, "text": clean(row["text"])} for row in table(data_dir, "reviews")
    )
    return [row for row in cleaned if 50 <= len(row["text"]) <= 2000]


@cache
def sentences(data_dir: str) -> list[Sentence]:
    """Return all sentences, including those without tokens, sorted by review ID and position."""
    corpus = [
        Sentence(
            row["review_id"],
            pos,
            row["asin"],
            text,
            tokenize(text, stop_list(data_dir)),
            {},
        )
        for row in kept_reviews(data_dir)
        for pos, text in enumerate(split(row["text"]))
    ]
    doc_freq = Counter(term for sentence in corpus for term in set(sentence.tokens))
    for sentence in corpus:
        for term, n in sorted(Counter(sentence.tokens).items()):
            sentence.vector[term] = (
                n
                / len(sentence.tokens)
                * math.log((len(corpus) + 1) / (doc_freq[term] + 1))
            )
    return sorted(corpus, key=lambda sentence: sentence[:2])


def books(data_dir: str) -> dict[str, list[Sentence]]:
    """Group sentences with at least one token by book."""
    grouped = defaultdict(list)
    for sentence in sentences(data_dir):
        if sentence.tokens and sentence.asin is not None:
            grouped[sentence.asin].append(sentence)
    return grouped


def to_dense_matrix(rows: list[Sentence]) -> np.ndarray:
    """Convert sentence vectors to a dense matrix with one column per term, in ascending term order."""
    term_index = {
        term: i
        for i, term in enumerate(sorted({term for row in rows for term in row.vector}))
    }
    matrix = np.zeros((len(rows), len(term_index)))
    for i, row in enumerate(rows):
        matrix[i, [term_index[term] for term in row.vector]] = list(row.vector.values())
    return matrix


def unit(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
