"""Text cleaning, sentence splitting and tokenization."""

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftalk.functions.arrays import constant_array, lower_bound
from shelftalk.functions.evaluation import let

MIN_SENTENCE_LENGTH = 10
MIN_TOKEN_LENGTH = 3

# These are Java regular expressions, where \s matches only the space and U+0009 to U+000D.
TAG_PATTERN = r"<[^>]+>"
URL_PATTERN = r"http\S+|www\S+"
WHITESPACE_PATTERN = r"\s+"
SENTENCE_BOUNDARY_PATTERN = r"(?<=[.!?])\s+"
WORD_CHAR_PATTERN = "[a-z0-9]"

_UNCLOSED_TAG_PATTERN = r"<[^>]*\z"
_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))
_MAX_BYTES_PER_UTF16_UNIT = 3
_MAX_ISIN_LITERALS = 2000


def trim_controls(text: Column | str) -> Column:
    """Trim leading and trailing spaces and control characters (up to U+0020)."""
    return F.btrim(text, F.lit(_SPACE_AND_CONTROLS))


def strip_tags(text: Column | str) -> Column:
    """Remove tags, from each ``<`` to the next ``>``, without inserting a space. ``<>`` is preserved."""
    # Match and restore a trailing unclosed tag to avoid rescanning the text from every '<'.
    return _replace_if(
        _contains(text, "<"), text, f"{TAG_PATTERN}|({_UNCLOSED_TAG_PATTERN})", "$1"
    )


def strip_urls(text: Column | str) -> Column:
    """Remove URLs, from a lowercase ``http`` or ``www`` up to the next whitespace, even mid-word."""
    return _replace_if(
        _contains(text, "http") | _contains(text, "www"), text, URL_PATTERN, ""
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into one space and trim. Null becomes an empty string."""
    return trim_controls(
        F.regexp_replace(_null_to_empty(text), WHITESPACE_PATTERN, " ")
    )


def clean_text(text: Column | str) -> Column:
    """Remove tags and URLs, and normalize whitespace. Null becomes an empty string."""
    return normalize_whitespace(strip_urls(strip_tags(text)))


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return F.length(text) + F.regexp_count(text, F.lit(r"[\x{10000}-\x{10FFFF}]"))


def split_sentences(
    text: Column | str, min_length: int = MIN_SENTENCE_LENGTH
) -> Column:
    """Split text into an array of sentences on whitespace following ``.``, ``!`` or ``?``.

    Sentences are trimmed, and those under ``min_length`` UTF-16 code units are dropped. Null yields an empty array.
    """
    min_length = max(min_length, 1)

    def meets_min_length(sentence: Column) -> Column:
        has_enough_bytes = (
            F.octet_length(sentence) >= min_length * _MAX_BYTES_PER_UTF16_UNIT
        )
        return has_enough_bytes | (utf16_length(sentence) >= min_length)

    # The delimiter also consumes any control characters after it, so only the ends of the text need trimming.
    return F.filter(
        F.split(
            trim_controls(_null_to_empty(text)),
            rf"{SENTENCE_BOUNDARY_PATTERN}[\x00-\x20]*",
        ),
        meets_min_length,
    )


def tokenize(
    text: Column | str,
    stop_words: Collection[str] = (),
    min_length: int = MIN_TOKEN_LENGTH,
) -> Column:
    """Lowercase the text and extract alphanumeric (a-z, 0-9) tokens, dropping short tokens and stop words.

    Token order and duplicates are preserved. Null yields an empty array.
    """
    token_pattern = f"{WORD_CHAR_PATTERN}{{{max(min_length, 1)},}}"
    tokens = F.regexp_extract_all(
        F.lower(_null_to_empty(text)), F.lit(token_pattern), 0
    )
    valid_stop_words = sorted(filter(re.compile(token_pattern).fullmatch, stop_words))
    return (
        F.filter(tokens, lambda token: ~_isin_sorted(token, valid_stop_words))
        if valid_stop_words
        else tokens
    )


def tokens_by_sentence(text: Column | str, stop_words: Collection[str] = ()) -> Column:
    """Return one array of tokens per sentence."""
    return F.transform(
        split_sentences(text), lambda sentence: tokenize(sentence, stop_words)
    )


def bigrams(tokens: Column) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    return F.array_compact(
        F.transform(
            tokens, lambda token, i: F.concat(token, F.lit(" "), F.get(tokens, i + 1))
        )
    )


def _isin_sorted(token: Column, sorted_words: list[str]) -> Column:
    """Test membership, binary searching a constant array for long lists because each literal adds planning time."""
    if len(sorted_words) <= _MAX_ISIN_LITERALS:
        return token.isin(sorted_words)
    words_array = constant_array(sorted_words, "string")
    return token.eqNullSafe(
        let(words_array, lambda words: F.get(words, lower_bound(words, token)))
    )


def _null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def _contains(text: Column | str, substring: str) -> Column:
    return F.contains(text, F.lit(substring))


def _replace_if(
    may_match: Column, text: Column | str, pattern: str, replacement: str
) -> Column:
    """Guard ``regexp_replace`` with a substring check, which is several times faster and rules out most rows."""
    return F.coalesce(
        F.when(may_match, F.regexp_replace(text, pattern, replacement)), text
    )
