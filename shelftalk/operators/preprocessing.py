"""Text cleaning, sentence splitting and tokenization. All transformations are shuffle-free and support streaming."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.functions import text
from shelftalk.functions.evaluation import with_column_once


@dataclass(frozen=True)
class LengthLimits:
    """Minimum and maximum allowed length of a cleaned text, in code points."""

    shortest: int = 50
    longest: int = 2000

    def admit(self, length: Column) -> Column:
        """Return whether ``length`` is within the limits. Empty texts are always rejected."""
        return length.between(max(self.shortest, 1), self.longest)


DEFAULT_LIMITS = LengthLimits()


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Clean the ``text`` column, with the same result as ``text.clean_text``, and add ``text_length``."""
    # URL stripping references its input several times, so strip tags in a separate projection.
    without_tags = reviews.withColumn("text", text.strip_tags("text"))
    cleaned = with_column_once(
        without_tags, "text", text.normalize_whitespace(text.strip_urls("text"))
    )
    return cleaned.withColumn("text_length", F.length("text"))


def preprocess(reviews: DataFrame, limits: LengthLimits = DEFAULT_LIMITS) -> DataFrame:
    """Clean reviews and filter them by text length."""
    return clean_reviews(reviews).filter(limits.admit(F.col("text_length")))


def to_sentences(
    reviews: DataFrame, min_length: int = text.MIN_SENTENCE_LENGTH, outer: bool = False
) -> DataFrame:
    """Explode reviews into one row per sentence, replacing ``text`` with a zero-based ``pos`` and ``sentence``.

    With ``outer``, a review without sentences produces one row in which both columns are null.
    """
    explode_func = F.posexplode_outer if outer else F.posexplode
    sentences = explode_func(text.split_sentences("text", min_length)).alias(
        "pos", "sentence"
    )
    return reviews.select("*", sentences).drop("text", "text_length")


def with_tokens(
    sentences: DataFrame,
    stop_words: Collection[str] = (),
    min_length: int = text.MIN_TOKEN_LENGTH,
) -> DataFrame:
    """Add a ``tokens`` column. Sentences without tokens are kept because they still count as documents."""
    return with_column_once(
        sentences, "tokens", text.tokenize("sentence", stop_words, min_length)
    )


def tokenized_sentences(
    reviews: DataFrame,
    stop_words: Collection[str] = (),
    min_token_length: int = text.MIN_TOKEN_LENGTH,
) -> DataFrame:
    """Preprocess, split and tokenize raw review texts with the default limits."""
    return with_tokens(to_sentences(preprocess(reviews)), stop_words, min_token_length)
