"""Assign surrogate keys to reviews, and nest sentence vectors by review and by book."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftalk.functions.text import MIN_TOKEN_LENGTH
from shelftalk.operators.preprocessing import to_sentences
from shelftalk.operators.tfidf import Corpus
from shelftalk.sources.scratch import store


def split_sentences_with_ids(reviews: DataFrame) -> DataFrame:
    """Split keyless reviews into sentences with a unique ``review_id`` and ``sentence_id``.

    Duplicate reviews get different IDs. The IDs are generated without a shuffle and materialized immediately so that
    they stay stable downstream.
    """
    sentences = to_sentences(
        reviews.withColumn("review_id", F.monotonically_increasing_id())
    )
    return store(sentences.withColumn("sentence_id", F.monotonically_increasing_id()))


def build_keyless_corpus(
    reviews: DataFrame,
    stop_words: Collection[str] = (),
    min_token_length: int = MIN_TOKEN_LENGTH,
) -> Corpus:
    """Build a corpus from keyless reviews, as read from files, without a shuffle.

    Each review gets a surrogate ``review_id`` and keeps its ``review_text`` as the sort key for ``nest_by_book``.
    """
    with_ids = reviews.withColumns(
        {"review_id": F.monotonically_increasing_id(), "review_text": F.col("text")}
    )
    return Corpus(
        with_ids,
        stop_words,
        min_token_length=min_token_length,
        once_per_review=["review_text"],
    )


def nest_by_review(
    vectors: DataFrame, review_columns: Sequence[str] = ("review_id", "asin")
) -> DataFrame:
    """Return one row per review, with a ``sentences`` array of ``(sentence, tfidf_vector)`` in text order."""
    sentences = _collect_in_order("pos", F.struct("sentence", "tfidf_vector"))
    return vectors.groupBy(*review_columns).agg(sentences.alias("sentences"))


def nest_by_book(corpus: Corpus) -> DataFrame:
    """Return one ``(asin, reviews, num_reviews)`` row per book, with reviews sorted by text.

    Expects a corpus from ``build_keyless_corpus``. Sorting the reviews and aggregating terms into sentences, reviews
    and books share a single shuffle. Each book's row must fit in task memory, as it does for capped books; otherwise
    use ``nest_by_review``.
    """
    review_text = F.first("review_text").over(
        Window.partitionBy("asin", "review_id").orderBy("pos")
    )
    review_rank = F.dense_rank().over(
        Window.partitionBy("asin").orderBy("review_text", "review_id")
    )
    by_book = corpus.sentences.repartition("asin").withColumn(
        "review_text", review_text
    )
    vectors = corpus.vectors(
        by_book.withColumn("place", review_rank).drop("review_text"), together=["asin"]
    )
    books = nest_by_review(vectors, ("review_id", "asin", "place")).groupBy("asin")
    return books.agg(
        _collect_in_order("place", F.col("sentences")).alias("reviews"),
        F.count("*").alias("num_reviews"),
    )


def flatten_books(books: DataFrame) -> DataFrame:
    """Flatten nested book vectors into one ``(asin, sentence, tfidf_vector)`` row per sentence."""
    return books.select("asin", F.inline(F.flatten("reviews")))


def _collect_in_order(order_by: str, value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_by, value.alias("value"))))[
        "value"
    ]
