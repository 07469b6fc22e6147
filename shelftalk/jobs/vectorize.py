"""Job 3: compute a TF-IDF vector for each sentence of the preprocessed reviews, nested by review and book."""

from typing import Any

from pyspark.sql import SparkSession

from shelftalk.functions.text import MIN_TOKEN_LENGTH
from shelftalk.jobs.folders import validate_output_path
from shelftalk.operators.nesting import (
    build_keyless_corpus,
    nest_by_book,
    nest_by_review,
)
from shelftalk.operators.profiles import tfidf_profile
from shelftalk.sources import schemas
from shelftalk.sources.files import read_json, write_json
from shelftalk.sources.scratch import scratch_scope
from shelftalk.sources.stop_words import load_stop_words

_N_PREVIEW_BOOKS = 3


@scratch_scope()
def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stop_words_path: str | None = None,
    single_file: bool = False,
    by_review: bool = False,
    min_token_length: int = MIN_TOKEN_LENGTH,
) -> dict[str, Any]:
    """Overwrite ``output_path`` with one JSON line per book, and return the corpus profile and a preview of the books.

    ``stop_words_path`` defaults to the English list. If the file is unreadable, the job warns and uses no stop words.
    When reviews per book are uncapped, set ``by_review`` to write one line per review instead, with a generated id.
    """
    validate_output_path(spark, input_path, output_path)
    if stop_words_path:
        validate_output_path(spark, stop_words_path, output_path)
    stop_words = load_stop_words(spark, stop_words_path)
    reviews = read_json(spark, input_path, schemas.PREPROCESSED_REVIEW)
    corpus = build_keyless_corpus(reviews, stop_words, min_token_length)
    if by_review:
        vectors = corpus.vectors(corpus.sentences.drop("review_text"))
        write_json(nest_by_review(vectors), output_path, single_file=single_file)
        books = (
            read_json(spark, output_path, schemas.REVIEW_VECTORS)
            .groupBy("asin")
            .count()
        )
    else:
        write_json(nest_by_book(corpus), output_path, single_file=single_file)
        books = read_json(spark, output_path, schemas.BOOK_VECTORS).drop("reviews")

    preview_books = books.toDF("asin", "num_reviews").take(_N_PREVIEW_BOOKS)
    return {
        "stop_words": len(stop_words),
        **tfidf_profile(corpus).first().asDict(),
        "some_books": [book.asDict() for book in preview_books],
    }
