"""Input loaders shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from shelftalk.operators.preprocessing import preprocess, tokenized_sentences
from shelftalk.operators.tfidf import Corpus
from shelftalk.sources import stop_words as stop_lists
from shelftalk.sources.tables import read_spread, read_table


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw reviews, partitioned for text processing."""
    return read_spread(spark, data_dir, "reviews")


def stop_words(spark: SparkSession, data_dir: str) -> frozenset[str]:
    """Load the stop words for the reviews' language."""
    return stop_lists.collect_stop_words(
        stop_lists.normalize_stop_words(read_table(spark, data_dir, "stop_word_lines"))
    )


def load_tokenized_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tokenized sentences of all valid reviews, keeping the other review columns."""
    return tokenized_sentences(reviews(spark, data_dir), stop_words(spark, data_dir))


def corpus(
    spark: SparkSession, data_dir: str, *passthrough_cols: str, keep_text: bool = False
) -> Corpus:
    """Build the corpus of all valid reviews, keeping only ``passthrough_cols`` from the other review columns."""
    valid_reviews = preprocess(
        reviews(spark, data_dir).select("review_id", *passthrough_cols, "text")
    )
    return Corpus(valid_reviews, stop_words(spark, data_dir), keep_text=keep_text)
