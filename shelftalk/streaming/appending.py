"""Append-mode streaming queries. The file sink's metadata log guarantees exactly-once output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelftalk.operators.preprocessing import preprocess, tokenized_sentences
from shelftalk.operators.tfidf import term_frequency_rows
from shelftalk.operators.vocabulary import Vocabulary
from shelftalk.streaming.arrivals import deduplicate_deliveries, start

DELIVERY_SCORES_SCHEMA = "delivery_id bigint, pos int, term string, review_id bigint, tfidf double, known boolean"


def preprocess_stream(
    raw_reviews: DataFrame,
    output_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean incoming reviews with a non-null ``asin`` and append those within the length limits as JSON."""
    preprocessed_df = preprocess(
        raw_reviews.filter(F.isnotnull("asin")).select("asin", "text")
    )
    return start(
        preprocessed_df.writeStream.format("json").option("path", output_path),
        checkpoint_path,
        interval,
    )


def score_deliveries(
    feed: DataFrame,
    vocabulary_path: str,
    output_path: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score deduplicated deliveries using a saved ``Vocabulary`` and its stop words.

    Results are appended as Parquet with the columns in ``DELIVERY_SCORES_SCHEMA``.
    """
    vocabulary = Vocabulary.load(feed.sparkSession, vocabulary_path)
    deliveries = deduplicate_deliveries(feed.select("delivery_id", "review_id", "text"))
    tokenized_df = tokenized_sentences(
        deliveries, vocabulary.stop_words, vocabulary.min_token_length
    )
    scores = vocabulary.score(term_frequency_rows(tokenized_df)).select(
        "delivery_id",
        "pos",
        "term",
        "review_id",
        "tfidf",
        F.isnotnull("df").alias("known"),
    )
    return start(
        scores.writeStream.format("parquet").option("path", output_path),
        checkpoint_path,
        interval,
    )
