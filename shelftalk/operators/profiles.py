"""Profiling reports for preprocessing and vectorization. On empty input, counts are 0 and other metrics are null."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftalk.functions import text
from shelftalk.operators.preprocessing import DEFAULT_LIMITS, LengthLimits
from shelftalk.operators.tfidf import Corpus


def preprocess_profile(preprocessed: DataFrame) -> DataFrame:
    """Summarize review and book counts, text lengths and reviews per book in one row. Null keys count as one book."""
    book_stats = preprocessed.groupBy("asin").agg(
        F.count("*").alias("reviews"),
        F.sum("text_length").alias("characters"),
        F.min("text_length").alias("shortest"),
        F.max("text_length").alias("longest"),
    )
    return book_stats.agg(
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("total_reviews"),
        (F.sum("characters") / F.sum("reviews")).alias("avg_text_length"),
        F.min("shortest").alias("min_text_length"),
        F.max("longest").alias("max_text_length"),
        F.count("*").alias("total_books"),
        F.avg("reviews").alias("avg_reviews_per_book"),
        F.min("reviews").alias("min_reviews_per_book"),
        F.max("reviews").alias("max_reviews_per_book"),
    )


def tfidf_profile(corpus: Corpus) -> DataFrame:
    """Summarize stage counts, tokens per sentence, sentences per review and reviews per book in one row.

    Averages, minimums and maximums cover only sentences with tokens, and the reviews and books that contain them.
    Zero counts are therefore converted to null at each level so that the next aggregation ignores them.
    """
    n_tokens = F.nullifzero("n_tokens")
    review_stats = corpus.rows.groupBy(
        *dict.fromkeys([*corpus.review_key, "asin"])
    ).agg(
        F.nullifzero(F.count(n_tokens)).alias("sentences"),
        F.sum(n_tokens).alias("tokens"),
        F.min(n_tokens).alias("min_tokens"),
        F.max(n_tokens).alias("max_tokens"),
    )
    token_range = [
        F.min("min_tokens").alias("min_tokens"),
        F.max("max_tokens").alias("max_tokens"),
    ]
    book_stats = review_stats.groupBy("asin").agg(
        F.count("*").alias("all_reviews"),
        F.nullifzero(F.count("sentences")).alias("reviews"),
        F.sum("sentences").alias("sentences"),
        F.sum("tokens").alias("tokens"),
        *token_range,
        F.min("sentences").alias("min_sentences"),
        F.max("sentences").alias("max_sentences"),
    )
    return book_stats.agg(
        F.coalesce(F.sum("all_reviews"), F.lit(0)).alias("total_reviews"),
        F.lit(corpus.vocabulary.n_sentences).cast("bigint").alias("total_sentences"),
        F.coalesce(F.sum("sentences"), F.lit(0)).alias("scored_sentences"),
        F.lit(corpus.vocabulary.n_terms).cast("bigint").alias("vocabulary_size"),
        F.count("reviews").alias("total_books"),
        (F.sum("tokens") / F.sum("sentences")).alias("avg_tokens"),
        *token_range,
        (F.sum("sentences") / F.sum("reviews")).alias("avg_sentences"),
        F.min("min_sentences").alias("min_sentences"),
        F.max("max_sentences").alias("max_sentences"),
        F.avg("reviews").alias("avg_reviews"),
        F.min("reviews").alias("min_reviews"),
        F.max("reviews").alias("max_reviews"),
    )


def cleaning_effects(
    reviews: DataFrame, limits: LengthLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count reviews, reviews with tags or links removed, and raw and cleaned characters per preprocessing outcome."""
    review_stats = (
        reviews.select("text", text.strip_tags("text").alias("untagged"))
        .withColumn("unlinked", text.strip_urls("untagged"))
        .select(
            F.length("text").alias("raw_length"),
            F.length(text.normalize_whitespace("unlinked")).alias("length"),
            (F.octet_length("untagged") < F.octet_length("text")).alias("had_tags"),
            (F.octet_length("unlinked") < F.octet_length("untagged")).alias(
                "had_links"
            ),
        )
    )
    length = F.col("length")
    outcome = (
        F.when(F.isnull("raw_length"), "null_text")
        .when(length == 0, "empty")
        .when(length < limits.shortest, "too_short")
        .when(length > limits.longest, "too_long")
        .otherwise("kept")
    )
    return review_stats.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("n_reviews"),
        F.count_if("had_tags").alias("n_with_tags"),
        F.count_if("had_links").alias("n_with_links"),
        F.coalesce(F.sum("raw_length"), F.lit(0)).alias("raw_chars"),
        F.sum(length).alias("clean_chars"),
    )
