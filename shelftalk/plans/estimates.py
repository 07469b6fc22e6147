"""Approximate statistics for sizing a job, and book similarity search."""

from pyspark.sql import DataFrame, SparkSession

from shelftalk.operators import estimates
from shelftalk.operators.similar_books import find_similar_books
from shelftalk.operators.tfidf import book_level_tfidf
from shelftalk.plans import inputs
from shelftalk.plans.scoring import BOOK_LEVEL_TFIDF_SQL
from shelftalk.plans.shared_sql import CORPUS_CTES, SAMPLING_CTES


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per book and for the whole corpus.

    ``scope`` is 'book' or 'corpus'. ``n_tokens`` is exact, and ``n_terms`` has a relative error of about 1%.
    """
    return estimates.estimate_vocabulary_size(
        inputs.load_tokenized_sentences(spark, data_dir)
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that occur in about 0.2% of sentences or more, without counting the full vocabulary.

    There are no false negatives, and terms below 0.1% are never returned. The error in ``df_estimate`` is less than
    0.1% of the sentence count.
    """
    return estimates.estimate_frequent_terms(
        inputs.load_tokenized_sentences(spark, data_dir)
    )


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of text length and of sentence, token and review counts, to tune length limits and the cap.

    Returns the value count ``n`` and the ``estimate`` for each ``measure`` and ``pct``. The estimate comes from an
    integer histogram, so it is actually exact.
    """
    return estimates.length_quantiles(
        inputs.reviews(spark, data_dir), inputs.stop_words(spark, data_dir)
    )


APPROX_LENGTH_QUANTILES_SQL = f"""
WITH {SAMPLING_CTES}, {CORPUS_CTES},
measured AS (
    SELECT 'text_length' AS measure, text_length::BIGINT AS value FROM cleaned
    UNION ALL SELECT 'sentences_per_review', count(*) FROM sentences GROUP BY review_id
    UNION ALL SELECT 'tokens_per_sentence', len(tokens) FROM tokenized
    UNION ALL SELECT 'reviews_per_book', n_reviews FROM books),
ordered AS (SELECT measure, count(*) AS n, list(value ORDER BY value) AS ascending FROM measured GROUP BY measure)
SELECT measure, pct, n, ascending[(pct * n + 99) // 100] AS estimate
FROM ordered, unnest([1, 5, 25, 50, 75, 95, 99]) percents(pct)
"""


def approx_similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of books with similar review content, such as editions and sequels.

    Returns all pairs whose ``book_level_tfidf`` vectors have a cosine ``similarity`` of at least 0.5. The search
    prunes by upper bounds, so there are no false negatives.
    """
    return find_similar_books(
        book_level_tfidf(inputs.load_tokenized_sentences(spark, data_dir))
    )


APPROX_SIMILAR_BOOKS_SQL = f"""
WITH unit AS (
    SELECT asin, term, tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY asin)) AS weight
    FROM ({BOOK_LEVEL_TFIDF_SQL}) WHERE tfidf > 0)
SELECT a.asin AS asin_a, b.asin AS asin_b, sum(a.weight * b.weight) AS similarity
FROM unit a JOIN unit b USING (term) WHERE a.asin < b.asin GROUP BY ALL HAVING round(similarity, 9) >= 0.5
"""
