"""Review text cleaning, sentence splitting and tokenization, with profiling reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.operators import preprocessing, profiles, term_reports
from shelftalk.plans import inputs
from shelftalk.plans.shared_sql import (
    CLEANING_CTES,
    CORPUS_CTES,
    EMPTY_STOP_LINES_SQL,
    scoring_ctes,
)
from shelftalk.sources import stop_words
from shelftalk.sources.tables import read_table


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip HTML tags, URLs and extra whitespace from each review, and flag whether its length is valid.

    No rows are dropped: ``kept`` marks texts of 50 to 2,000 code points, and null text becomes an empty string.
    """
    return preprocessing.clean_reviews(inputs.reviews(spark, data_dir)).select(
        "review_id",
        F.col("text").alias("text_clean"),
        "text_length",
        preprocessing.DEFAULT_LIMITS.admit(F.col("text_length")).alias("kept"),
    )


CLEAN_TEXT_SQL = f"WITH {CLEANING_CTES} SELECT review_id, text_clean, text_length, is_kept AS kept FROM cleaned"


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split preprocessed reviews into one row per sentence.

    Text is split on whitespace following '.', '!' or '?'. Fragments shorter than ten characters are dropped before the
    zero-based ``pos`` is assigned.
    """
    sentences_df = preprocessing.to_sentences(
        preprocessing.preprocess(inputs.reviews(spark, data_dir))
    )
    return sentences_df.select("review_id", "pos", "asin", "sentence")


SPLIT_SENTENCES_SQL = f"WITH {CORPUS_CTES} SELECT * FROM sentences"


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each sentence, dropping sentences with no tokens.

    Tokens are lowercased sequences of three or more ASCII alphanumeric characters, excluding stop words. Token order
    and duplicates are preserved.
    """
    return (
        inputs.load_tokenized_sentences(spark, data_dir)
        .filter(F.size("tokens") > 0)
        .select("review_id", "pos", "tokens")
    )


TOKENIZE_SENTENCES_SQL = (
    f"WITH {CORPUS_CTES} SELECT review_id, pos, tokens FROM tokenized"
)


def preprocess_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of size, text length and reviews-per-book statistics for the preprocessed corpus.

    Reviews with a null ``asin`` are grouped as one book. These are the metrics reported by the preprocessing job.
    """
    return profiles.preprocess_profile(
        preprocessing.preprocess(inputs.reviews(spark, data_dir))
    )


PREPROCESS_PROFILE_SQL = f"""
WITH {CLEANING_CTES}, books AS (SELECT count(*) AS n FROM kept GROUP BY asin)
SELECT * FROM (
    SELECT count(*) AS total_reviews, avg(text_length) AS avg_text_length,
           min(text_length) AS min_text_length, max(text_length) AS max_text_length FROM kept
), (
    SELECT count(*) AS total_books, avg(n) AS avg_reviews_per_book,
           min(n) AS min_reviews_per_book, max(n) AS max_reviews_per_book FROM books)
"""


def cleaning_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why preprocessing drops reviews and how much markup it removes.

    Each ``outcome`` (null_text, empty, too_short, too_long, kept) has its review count, the number of reviews with
    tags or URLs removed, and character totals before and after cleaning.
    """
    return profiles.cleaning_effects(inputs.reviews(spark, data_dir))


CLEANING_EFFECTS_SQL = f"""
WITH {CLEANING_CTES}
SELECT CASE WHEN text IS NULL THEN 'null_text' WHEN text_length = 0 THEN 'empty' WHEN text_length < 50 THEN 'too_short'
            WHEN text_length > 2000 THEN 'too_long' ELSE 'kept' END AS outcome,
       count(*) AS n_reviews,
       count(*) FILTER (untagged <> text) AS n_with_tags, count(*) FILTER (unlinked <> untagged) AS n_with_links,
       coalesce(sum(length(text)), 0)::BIGINT AS raw_chars, sum(text_length)::BIGINT AS clean_chars
FROM cleaned GROUP BY outcome
"""


def stop_list_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the document frequency of each stop word and of unlisted words in at least 1% of sentences.

    A ``listed`` word with ``n_sentences`` of 0 is unused; an unlisted word with a high ``share`` is a candidate stop
    word.
    """
    stop_words_df = stop_words.normalize_stop_words(
        read_table(spark, data_dir, "stop_word_lines")
    )
    return term_reports.stop_list_review(
        split_sentences(spark, data_dir), stop_words_df
    )


STOP_LIST_REVIEW_SQL = f"""
WITH {CORPUS_CTES},
unfiltered AS (WITH {scoring_ctes(stop_lines=EMPTY_STOP_LINES_SQL)} SELECT term, df FROM vocabulary),
total AS (SELECT count(*) AS n FROM sentences)
SELECT coalesce(word, term) AS word, stop_words.word IS NOT NULL AS listed,
       coalesce(df, 0) AS n_sentences, coalesce(df, 0) / nullif(n, 0) AS share
FROM stop_words FULL JOIN unfiltered ON word = term, total
WHERE stop_words.word IS NOT NULL OR 100 * df >= n
"""
