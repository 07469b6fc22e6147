"""TF-IDF over all reviews, from term frequencies to sentence vectors."""

from pyspark.sql import DataFrame, SparkSession

from shelftalk.functions import weights
from shelftalk.operators import profiles, tfidf
from shelftalk.operators.preprocessing import tokenized_sentences
from shelftalk.operators.vocabulary import Vocabulary, document_frequencies
from shelftalk.plans import inputs
from shelftalk.plans.shared_sql import CORPUS_CTES, EMPTY_STOP_LINES_SQL, scoring_ctes
from shelftalk.sources import files
from shelftalk.sources.scratch import scratch_path
from shelftalk.sources.stop_words import load_stop_words
from shelftalk.sources.tables import read_spread


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and relative frequency of each term in each sentence.

    The result has one row per sentence and ``term``. Stop words and short words are removed before normalization, so
    ``tf`` sums to 1 within each sentence.
    """
    return tfidf.term_frequency_rows(
        inputs.load_tokenized_sentences(spark, data_dir)
    ).select("review_id", "pos", "term", "n", "tf")


TERM_FREQUENCY_SQL = (
    f"WITH {CORPUS_CTES} SELECT review_id, pos, term, n, tf FROM frequencies"
)


def term_frequency_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence's term frequencies as a map column, which is empty for sentences with no tokens."""
    tf_map_col = weights.term_frequency_map("tokens")
    return inputs.load_tokenized_sentences(spark, data_dir).select(
        "review_id", "pos", tf_map_col.alias("tf")
    )


def term_idf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each term's sentence-level document frequency and IDF.

    If ``output_dir`` is set, the vocabulary is saved there for stream scoring. ``idf`` is ln((N + 1) / (df + 1)),
    where N includes sentences with no tokens. No minimum or maximum document frequency filter is applied.
    """
    stop_words = inputs.stop_words(spark, data_dir)
    tokenized_df = tokenized_sentences(inputs.reviews(spark, data_dir), stop_words)
    vocabulary = Vocabulary(document_frequencies(tokenized_df), stop_words)
    if output_dir:
        vocabulary.save(output_dir)
    return vocabulary.terms()


TERM_IDF_SQL = f"WITH {CORPUS_CTES} SELECT * FROM vocabulary"


def tfidf_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the TF-IDF score of each term in each sentence.

    The result is a flat table keyed by ``review_id``, ``pos`` and ``term``. This is the cheapest output format because
    the scores are never aggregated into vectors.
    """
    return (
        inputs.corpus(spark, data_dir, "asin")
        .scores()
        .select("review_id", "pos", "term", "asin", "tfidf")
    )


TFIDF_SCORES_SQL = f"WITH {CORPUS_CTES} SELECT * FROM scores"


def sentence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sentence that has at least one token, with its ``asin`` and sparse TF-IDF vector.

    ``tfidf_vector`` is an array of ``(term, tfidf)`` in ascending term order. It is not normalized and retains zeros.
    """
    return inputs.corpus(spark, data_dir, "asin", keep_text=True).vectors()


SENTENCE_VECTORS_SQL = f"WITH {CORPUS_CTES} SELECT review_id, pos, asin, sentence, tfidf_vector FROM vectors"


def indexed_unit_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return L2-normalized sentence vectors as term indices and weights.

    The indexed vocabulary is written to ``output_dir``, or to a scratch path by default. Terms are indexed from 0 by
    descending document frequency. ``indices`` is sorted ascending and aligned with ``weights``, ready for building a
    sparse matrix.
    """
    vocabulary_dir = output_dir or scratch_path(spark, "vocabulary")
    corpus = inputs.corpus(spark, data_dir)
    term_index_df = corpus.vocabulary.numbered()
    files.write_parquet(term_index_df, vocabulary_dir)
    return tfidf.build_indexed_unit_vectors(
        corpus, files.read_parquet(spark, vocabulary_dir, term_index_df.schema)
    )


INDEXED_UNIT_VECTORS_SQL = f"""
WITH {CORPUS_CTES}, numbered AS (SELECT term, row_number() OVER (ORDER BY df DESC, term) - 1 AS number FROM vocabulary)
SELECT review_id, pos, list(number ORDER BY number) AS indices,
       list(coalesce(tfidf / nullif(norm, 0), 0) ORDER BY number) AS weights
FROM scores JOIN numbered USING (term) JOIN vectors USING (review_id, pos) GROUP BY ALL
"""


def book_level_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF with each book's reviews as one document, to identify its distinctive terms.

    The result has one row per book and ``term``, with the occurrence count ``n`` and ``tfidf``. IDF is computed over
    books rather than sentences. The per-book review minimum and cap are not applied.
    """
    return tfidf.book_level_tfidf(
        inputs.load_tokenized_sentences(spark, data_dir)
    ).drop("n_books")


BOOK_LEVEL_TFIDF_SQL = f"""
WITH {CORPUS_CTES}, counted AS (SELECT asin, term, count(*) AS n FROM occurrences WHERE asin IS NOT NULL GROUP BY ALL)
SELECT asin, term, n, n / sum(n) OVER (PARTITION BY asin)
       * ln(((SELECT count(DISTINCT asin) FROM counted) + 1) / (count(*) OVER (PARTITION BY term) + 1)) AS tfidf
FROM counted
"""


def tfidf_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of vectorization stage counts and sentence, review and book size statistics.

    These are the metrics reported by the vectorization job. Mean, min and max exclude sentences with no tokens.
    """
    return profiles.tfidf_profile(inputs.corpus(spark, data_dir, "asin"))


TFIDF_PROFILE_SQL = f"""
WITH {CORPUS_CTES},
per_review AS (SELECT asin, count(*) AS n FROM tokenized GROUP BY review_id, asin),
per_book AS (SELECT count(*) AS n FROM per_review GROUP BY asin)
SELECT (SELECT count(*) FROM kept) AS total_reviews, (SELECT count(*) FROM sentences) AS total_sentences,
       (SELECT count(*) FROM tokenized) AS scored_sentences, (SELECT count(*) FROM vocabulary) AS vocabulary_size,
       (SELECT count(*) FROM per_book) AS total_books, *
FROM (SELECT avg(n) AS avg_tokens, min(n) AS min_tokens, max(n) AS max_tokens
      FROM (SELECT len(tokens)::INTEGER AS n FROM tokenized)),
     (SELECT avg(n) AS avg_sentences, min(n) AS min_sentences, max(n) AS max_sentences FROM per_review),
     (SELECT avg(n) AS avg_reviews, min(n) AS min_reviews, max(n) AS max_reviews FROM per_book)
"""


def tfidf_without_stop_list(
    spark: SparkSession, data_dir: str, stop_words_path: str | None = None
) -> DataFrame:
    """Compute sentence-level TF-IDF for the long texts in ``documents``, without cleaning or length filtering.

    This table has no stop-word list, so by default the query warns that it cannot read one and continues without it.
    """
    stop_words = load_stop_words(
        spark, stop_words_path or f"{data_dir}/documents_stop_words.txt"
    )
    corpus = tfidf.Corpus(
        read_spread(spark, data_dir, "documents"),
        stop_words,
        ["doc_id"],
        keep_text=False,
    )
    return corpus.scores().select("doc_id", "pos", "term", "tfidf")


TFIDF_WITHOUT_STOP_LIST_SQL = f"""
WITH texts AS (SELECT doc_id AS review_id, '' AS asin, text FROM documents), {scoring_ctes("texts", EMPTY_STOP_LINES_SQL)}
SELECT review_id AS doc_id, pos, term, tfidf FROM scores
"""
