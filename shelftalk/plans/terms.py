"""Term-level analysis of reviews: keywords, key phrases, associations and search."""

from pyspark.sql import DataFrame, SparkSession

from shelftalk.operators import search, term_reports
from shelftalk.operators.preprocessing import preprocess
from shelftalk.plans import inputs
from shelftalk.plans.shared_sql import CORPUS_CTES, tokenize_sql
from shelftalk.sources.tables import read_table
from shelftalk.summaries import weighted


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms per book by mean TF-IDF.

    ``weight`` is averaged over all of the book's sentences that have tokens, and ``n_sentences`` counts those
    containing the term. Ties are broken alphabetically.
    """
    return weighted.book_keywords(inputs.corpus(spark, data_dir, "asin"))


BOOK_KEYWORDS_SQL = f"""
WITH {CORPUS_CTES},
sizes AS (SELECT asin, count(*) AS n FROM tokenized GROUP BY asin),
weighted AS (
    SELECT asin, term, sum(tfidf) / max(n) AS weight, count(*) AS n_sentences
    FROM scores JOIN sizes USING (asin) GROUP BY ALL)
SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY round(weight, 9) DESC, term)::INTEGER AS rank,
       term, weight, n_sentences
FROM weighted QUALIFY rank <= 10
"""


def book_key_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten bigrams per book by distinct review count.

    Bigrams are formed after stop-word removal. Each must appear in at least two reviews, so repetition within a single
    review cannot produce a key phrase. Ties are broken by ``n_uses``.
    """
    preprocessed_df = preprocess(inputs.reviews(spark, data_dir))
    return term_reports.book_key_phrases(
        preprocessed_df, inputs.stop_words(spark, data_dir)
    )


BOOK_KEY_PHRASES_SQL = f"""
WITH {CORPUS_CTES},
used AS (
    SELECT asin, tokens[i] || ' ' || tokens[i + 1] AS phrase, count(DISTINCT review_id) AS n_reviews, count(*) AS n_uses
    FROM (SELECT *, unnest(range(1, len(tokens))) AS i FROM tokenized WHERE asin IS NOT NULL) GROUP BY ALL)
SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY n_reviews DESC, n_uses DESC, phrase)::INTEGER AS rank,
       phrase, n_reviews, n_uses
FROM used WHERE n_reviews >= 2 QUALIFY rank <= 10
"""


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term pairs that co-occur in at least five sentences, with their lift.

    Each pair appears once, with ``term_a`` < ``term_b``. A ``lift`` of 1 is expected for independent terms.
    """
    return term_reports.term_cooccurrence(
        inputs.load_tokenized_sentences(spark, data_dir)
    )


TERM_COOCCURRENCE_SQL = f"""
WITH {CORPUS_CTES}, held AS (SELECT review_id, pos, term, df FROM frequencies JOIN vocabulary USING (term))
SELECT a.term AS term_a, b.term AS term_b, count(*) AS n_sentences,
       count(*) * (SELECT count(*) FROM sentences) / (max(a.df) * max(b.df)) AS lift
FROM held a JOIN held b USING (review_id, pos) WHERE a.term < b.term GROUP BY a.term, b.term HAVING count(*) >= 5
"""


def terms_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each term's relative document frequency in high-rated and low-rated reviews.

    ``df_high`` counts sentences containing the term in reviews with 4 or 5 stars, and ``df_low`` in those with 1 or 2.
    A ``ratio`` above 1 indicates a positive term, and a ``ratio`` below 1 a negative term.
    """
    return term_reports.terms_by_rating(
        inputs.load_tokenized_sentences(spark, data_dir)
    )


TERMS_BY_RATING_SQL = f"""
WITH {CORPUS_CTES},
rated AS (SELECT review_id, rating > 3 AS high FROM reviews WHERE rating IN (1, 2, 4, 5)),
totals AS (
    SELECT count(*) FILTER (high) AS n_high, count(*) FILTER (NOT high) AS n_low
    FROM sentences JOIN rated USING (review_id)),
counted AS (
    SELECT term, count(*) FILTER (high) AS df_high, count(*) FILTER (NOT high) AS df_low
    FROM frequencies JOIN rated USING (review_id) GROUP BY term)
SELECT counted.*, ((df_high + 1) / (n_high + 1)) / ((df_low + 1) / (n_low + 1)) AS ratio FROM counted, totals
"""


def search_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching sentences for each saved search phrase.

    Phrases are TF-IDF weighted like sentences, and matches are ranked by cosine ``similarity``. Ties are broken by
    ``review_id`` and ``pos``. A phrase with only out-of-vocabulary terms returns no rows.
    """
    corpus = inputs.corpus(spark, data_dir, "asin", keep_text=True)
    return search.search_sentences(
        corpus, read_table(spark, data_dir, "search_phrases")
    )


SEARCH_SENTENCES_SQL = f"""
WITH {CORPUS_CTES},
asked AS (
    SELECT phrase_id, term, sum(idf) AS weight
    FROM (SELECT phrase_id, unnest({tokenize_sql("phrase")}) AS term FROM search_phrases, stop_list)
    JOIN vocabulary USING (term) GROUP BY ALL),
asked_norms AS (SELECT phrase_id, sqrt(sum(weight * weight)) AS asked_norm FROM asked GROUP BY ALL),
dots AS (SELECT phrase_id, review_id, pos, sum(weight * tfidf) AS dot FROM asked JOIN scores USING (term) GROUP BY ALL),
matches AS (
    SELECT *, dot / (norm * asked_norm) AS similarity
    FROM dots JOIN asked_norms USING (phrase_id) JOIN vectors USING (review_id, pos) WHERE dot > 0)
SELECT phrase_id,
       row_number() OVER (PARTITION BY phrase_id ORDER BY round(similarity, 9) DESC, review_id, pos)::INTEGER AS rank,
       review_id, pos, asin, sentence, similarity
FROM matches QUALIFY rank <= 10
"""
