"""Extractive review and book summaries, and their quality metrics."""

from pyspark.sql import DataFrame, SparkSession

from shelftalk.plans import inputs
from shelftalk.plans.shared_sql import CORPUS_CTES, tokenize_sql
from shelftalk.summaries import aspects, centroid, greedy, quality, theme, weighted


def review_key_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-scoring sentence in each review.

    A sentence's ``score`` is the sum of its TF-IDF values, which favours rare terms. Ties are broken by earliest
    position.
    """
    return weighted.key_sentences(
        inputs.corpus(spark, data_dir, "asin", keep_text=True)
    ).drop("lead")


REVIEW_KEY_SENTENCE_SQL = f"""
WITH {CORPUS_CTES}
SELECT review_id, asin, pos, sentence, score FROM vectors
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY round(score, 9) DESC, pos) = 1
"""


def book_summary_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five sentences closest to each book's centroid.

    ``similarity`` is the cosine similarity between a sentence and the mean of the book's sentence vectors. Duplicate
    sentences all contribute to the centroid, but only the first occurrence can be selected.
    """
    return centroid.centroid_summary(
        inputs.corpus(spark, data_dir, "asin", keep_text=True)
    ).drop("tfidf_vector")


BOOK_SUMMARY_CENTROID_SQL = f"""
WITH {CORPUS_CTES},
centres AS (SELECT asin, term, sum(tfidf) AS weight FROM scores GROUP BY ALL),
centre_norms AS (SELECT asin, sqrt(sum(weight * weight)) AS centre_norm FROM centres GROUP BY ALL),
dots AS (SELECT review_id, pos, sum(tfidf * weight) AS dot FROM scores JOIN centres USING (asin, term) GROUP BY ALL),
candidates AS (
    SELECT *, coalesce(dot / nullif(norm * centre_norm, 0), 0) AS similarity
    FROM vectors JOIN dots USING (review_id, pos) JOIN centre_norms USING (asin)
    QUALIFY row_number() OVER (PARTITION BY asin, sentence ORDER BY review_id, pos) = 1)
SELECT asin, row_number() OVER (PARTITION BY asin ORDER BY round(similarity, 9) DESC, review_id, pos)::INTEGER AS rank,
       review_id, pos, sentence, similarity
FROM candidates QUALIFY rank <= 5
"""


def book_summary_pros_cons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a contrastive summary of three positive and three negative sentences per book.

    ``side`` is 'pro' for reviews with 4 or 5 stars and 'con' for those with 1 or 2. Sentences are ranked by cosine
    similarity to their ``own`` side's centroid minus similarity to the ``other`` side's centroid.
    """
    return centroid.pros_and_cons(
        inputs.corpus(spark, data_dir, "asin", "rating", keep_text=True)
    )


BOOK_SUMMARY_PROS_CONS_SQL = f"""
WITH {CORPUS_CTES},
sides AS (SELECT review_id, if(rating > 3, 'pro', 'con') AS side FROM reviews WHERE rating IN (1, 2, 4, 5)),
sided AS (SELECT * FROM scores JOIN sides USING (review_id)),
centres AS (
    SELECT asin, side AS centre_side, term,
           sum(tfidf) / nullif(sqrt(sum(sum(tfidf) ** 2) OVER (PARTITION BY asin, side)), 0) AS weight
    FROM sided GROUP BY asin, side, term),
dots AS (
    SELECT review_id, pos, side, sum(tfidf * weight) FILTER (side = centre_side) AS own_dot,
           sum(tfidf * weight) FILTER (side <> centre_side) AS other_dot
    FROM sided JOIN centres USING (asin, term) GROUP BY ALL),
candidates AS (
    SELECT *, coalesce(own_dot / nullif(norm, 0), 0) AS own, coalesce(other_dot / nullif(norm, 0), 0) AS other
    FROM vectors JOIN dots USING (review_id, pos)
    QUALIFY row_number() OVER (PARTITION BY asin, side, sentence ORDER BY review_id, pos) = 1)
SELECT asin, side,
       row_number() OVER (PARTITION BY asin, side ORDER BY round(own - other, 9) DESC, review_id, pos)::INTEGER AS rank,
       review_id, pos, sentence, own, other
FROM candidates QUALIFY rank <= 3
"""


def representative_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each book, return the review most similar to its other reviews.

    Each review is compared with the sum of the other review vectors (leave-one-out), so long reviews do not benefit
    from self-similarity. A book needs at least two reviews with tokens to be included.
    """
    return centroid.representative_reviews(inputs.corpus(spark, data_dir, "asin"))


REPRESENTATIVE_REVIEW_SQL = f"""
WITH {CORPUS_CTES},
own AS (SELECT asin, review_id, term, sum(tfidf) AS own FROM scores WHERE asin IS NOT NULL GROUP BY ALL),
centres AS (SELECT asin, term, sum(own) AS total FROM own GROUP BY ALL),
squares AS (SELECT asin, sum(total * total) AS square FROM centres GROUP BY ALL),
rated AS (
    SELECT asin, review_id, coalesce(
        sum(own.own * (total - own.own))
        / nullif(sqrt(sum(own.own ** 2) * greatest(max(square) + sum((total - own.own) ** 2 - total ** 2), 0)), 0),
        0) AS similarity
    FROM own JOIN centres USING (asin, term) JOIN squares USING (asin) GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY asin) AS n_reviews FROM rated
QUALIFY n_reviews >= 2 AND row_number() OVER (PARTITION BY asin ORDER BY round(similarity, 9) DESC, review_id) = 1
"""


def summary_title_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each review's highest-scoring sentence and lead sentence by token overlap with its title.

    Titles are the only human-written reference summaries available. The result has the mean precision, recall and F1
    for each ``method`` ('key' and 'lead').
    """
    corpus = inputs.corpus(spark, data_dir, "asin", keep_text=True)
    return quality.title_overlap(corpus, inputs.reviews(spark, data_dir))


SUMMARY_TITLE_OVERLAP_SQL = f"""
WITH {CORPUS_CTES},
titles AS (SELECT review_id, {tokenize_sql("title")} AS words FROM reviews, stop_list),
title_terms AS (SELECT review_id, term, count(*) AS m FROM (SELECT *, unnest(words) AS term FROM titles) GROUP BY ALL),
picks AS (
    SELECT 'key' AS method, review_id, first(pos ORDER BY round(score, 9) DESC, pos) AS pos FROM vectors GROUP BY ALL
    UNION ALL SELECT 'lead', review_id, min(pos) FROM vectors GROUP BY ALL),
compared AS (
    SELECT method, review_id, sum(least(n, coalesce(m, 0))) / sum(n) AS p,
           sum(least(n, coalesce(m, 0))) / max(len(words)) AS r
    FROM picks JOIN frequencies USING (review_id, pos) JOIN titles USING (review_id)
    LEFT JOIN title_terms USING (review_id, term) WHERE len(words) > 0 GROUP BY ALL)
SELECT method, count(review_id) AS n_reviews, avg(p) AS avg_precision, avg(r) AS avg_recall,
       avg(CASE WHEN p = 0 THEN 0 ELSE 2 * p * r / (p + r) END) AS avg_f1
FROM unnest(['key', 'lead']) methods(method) LEFT JOIN compared USING (method) GROUP BY method
"""


def summary_term_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term coverage and compression ratio of each book's five-sentence centroid summary.

    ``n_covered`` counts how many of the book's ``n_terms`` appear in the summary, and ``weight_covered`` is their
    fraction of its total TF-IDF weight. ``length_share`` is the summary's fraction of the book's sentence characters.
    """
    corpus = inputs.corpus(spark, data_dir, "asin", keep_text=True)
    return quality.term_coverage(corpus, centroid.centroid_summary(corpus))


SUMMARY_TERM_COVERAGE_SQL = f"""
WITH {CORPUS_CTES}, picked AS ({BOOK_SUMMARY_CENTROID_SQL}),
terms AS (
    SELECT scores.asin, term, sum(tfidf) AS weight, count(rank) > 0 AS covered
    FROM scores LEFT JOIN picked USING (review_id, pos) GROUP BY ALL),
lengths AS (
    SELECT v.asin, count(*) AS n_sentences, sum(length(picked.sentence)) / sum(length(v.sentence)) AS length_share
    FROM vectors v LEFT JOIN picked USING (review_id, pos) GROUP BY ALL)
SELECT asin, n_sentences, count(*) AS n_terms, count(*) FILTER (covered) AS n_covered,
       sum(weight) FILTER (covered) / nullif(sum(weight), 0) AS weight_covered, length_share
FROM terms JOIN lengths USING (asin) GROUP BY ALL
"""


def book_summary_diverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five representative, non-redundant sentences per book using maximal marginal relevance (MMR).

    Each step maximizes 0.7 times the ``similarity`` to the book's centroid minus 0.3 times the highest cosine
    similarity to an already selected sentence. ``rank`` is the selection order.
    """
    return greedy.diverse_summary(
        inputs.corpus(spark, data_dir, "asin", keep_text=True)
    )


def book_summary_budgeted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select sentences to maximize weighted term coverage within a 500-character budget per book.

    Intended for fixed-size displays. Each step selects the sentence that fits the remaining budget and has the highest
    marginal ``gain``: the total book-level weight of its terms that are not yet covered.
    """
    return greedy.budgeted_summary(
        inputs.corpus(spark, data_dir, "asin", keep_text=True)
    )


def book_main_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sentence's weight in its book's dominant latent theme.

    The theme is the leading SVD component of the book's sentence-term matrix: ``strength`` is the singular value and
    ``weight`` is the sentence's entry in the left singular vector. A latent semantic analysis (LSA) summary selects
    the highest-weighted sentences.
    """
    return theme.compute_main_theme(inputs.corpus(spark, data_dir, "asin"))


def book_summary_by_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each book's sentences into up to five aspects and return the most representative sentence for each.

    ``terms`` labels the aspect, ``n_sentences`` and ``share`` give its size, and ``similarity`` is the cosine
    similarity between the sentence and the aspect's centroid.
    """
    return aspects.aspect_summary(
        inputs.corpus(spark, data_dir, "asin", keep_text=True)
    )
