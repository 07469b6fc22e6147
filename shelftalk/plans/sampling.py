"""Book-level sampling stages and reports for tuning them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.operators import sample_reports, sampling
from shelftalk.operators.totals import compute_totals
from shelftalk.plans import inputs
from shelftalk.plans.shared_sql import CORPUS_CTES, SAMPLING_CTES
from shelftalk.sources.scratch import store
from shelftalk.sources.tables import read_table

SWEPT_MINIMUMS = (1, 5, 10, 20, 50)
SWEPT_CAPS = (50, 100, 200, 500)


def valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with a non-null ``asin`` and non-blank text, mapped to the working schema.

    ``reviewText``, ``summary`` and ``overall`` hold the unmodified text, title and rating. Vote counts that are null
    or overflow 32 bits default to 0 in ``helpful_up`` and ``helpful_total``. The blank check considers only spaces,
    not other whitespace.
    """
    valid_df = sampling.valid_reviews(read_table(spark, data_dir, "reviews"))
    return valid_df.select("review_id", "asin", *sampling.WORKING_COLUMNS)


VALID_REVIEWS_SQL = f"""
WITH {SAMPLING_CTES} SELECT review_id, asin, reviewText, summary, overall, helpful_up, helpful_total FROM valid
"""


def book_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's valid review count, sampling eligibility and capped review count.

    Keys are not normalized, so ``asin`` values that differ in case or padding count as different books. ``n_capped``
    is 0 unless the book is ``qualified``.
    """
    return sampling.book_counts(read_table(spark, data_dir, "reviews"))


BOOK_REVIEW_COUNTS_SQL = f"""
WITH {SAMPLING_CTES}
SELECT asin, n_reviews, n_reviews >= 10 AS qualified, if(qualified, least(n_reviews, 200), 0) AS n_capped FROM books
"""


def qualified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid reviews for books that have at least 10, before applying the per-book cap."""
    qualified_df = sampling.qualified_reviews(read_table(spark, data_dir, "reviews"))
    return qualified_df.select("review_id", "asin", "helpful_up", "reviewText")


QUALIFIED_REVIEWS_SQL = f"""
WITH {SAMPLING_CTES} SELECT review_id, asin, helpful_up, reviewText FROM valid JOIN books USING (asin) WHERE n_reviews >= 10
"""


def cap_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 reviews by helpful votes for each book with at least 10 valid reviews.

    The cap prevents a few bestsellers from dominating corpus-wide term weights. Ties are broken by ascending
    ``review_id``.
    """
    capped_df = sampling.cap_reviews(read_table(spark, data_dir, "reviews"))
    return capped_df.select("review_id", "asin", "helpful_up", "reviewText")


CAP_REVIEWS_SQL = (
    f"WITH {SAMPLING_CTES} SELECT review_id, asin, helpful_up, reviewText FROM capped"
)


def select_books_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample books in a seeded random order until they cover half of the capped corpus.

    Each row has the book's capped ``review_count`` and ``reviews_before``, the running total for preceding books. The
    last book is included in full, so the total may exceed the target by less than the cap.
    """
    book_counts_df = store(book_review_counts(spark, data_dir))
    target_count = (
        (compute_totals(book_counts_df, capped=F.sum("n_capped")).capped or 0) + 1
    ) // 2
    return sampling.select_books(
        book_counts_df, replace(sampling.DEFAULT_RULES, target=target_count)
    )


SELECT_BOOKS_TO_TARGET_SQL = f"""
WITH {SAMPLING_CTES} SELECT * FROM drawn WHERE reviews_before < (SELECT ceil(count(*) / 2) FROM capped)
"""


def sampling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of review and book counts after each sampling stage.

    The stages are loading, validation, the minimum review filter, capping, and sampling to the default target. All
    metrics are derived from per-book counts, so no review text is shuffled.
    """
    return sampling.draw_book_sample(read_table(spark, data_dir, "reviews")).counts


SAMPLING_COUNTS_SQL = f"""
WITH {SAMPLING_CTES}
SELECT (SELECT count(*) FROM reviews) AS n_rows, (SELECT count(*) FROM valid) AS n_valid,
       count(*) AS qualified_books, coalesce(sum(n_reviews), 0)::BIGINT AS qualified_reviews,
       (SELECT count(*) FROM capped) AS capped_reviews,
       (SELECT count(DISTINCT asin) FROM sampled) AS sampled_books, (SELECT count(*) FROM sampled) AS sampled_reviews
FROM books WHERE n_reviews >= 10
"""


def sampling_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corpus size and skew for 20 combinations of minimum review count and per-book cap.

    Each (``min_reviews``, ``cap``) row counts qualifying books (``n_books``), books truncated by the cap
    (``books_cut``) and retained reviews (``reviews_kept``). ``largest_share`` is the largest fraction of retained
    reviews that belongs to a single book.
    """
    return sample_reports.threshold_sweep(
        book_review_counts(spark, data_dir), SWEPT_MINIMUMS, SWEPT_CAPS
    )


SAMPLING_THRESHOLD_SWEEP_SQL = f"""
WITH {SAMPLING_CTES},
choices AS (SELECT * FROM unnest([1, 5, 10, 20, 50]) m(min_reviews), unnest([50, 100, 200, 500]) c(cap)),
given AS (
    SELECT *, CASE WHEN asin IS NOT NULL THEN least(n_reviews, cap) END AS n
    FROM choices LEFT JOIN books ON n_reviews >= min_reviews)
SELECT min_reviews, cap, count(n) AS n_books, count(*) FILTER (n_reviews > cap) AS books_cut,
       coalesce(sum(n), 0)::BIGINT AS reviews_kept, max(n) / sum(n) AS largest_share
FROM given GROUP BY ALL
"""


def sample_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how capping and sampling shift the distribution of ratings, votes and text lengths.

    Helpful reviews tend to differ from the rest, and that selection bias carries into summaries. The result has one
    row per ``stage`` (valid, capped, sampled) and ``stars``, which is 0 for a null or invalid rating. ``share`` sums
    to 1 within each stage.
    """
    return sample_reports.rating_bias(read_table(spark, data_dir, "reviews"))


SAMPLE_RATING_BIAS_SQL = f"""
WITH {SAMPLING_CTES},
staged AS (
    SELECT 'valid' AS stage, * FROM valid
    UNION ALL SELECT 'capped', * FROM capped
    UNION ALL SELECT 'sampled', * FROM sampled)
SELECT stage, CASE WHEN rating IN (1, 2, 3, 4, 5) THEN rating::INTEGER ELSE 0 END AS stars, count(*) AS n_reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY stage) AS share,
       avg(helpful_up) AS avg_helpful, avg(length(text)) AS avg_length
FROM staged GROUP BY stage, stars
"""


def book_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each book's capped reviews left after cleaning and tokenization, and flag books below the minimum.

    The minimum is enforced only before cleaning, so a book can reach the summarizer with fewer reviews. ``n_capped``,
    ``n_kept`` and ``n_scored`` are the review counts after each stage.
    """
    capped_df = sampling.cap_reviews(read_table(spark, data_dir, "reviews"))
    return sample_reports.book_attrition(capped_df, inputs.stop_words(spark, data_dir))


BOOK_ATTRITION_SQL = f"""
WITH {SAMPLING_CTES}, {CORPUS_CTES}
SELECT asin, count(*) AS n_capped,
       count(*) FILTER (review_id IN (SELECT review_id FROM kept)) AS n_kept,
       count(*) FILTER (review_id IN (SELECT review_id FROM tokenized)) AS n_scored,
       count(*) FILTER (review_id IN (SELECT review_id FROM tokenized)) < 10 AS below_minimum
FROM capped GROUP BY asin
"""


def sample_idf_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare IDF in the default sample and the full corpus to check whether the sample is large enough.

    The result has one row per corpus term. ``sample_df`` is 0 for terms missing from the sample.
    """
    sampled_reviews_df = sampling.sample_books(read_table(spark, data_dir, "reviews"))
    return sample_reports.idf_drift(
        inputs.reviews(spark, data_dir),
        sampled_reviews_df,
        inputs.stop_words(spark, data_dir),
    )


SAMPLE_IDF_DRIFT_SQL = f"""
WITH {SAMPLING_CTES}, {CORPUS_CTES},
in_sample AS (SELECT term, count(*) AS n FROM frequencies SEMI JOIN sampled USING (review_id) GROUP BY term)
SELECT term, df AS corpus_df, idf AS corpus_idf, coalesce(n, 0) AS sample_df,
       ln(((SELECT count(*) FROM sentences SEMI JOIN sampled USING (review_id)) + 1) / (sample_df + 1)) AS sample_idf
FROM vocabulary LEFT JOIN in_sample USING (term)
"""
