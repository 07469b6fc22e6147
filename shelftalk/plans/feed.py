"""Incremental updates to stored tables from the change feed of new and updated reviews.

Each query stores its tables in ``output_dir``. Rerunning it on the same directory applies only new changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.incremental.derived import CappedCorpus, DerivedTable, TermStatistics
from shelftalk.incremental.review_store import ReviewStore, split_by_arrival_time
from shelftalk.plans import inputs
from shelftalk.plans.shared_sql import (
    CORPUS_CTES,
    SAMPLING_CTES,
    cleaning_ctes,
    sampling_ctes,
    scoring_ctes,
)
from shelftalk.sources.scratch import scratch_path
from shelftalk.sources.tables import read_table

_EXPORT_VERSION = 0


def _create_store_from_export(
    spark: SparkSession, data_dir: str, folder: str
) -> ReviewStore:
    store = ReviewStore(spark, folder)
    store.load_export(inputs.reviews(spark, data_dir))
    return store


def _apply_feed(spark: SparkSession, data_dir: str, derived: DerivedTable) -> None:
    derived.refresh()
    derived.source.merge(read_table(spark, data_dir, "review_feed"))
    derived.refresh()


def upsert_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Upsert the feed into the review store in batches and return the resulting reviews.

    The latest message for a review replaces the entire record and supplies its ``delivery_id``. Messages missing
    ``review_id`` or ``changed_at`` are quarantined.
    """
    store = _create_store_from_export(
        spark, data_dir, output_dir or scratch_path(spark, "store")
    )
    for batch in split_by_arrival_time(
        read_table(spark, data_dir, "review_feed"), n_batches
    ):
        store.merge(batch)
    return store.reviews.read().select(
        "review_id", "asin", "rating", "title", "text", "helpful_vote", "delivery_id"
    )


UPSERT_REVIEWS_SQL = """
WITH winners AS (
    SELECT * FROM review_feed WHERE review_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, delivery_id DESC) = 1)
SELECT review_id, asin, rating, title, text, helpful_vote, delivery_id FROM winners
UNION ALL
SELECT review_id, asin, rating, title, text, helpful_vote, NULL FROM reviews ANTI JOIN winners USING (review_id)
"""


def merge_term_idf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the stored term statistics before and after applying the feed. Only changed texts are retokenized.

    Each term still in use has ``df_before`` (0 for new terms), plus ``df`` and ``idf`` values that match a full
    recomputation.
    """
    store_dir = output_dir or scratch_path(spark, "store")
    store = _create_store_from_export(spark, data_dir, store_dir)
    statistics = TermStatistics(
        store, f"{store_dir}/term_statistics", inputs.stop_words(spark, data_dir)
    )
    _apply_feed(spark, data_dir, statistics)
    before = statistics.table.read(_EXPORT_VERSION).withColumnRenamed("df", "df_before")
    joined = statistics.vocabulary().terms().join(before, "term", "left")
    return joined.select(
        "term", F.coalesce("df_before", F.lit(0)).alias("df_before"), "df", "idf"
    )


MERGE_TERM_IDF_SQL = f"""
WITH earlier AS (WITH {CORPUS_CTES} SELECT term, df AS df_before FROM vocabulary),
later AS (WITH merged AS ({UPSERT_REVIEWS_SQL}), {cleaning_ctes("merged")}, {scoring_ctes()} SELECT * FROM vocabulary)
SELECT term, coalesce(df_before, 0) AS df_before, df, idf FROM later LEFT JOIN earlier USING (term)
"""


def refresh_capped_books(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the reviews the feed adds to or removes from the stored capped corpus. Only affected books are reranked.

    ``change`` is 'added' or 'removed'. A book that crosses the minimum review count is added or removed as a whole,
    and a review previously excluded by the cap can be added back.
    """
    store_dir = output_dir or scratch_path(spark, "store")
    capped = CappedCorpus(
        _create_store_from_export(spark, data_dir, store_dir), f"{store_dir}/capped"
    )
    _apply_feed(spark, data_dir, capped)
    return capped.moves_since(_EXPORT_VERSION)


REFRESH_CAPPED_BOOKS_SQL = f"""
WITH earlier AS (WITH {SAMPLING_CTES} SELECT asin, review_id FROM capped),
later AS (WITH merged AS ({UPSERT_REVIEWS_SQL}), {sampling_ctes("merged")} SELECT asin, review_id FROM capped)
SELECT *, 'added' AS change FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
"""
