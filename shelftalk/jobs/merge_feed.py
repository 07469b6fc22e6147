"""Upsert a batch of feed messages into the review store, and refresh its derived tables."""

from pyspark.sql import SparkSession

from shelftalk.incremental.derived import CappedCorpus, TermStatistics
from shelftalk.incremental.review_store import ReviewStore
from shelftalk.sources import schemas
from shelftalk.sources.files import read_parquet
from shelftalk.sources.scratch import scratch_scope
from shelftalk.sources.stop_words import load_stop_words


@scratch_scope()
def run(
    spark: SparkSession,
    export_path: str,
    feed_path: str,
    store_path: str,
    stop_words_path: str | None = None,
) -> dict[str, int]:
    """Merge the Parquet messages at ``feed_path`` and return the store's latest version and changed review count.

    The export is read only on the first run, to initialize the store. Later runs must use the same stop words, since
    term statistics are updated incrementally. The job is idempotent, so it is safe to rerun or restart.
    """
    store = ReviewStore(spark, store_path)
    store.load_export(read_parquet(spark, export_path, schemas.REVIEW))
    previous_version = store.reviews.latest_version()
    store.merge(read_parquet(spark, feed_path, schemas.FEED_MESSAGE))
    TermStatistics(
        store, f"{store_path}/term_statistics", load_stop_words(spark, stop_words_path)
    ).refresh()
    CappedCorpus(store, f"{store_path}/capped").refresh()
    return {
        "version": store.reviews.latest_version(),
        "changed_reviews": store.reviews.changes(previous_version).count(),
    }
