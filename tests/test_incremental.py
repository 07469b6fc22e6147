"""Tests for the review store and its derived tables with out-of-order, replayed or interrupted feed batches."""

import pytest

from shelftalk.incremental.derived import CappedCorpus, TermStatistics
from shelftalk.incremental.review_store import ReviewStore, split_by_arrival_time
from shelftalk.operators.preprocessing import tokenized_sentences
from shelftalk.operators.sampling import cap_reviews
from shelftalk.operators.vocabulary import document_frequencies
from shelftalk.plans import feed as feed_plans
from shelftalk.sources.tables import read_table
from tests import brute_force
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import STOP_WORDS


@pytest.fixture
def store(spark, odd_dir, tmp_path):
    review_store = ReviewStore(spark, f"{tmp_path}/store")
    review_store.load_export(read_table(spark, odd_dir, "reviews"))
    return review_store


@pytest.fixture
def batches(spark, odd_dir):
    return split_by_arrival_time(read_table(spark, odd_dir, "review_feed"), 8)


def test_batches_contain_each_message_exactly_once(odd_dir, batches):
    delivery_ids = [
        row.delivery_id
        for batch in batches
        for row in batch.select("delivery_id").collect()
    ]
    assert sorted(delivery_ids) == sorted(
        row["delivery_id"] for row in brute_force.table(odd_dir, "review_feed")
    )


def test_merge_handles_out_of_order_and_replayed_batches(odd_dir, store, batches):
    for batch in [*reversed(batches), batches[0], batches[-1]]:
        store.merge(batch)
    merged_df = store.reviews.read().select(
        "review_id", "asin", "rating", "title", "text", "helpful_vote", "delivery_id"
    )
    assert_matches_sql(merged_df, feed_plans.UPSERT_REVIEWS_SQL, odd_dir)

    messages = brute_force.table(odd_dir, "review_feed")
    invalid_ids = {
        row["delivery_id"]
        for row in messages
        if row["review_id"] is None or row["changed_at"] is None
    }
    assert sorted(
        row.delivery_id for row in store.quarantine.read().collect()
    ) == sorted(invalid_ids)


def test_replayed_batch_writes_no_files(spark, odd_dir, store, tmp_path):
    feed_df = read_table(spark, odd_dir, "review_feed")
    store.merge(feed_df)
    paths_before_replay = sorted(tmp_path.rglob("*"))
    assert store.reviews.changes(0).count() > 0 and store.quarantine.read().count() > 0
    store.merge(feed_df)
    assert sorted(tmp_path.rglob("*")) == paths_before_replay


def test_incremental_refresh_of_derived_tables_matches_full_rebuild(
    store, batches, tmp_path
):
    term_stats = TermStatistics(store, f"{tmp_path}/terms", STOP_WORDS)
    corpus = CappedCorpus(store, f"{tmp_path}/capped")
    for batch_group in ([], [batches[0]], [], [batches[-1], batches[1], batches[0]]):
        for batch in batch_group:
            store.merge(batch)
        term_stats.refresh()
        corpus.refresh()
    reviews_df = store.reviews.read()
    rebuilt_df = document_frequencies(tokenized_sentences(reviews_df, STOP_WORDS))
    assert_same_rows(term_stats.table.read().collect(), rebuilt_df.collect())
    assert_same_rows(
        corpus.table.read().collect(),
        cap_reviews(reviews_df).select(corpus.table.read().columns).collect(),
    )


def test_term_statistics_refresh_rejects_changed_stop_words(store, tmp_path):
    TermStatistics(store, f"{tmp_path}/terms", STOP_WORDS).refresh()
    TermStatistics(
        store, f"{tmp_path}/terms", sorted(STOP_WORDS, reverse=True)
    ).refresh()
    with pytest.raises(ValueError, match="other settings"):
        TermStatistics(store, f"{tmp_path}/terms", {"dragon"}).refresh()


@pytest.mark.parametrize(
    "query", [feed_plans.merge_term_idf, feed_plans.refresh_capped_books]
)
def test_rerun_in_same_directory_is_idempotent(spark, odd_dir, tmp_path, query):
    first_result = query(spark, odd_dir, str(tmp_path)).collect()
    assert first_result
    assert_same_rows(query(spark, odd_dir, str(tmp_path)).collect(), first_result)
