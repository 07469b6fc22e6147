"""Tests for review capping and book sampling, using inputs small enough to verify by hand."""

import hashlib

import pytest

from shelftalk.operators import sampling
from shelftalk.operators.sampling import SamplingRules
from shelftalk.sources import schemas
from shelftalk.sources.tables import read_table
from tests.made_up import make_review


def make_reviews_df(spark, rows):
    return spark.createDataFrame(rows, f"review_id bigint, {schemas.RAW_REVIEW}")


def ids(reviews_df) -> list[int]:
    return sorted(row.review_id for row in reviews_df.select("review_id").collect())


def test_valid_reviews_drops_invalid_rows_and_normalizes_votes(spark):
    rows = [
        make_review(1, "", "\t", helpful_vote=-4),
        make_review(2, "A", " x ", helpful_vote=2**31),
        make_review(3, "A", "x"),
        make_review(4, "A", "   "),
        make_review(5, "A", None),
        make_review(6, None, "x"),
    ]
    valid_df = sampling.valid_reviews(make_reviews_df(spark, rows)).select(
        "review_id", "reviewText", "helpful_up", "helpful_total"
    )
    assert valid_df.collect() == [(1, "\t", -4, -4), (2, " x ", 0, 0), (3, "x", 0, 0)]


@pytest.mark.parametrize(
    ("min_reviews", "cap", "kept"),
    [(3, 3, [1, 2, 4]), (2, 2, [1, 4, 5, 6]), (4, 1, [4]), (6, 9, [])],
)
def test_keeps_most_helpful_reviews_of_books_meeting_min_reviews(
    spark, min_reviews, cap, kept
):
    rows = [
        make_review(i, "A", "x", helpful_vote=votes)
        for i, votes in enumerate([-1, None, 0, 0, 9])
    ]
    rows += [
        make_review(5, "B", "x"),
        make_review(6, "B", "x"),
        make_review(7, "B", " "),
    ]
    assert (
        ids(
            sampling.cap_reviews(
                make_reviews_df(spark, rows), SamplingRules(min_reviews, cap)
            )
        )
        == kept
    )


@pytest.mark.parametrize(
    ("target", "n_books", "n_reviews"), [(0, 0, 0), (3, 1, 3), (4, 2, 5), (100, 3, 9)]
)
def test_samples_whole_books_until_target_is_reached(spark, target, n_books, n_reviews):
    sample_order = sorted(
        "ABC", key=lambda asin: hashlib.md5(f"7:{asin}".encode()).hexdigest()
    )
    asins = (
        [sample_order[0]] * 3
        + [sample_order[1]] * 2
        + [sample_order[2]] * 6
        + ["too small"]
    )
    rules = SamplingRules(min_reviews=2, cap=4, target=target, seed=7)
    raw_df = make_reviews_df(
        spark, [make_review(i, asin, "x") for i, asin in enumerate(asins)]
    )
    sample = sampling.draw_book_sample(raw_df, rules)
    assert ids(sample.reviews(raw_df)) == list(range(n_reviews))
    assert sample.counts.collect() == [(12, 12, 3, 11, 9, n_books, n_reviews)]


@pytest.mark.usefixtures("tight_limits")
def test_sample_is_independent_of_partitioning(spark, data_dir):
    reviews_df = read_table(spark, data_dir, "reviews")
    rules = SamplingRules(target=1500)
    baseline_ids, repartitioned_ids = (
        ids(sampling.sample_books(reviews_df.repartition(n), rules)) for n in (1, 17)
    )
    assert baseline_ids == repartitioned_ids
    assert rules.target <= len(baseline_ids) < rules.target + rules.cap
    assert set(baseline_ids) < set(ids(sampling.cap_reviews(reviews_df)))


def test_rejects_invalid_sampling_rules():
    with pytest.raises(ValueError, match="at least 1"):
        SamplingRules(cap=0)
