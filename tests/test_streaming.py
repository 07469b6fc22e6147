"""Test that each streaming query matches its batch equivalent after a restart and micro-batch replay."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shelftalk.operators import preprocessing, sampling
from shelftalk.plans import scoring
from shelftalk.sources import schemas
from shelftalk.sources.files import read_json, read_parquet
from shelftalk.sources.review_lines import parse_reviews
from shelftalk.sources.tables import read_table
from shelftalk.streaming import appending, arrivals, live_tables
from tests import brute_force, made_up
from tests.comparing import assert_same_rows


@pytest.fixture
def deliver(spark, odd_dir, tmp_path):
    """Return a function that streams a table in three micro-batches, simulating a crash before the second commits."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_input_batch(table: str, batch_id: int) -> None:
        rows = brute_force.table(odd_dir, table)[batch_id::3]
        if table == "review_lines":
            (input_dir / f"{batch_id}.jsonl").write_text(
                "".join(row["raw_line"] + "\n" for row in rows), encoding="utf-8"
            )
        else:
            made_up.write_rows(input_dir / f"{batch_id}.parquet", table, rows)

    def run_with_replay(table: str, start_query) -> None:
        if table == "review_lines":
            stream = arrivals.read_raw_review_stream(
                spark, str(input_dir), files_per_batch=1
            )
        else:
            stream = arrivals.read_parquet_stream(
                spark, str(input_dir), schemas.TABLES[table], files_per_batch=1
            )
        write_input_batch(table, 0)
        write_input_batch(table, 1)
        start_query(stream).awaitTermination()
        # Delete the second batch's commit log entry so Spark replays it even though its output was written.
        [commits_dir] = tmp_path.rglob("commits")
        (commits_dir / "1").unlink()
        (commits_dir / ".1.crc").unlink(missing_ok=True)
        write_input_batch(table, 2)
        restarted_query = start_query(stream)
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]

    return run_with_replay


@pytest.fixture
def raw_reviews(spark, odd_dir):
    return parse_reviews(read_table(spark, odd_dir, "review_lines"))


@pytest.fixture
def deliveries(odd_dir):
    """Return deduplicated feed messages; ``kept`` is the cleaned text, or None if its length is out of range."""
    deduplicated = {
        row["delivery_id"]: row for row in brute_force.table(odd_dir, "review_feed")
    }.values()
    cleaned = ((row, brute_force.clean(row["text"])) for row in deduplicated)
    return [
        {**row, "kept": text if 50 <= len(text) <= 2000 else None}
        for row, text in cleaned
    ]


def test_preprocessing(spark, tmp_path, deliver, raw_reviews):
    output_dir = f"{tmp_path}/out"
    state_dir = f"{tmp_path}/state"
    deliver(
        "review_lines",
        lambda stream: appending.preprocess_stream(stream, output_dir, state_dir),
    )
    expected_df = preprocessing.preprocess(
        raw_reviews.filter(F.isnotnull("asin")).select("asin", "text")
    )
    assert_same_rows(
        read_json(spark, output_dir, schemas.PREPROCESSED_REVIEW).collect(),
        expected_df.collect(),
    )


def test_book_counts(spark, tmp_path, deliver, raw_reviews):
    counts = live_tables.BookCounts(spark, f"{tmp_path}/out")
    assert counts.read().collect() == []
    deliver("review_lines", counts.follow)
    assert_same_rows(
        counts.read().collect(),
        sampling.book_counts(raw_reviews).drop("n_capped").collect(),
    )


@pytest.mark.usefixtures("either_limits")
def test_most_helpful_reviews(spark, odd_dir, tmp_path, deliver):
    rules = sampling.SamplingRules(min_reviews=10, cap=12)
    top_reviews = live_tables.MostHelpfulReviews(spark, f"{tmp_path}/out", rules)
    deliver("reviews", top_reviews.follow)
    reviews_by_book = defaultdict(list)
    for row in sampling.valid_reviews(read_table(spark, odd_dir, "reviews")).collect():
        reviews_by_book[row.asin].append((-row.helpful_up, row.review_id))
    expected = [
        (asin, rank, review_id, -negated_votes, len(rows))
        for asin, rows in reviews_by_book.items()
        if len(rows) >= 10
        for rank, (negated_votes, review_id) in enumerate(sorted(rows)[:12], 1)
    ]
    assert_same_rows(top_reviews.read().collect(), expected)


def test_term_weights(spark, odd_dir, tmp_path, deliver):
    weights = live_tables.TermWeights(spark, f"{tmp_path}/out", made_up.STOP_WORDS)
    deliver("reviews", weights.follow)
    n_sentences = len(brute_force.sentences(odd_dir))
    expected = [
        (row.term, row.df, n_sentences, row.idf)
        for row in scoring.term_idf(spark, odd_dir).collect()
    ]
    assert_same_rows(weights.read().collect(), expected)


@pytest.mark.usefixtures("either_limits")
def test_scores_deliveries_with_saved_vocabulary(
    spark, odd_dir, tmp_path, deliver, deliveries
):
    vocabulary_dir, output_dir, state_dir = (
        f"{tmp_path}/{name}" for name in ("frozen", "out", "state")
    )
    scoring.term_idf(spark, odd_dir, vocabulary_dir)
    deliver(
        "review_feed",
        lambda feed: appending.score_deliveries(
            feed, vocabulary_dir, output_dir, state_dir
        ),
    )

    corpus = brute_force.sentences(odd_dir)
    doc_freq = Counter(term for sentence in corpus for term in sentence.vector)
    expected = []
    for row in deliveries:
        for pos, sentence in enumerate(brute_force.split(row["kept"])):
            tokens = brute_force.tokenize(sentence, made_up.STOP_WORDS)
            for term, n in Counter(tokens).items():
                tfidf = (
                    n / len(tokens) * math.log((len(corpus) + 1) / (doc_freq[term] + 1))
                )
                expected.append(
                    (
                        row["delivery_id"],
                        pos,
                        term,
                        row["review_id"],
                        tfidf,
                        term in doc_freq,
                    )
                )
    assert_same_rows(
        read_parquet(spark, output_dir, appending.DELIVERY_SCORES_SCHEMA).collect(),
        expected,
    )


def test_daily_profile_uses_utc_regardless_of_session_time_zone(
    spark, tmp_path, configure, deliver, deliveries
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    profile = live_tables.DailyProfile(spark, f"{tmp_path}/out")
    deliver("review_feed", profile.follow)
    deliveries_by_day = defaultdict(list)
    for row in deliveries:
        if row["changed_at"]:
            deliveries_by_day[row["changed_at"].date()].append(row)
    expected = []
    for day, rows in deliveries_by_day.items():
        n_late = sum(
            row["received_at"] - row["changed_at"] > timedelta(hours=24) for row in rows
        )
        lengths = [len(row["kept"]) for row in rows if row["kept"]]
        expected.append(
            (day, len(rows), n_late, len(lengths), sum(lengths) / len(lengths))
        )
    assert_same_rows(profile.read().collect(), expected)
