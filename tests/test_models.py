"""Tests for the trained models, evaluated on held-out reviews or synthetic texts with known structure."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from shelftalk.models.features import term_features
from shelftalk.models.topics import _compute_expected_counts, fit_topics
from shelftalk.sources.tables import read_table
from tests import brute_force, made_up


def area_under_curve(rows) -> float:
    held_out = [row for row in rows if row.held_out]
    pos_scores, neg_scores = (
        np.array([row[-1] for row in held_out if row.label == label])
        for label in (1, 0)
    )
    return (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2


def read_quality_metrics(model_dir) -> dict:
    return json.loads((model_dir / "quality.json").read_text())


def test_fit_topics_recovers_ground_truth_topics(spark):
    texts = [
        (f"book{topic}", text)
        for topic, text in made_up.generate_topic_texts(n_subjects=3, n_texts=150)
    ]
    texts += [(None, texts[0][1]), ("no tokens", "a b c d e f g")]
    reviews_df = spark.createDataFrame(texts, "asin string, text string")
    rows = fit_topics(reviews_df, (), n_topics=6, n_buckets=2**10).books.collect()
    for topic in range(3):
        mixture = [row for row in rows if row.asin == f"book{topic}"]
        assert sum(row.share for row in mixture) == pytest.approx(1)
        assert (
            sum(
                row.share
                for row in mixture
                if {made_up.get_word_topic(term) for term in row.terms[:4]} == {topic}
            )
            > 0.8
        )
    assert len(rows) == 3 * 6


def test_top_topic_terms_can_share_a_hash_bucket(spark):
    texts = [
        ("book", text)
        for _, text in made_up.generate_topic_texts(n_subjects=3, n_texts=30)
    ]
    topics = fit_topics(
        spark.createDataFrame(texts, "asin string, text string"),
        (),
        n_topics=2,
        n_buckets=4,
    )
    assert [len(set(terms)) for terms in topics.terms] == [10, 10]


def test_term_features_sums_weights_on_hash_collision(spark):
    rows = [
        (1, "one", 4.0),
        (1, "one", 9.0),
        (1, "two", 1.0),
        (1, "six", 16.0),
        (1, "ten", 25.0),
        (2, None, None),
    ]
    scores_df = spark.createDataFrame(rows, "review_id long, term string, tfidf double")
    expected = np.zeros(2)
    for term, index in (
        scores_df.dropna()
        .selectExpr("term", "pmod(hash(term), 2)")
        .distinct()
        .collect()
    ):
        expected[index] += {"one": 3, "two": 1, "six": 4, "ten": 5}[term]
    vector, zero_vector = (
        row.features.toArray()
        for row in sorted(term_features(scores_df, ["review_id"], 2).collect())
    )
    assert expected.all() and vector == pytest.approx(brute_force.unit(expected))
    assert zero_vector.tolist() == [0, 0]


def test_expected_counts_are_preaggregated_per_task_across_arrow_batches(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 10})
    reviews_df = spark.range(0, 200, 1, 1).select(
        F.expr("sequence(0, int(id % 4)) AS buckets")
    )
    captured_dfs = []
    group_by = type(reviews_df).groupBy
    monkeypatch.setattr(
        type(reviews_df),
        "groupBy",
        lambda df, key: captured_dfs.append(df) or group_by(df, key),
    )
    totals = (
        _compute_expected_counts(reviews_df, np.ones((2, 4)), "buckets", "int")
        .orderBy("key")
        .collect()
    )
    assert np.array([row.counts for row in totals]) == pytest.approx(
        np.outer([100, 75, 50, 25], [1, 1])
    )
    assert captured_dfs[0].count() == 4
