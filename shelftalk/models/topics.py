"""Topic modeling of reviews, with per-book topic distributions.

The model is latent Dirichlet allocation (LDA), fitted by expectation maximization (Asuncion et al., 2009). Documents
are reviews rather than books, since review length is bounded. Each iteration scans all tokens within their partitions
and shuffles only counts. To allow this, the model hashes terms into a fixed number of buckets; the reported top terms
still distinguish terms that share a bucket.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftalk.functions import text
from shelftalk.functions.evaluation import with_column_once
from shelftalk.functions.weights import round_for_ranking
from shelftalk.models.dense import as_list_array, as_matrix
from shelftalk.operators.grouped import Rows, apply_per_chunk
from shelftalk.operators.ranking import top_k_per_group
from shelftalk.sources.scratch import store

_NUM_TOP_TERMS = 10
# Dirichlet priors, as pseudocounts for the review-topic and topic-bucket distributions.
_REVIEW_PRIOR, _TOPIC_PRIOR = 0.05, 0.01
_ITERATIONS_PER_REVIEW = 8
# Number of reviews whose counts are pre-aggregated in the task's Python worker.
_REVIEWS_PER_CHUNK = 2**16
# Sized so that a batch's likelihoods stay in the CPU cache across all inference iterations.
_TOKENS_PER_BATCH = 2**13


@dataclass(frozen=True)
class Topics:
    """Topic model results. ``terms`` lists the top terms of each topic.

    ``books`` has one ``(asin, topic, share, terms)`` row per book and topic, for books with at least one token.
    Each book's shares sum to 1.
    """

    terms: list[list[str]]
    books: DataFrame


def fit_topics(
    preprocessed: DataFrame,
    stop_words: Collection[str],
    n_topics: int = 12,
    n_buckets: int = 2**17,
    tolerance: float = 0.005,
    seed: int = 42,
) -> Topics:
    """Fit LDA on all reviews, iterating until the per-token log-likelihood improves by less than ``tolerance``."""
    tokens = F.flatten(text.tokens_by_sentence("text", stop_words))
    buckets = F.transform(
        "tokens", lambda token: F.pmod(F.hash(token), F.lit(n_buckets))
    )
    tokenized = with_column_once(preprocessed, "tokens", tokens).filter(
        "size(tokens) > 0"
    )
    reviews = store(tokenized.select("asin", "tokens", buckets.alias("buckets")))
    if reviews.isEmpty():
        schema = "asin string, topic int, share double, terms array<string>"
        return Topics([], reviews.sparkSession.createDataFrame([], schema))

    counts = np.random.default_rng(seed).exponential(size=(n_topics, n_buckets))
    prev_loglik = -np.inf
    loglik = -1e9
    while loglik - prev_loglik >= tolerance:
        bucket_stats = _compute_expected_counts(
            reviews, counts, "buckets", "int"
        ).toArrow()
        counts = np.zeros_like(counts)
        counts[:, bucket_stats["key"].to_numpy()] = as_matrix(bucket_stats["counts"]).T
        prev_loglik = loglik
        loglik = bucket_stats["log_likelihood"].to_numpy().sum() / counts.sum()

    terms = _get_top_terms(
        _compute_expected_counts(reviews, counts, "tokens", "string"),
        counts.sum(axis=1),
    )
    book_reviews = reviews.filter(F.isnotnull("asin")).withColumn(
        "books", F.array_repeat("asin", F.size("buckets"))
    )
    by_book = _compute_expected_counts(book_reviews, counts, "books", "string")
    by_topic = by_book.select(
        "key", "n_tokens", F.posexplode("counts").alias("topic", "count")
    )
    terms_col = F.split(
        F.lit([" ".join(top_terms) for top_terms in terms])[F.col("topic")], " "
    ).alias("terms")
    share = (F.col("count") / F.col("n_tokens")).alias("share")
    return Topics(
        terms, by_topic.select(F.col("key").alias("asin"), "topic", share, terms_col)
    )


def _compute_expected_counts(
    reviews: DataFrame, counts: np.ndarray, key_col: str, key_type: str
) -> DataFrame:
    """Compute expected topic counts under the model ``counts``, grouped by each token's value in ``key_col``."""
    smoothed = counts + _TOPIC_PRIOR
    model = reviews.sparkSession.sparkContext.broadcast(
        (smoothed / smoothed.sum(axis=1, keepdims=True)).astype("f4")
    )

    def aggregate_chunk(chunk: pa.Table) -> Iterator[Rows]:
        by_bucket = model.value.T.astype(np.float64, order="C")
        n_topics = len(model.value)
        docs = chunk["buckets"].combine_chunks()
        encoded = chunk[key_col].combine_chunks().flatten().dictionary_encode()
        buckets = docs.flatten().to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        topic_counts = np.zeros(len(encoded.dictionary) * n_topics)
        probabilities = np.empty(len(buckets))
        for indices in _batch_indices_by_length(docs.value_lengths().to_numpy()):
            posteriors, probabilities[indices] = _infer_topic_posteriors(
                by_bucket.take(buckets[indices], axis=0)
            )
            np.add.at(
                topic_counts,
                (codes[indices, None] * n_topics + np.arange(n_topics)).ravel(),
                posteriors.ravel(),
            )
        yield {
            "key": encoded.dictionary,
            "n_tokens": np.bincount(codes),
            "log_likelihood": np.bincount(codes, np.log(probabilities)),
            "counts": as_list_array(topic_counts.reshape(-1, n_topics)),
        }

    schema = (
        f"key {key_type}, n_tokens bigint, log_likelihood double, counts array<double>"
    )
    partials = apply_per_chunk(
        reviews.select(*dict.fromkeys(["buckets", key_col])),
        _REVIEWS_PER_CHUNK,
        aggregate_chunk,
        schema,
    )
    totals = F.array(
        *(F.expr(f"sum(counts[{topic}])") for topic in range(len(counts)))
    ).alias("counts")
    return partials.groupBy("key").agg(
        totals, *(F.sum(name).alias(name) for name in ("n_tokens", "log_likelihood"))
    )


def _batch_indices_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a matrix of token indices for each batch of equal-length reviews, with one row per review."""
    order = np.argsort(lengths, kind="stable")
    unique_lengths, splits = np.unique(lengths[order], return_index=True)
    for length, offsets in zip(
        unique_lengths,
        np.split((np.cumsum(lengths) - lengths)[order], splits[1:]),
        strict=True,
    ):
        batch_size = max(_TOKENS_PER_BATCH // length, 1)
        for start in range(0, len(offsets), batch_size):
            yield offsets[start : start + batch_size, None] + np.arange(length)


def _infer_topic_posteriors(likelihoods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return topic posteriors of shape (reviews, tokens, topics) and each token's probability within its review.

    Each iteration takes two matrix-vector products with a review's ``likelihoods``. The posteriors are materialized
    only at the end.
    """
    mixtures = np.ones((len(likelihoods), 1, likelihoods.shape[2]))
    for _ in range(_ITERATIONS_PER_REVIEW):
        mixtures = (
            mixtures * ((1 / (likelihoods @ mixtures.mT)).mT @ likelihoods)
            + _REVIEW_PRIOR
        )
        mixtures /= mixtures.sum(axis=2, keepdims=True)
    probabilities = likelihoods @ mixtures.mT
    return likelihoods * mixtures / probabilities, probabilities[:, :, 0]


def _get_top_terms(term_counts: DataFrame, topic_sizes: np.ndarray) -> list[list[str]]:
    """Return each topic's top terms, favoring those likely in it and unlikely in others (Blei and Lafferty, 2009)."""
    probs = [
        (F.col("counts")[topic] + _TOPIC_PRIOR) / (size + 1)
        for topic, size in enumerate(topic_sizes.tolist())
    ]
    with_mean_log_prob = term_counts.withColumn(
        "typical", sum(map(F.log, probs)) / len(probs)
    )
    scores = F.array(*(prob * (F.log(prob) - F.col("typical")) for prob in probs))
    scored = with_mean_log_prob.select(
        "key", F.posexplode(scores).alias("topic", "score")
    )
    top_terms = top_k_per_group(
        scored, ["topic"], [round_for_ranking("score").desc(), "key"], _NUM_TOP_TERMS
    )
    sorted_rows = sorted(top_terms.collect(), key=lambda row: row.rank)
    return [
        [row.key for row in sorted_rows if row.topic == topic]
        for topic in range(len(probs))
    ]
