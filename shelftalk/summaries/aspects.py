"""Aspect-based summaries that cluster each book's sentences and select one sentence per cluster.

Clustering uses spherical k-means (Dhillon and Modha, 2001). A single iterative implementation serves both single-task
and distributed execution, so a book gets the same aspects either way.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftalk.functions.weights import RANKING_DECIMALS, round_for_ranking
from shelftalk.operators.grouped import Rows
from shelftalk.operators.tfidf import Corpus
from shelftalk.summaries.books import SENTENCE_KEY, for_all_books
from shelftalk.summaries.matrix import SentenceMatrix, divide_or_zero
from shelftalk.summaries.passes import StepResult, IterationSums, run_iterations

# Convergence tolerance on the relative gain in the objective, the total cosine similarity of sentences to their
# centroids. The objective is non-decreasing and bounded, so every book converges.
_MIN_GAIN = 0.005
_NUM_LABEL_TERMS = 3


def aspect_summary(corpus: Corpus, max_aspects: int = 5) -> DataFrame:
    """Return one row per book and aspect, ranked strongest first. Books with few sentences have fewer aspects.

    ``terms`` labels the aspect. ``n_sentences`` and ``share`` are the count and fraction of the book's sentences
    assigned to it; every sentence belongs to exactly one aspect. The representative sentence is the one with the
    highest cosine ``similarity`` to the centroid.
    """
    shard_results = for_all_books(
        corpus, lambda books: run_iterations(books, _SphericalKMeans(max_aspects))
    )
    closest_sentence = F.min(
        F.struct(
            -round_for_ranking("similarity"), *SENTENCE_KEY, "sentence", "similarity"
        )
    )
    # A term has the same weight in every shard, so an aspect's top terms are among its per-shard top terms.
    top_terms = F.array_distinct(F.sort_array(F.flatten(F.collect_set("leading"))))
    aspects = shard_results.groupBy("asin", "cluster", "strength", "book_size").agg(
        F.sum("n_sentences").alias("n_sentences"),
        closest_sentence.alias("closest"),
        F.slice(top_terms["term"], 1, _NUM_LABEL_TERMS).alias("terms"),
    )
    rank = F.row_number().over(
        Window.partitionBy("asin").orderBy(
            round_for_ranking("strength").desc(), "cluster"
        )
    )
    sentence_cols = (
        f"closest.{name}" for name in (*SENTENCE_KEY, "sentence", "similarity")
    )
    share = F.col("n_sentences") / F.col("book_size")
    return aspects.select(
        "asin",
        rank.alias("rank"),
        "terms",
        "n_sentences",
        share.alias("share"),
        *sentence_cols,
    )


class _SphericalKMeans:
    """Spherical k-means. The sums hold unnormalized centroids, or candidate term weights during seed selection.

    Each cluster is initialized with the unassigned sentences that contain its seed term. The seed is the term with
    the highest total weight in unassigned sentences, favoring those dissimilar to the existing clusters.
    """

    unit_rows = True
    schema = (
        "asin string, cluster bigint, strength double, book_size bigint, n_sentences bigint, review_id bigint, "
        "pos int, sentence string, similarity double, leading array<struct<negated_weight: double, term: string>>"
    )

    def __init__(self, max_clusters: int):
        self.n_sums = max_clusters

    def step(
        self, matrix: SentenceMatrix, book_size: int, sums: IterationSums | None
    ) -> StepResult:
        if sums is None:
            return StepResult(
                self._sums(matrix, [np.ones(matrix.n_rows)]),
                {"seeds": [], "seeking": True},
            )
        seeds = sums.notes["seeds"]
        if sums.notes.get("seeking"):
            seeds = [*seeds, sums.leader]
            return StepResult(
                self._centres(matrix, _assign_by_seed(matrix, seeds)), {"seeds": seeds}
            )
        norms, similarities = _compute_cosine_similarities(matrix, sums)
        if len(seeds) < min(self.n_sums, math.ceil(math.sqrt(book_size / 2))):
            seeding_weights = (_assign_by_seed(matrix, seeds) < 0) * (
                1 - similarities.max(axis=0)
            ) ** 2
            return StepResult(
                self._sums(matrix, [seeding_weights]), {"seeds": seeds, "seeking": True}
            )
        objective = float(norms.sum())
        converged = objective <= sums.notes.get("total", 0) * (1 + _MIN_GAIN)
        return StepResult(
            self._centres(matrix, _find_nearest_centroid(similarities)),
            {"seeds": seeds, "total": objective},
            converged,
        )

    def report(
        self,
        sentences: pa.Table,
        matrix: SentenceMatrix,
        book_size: int,
        sums: IterationSums,
    ) -> Iterator[Rows]:
        norms, similarities = _compute_cosine_similarities(matrix, sums)
        labels = _find_nearest_centroid(similarities)
        # Assign sentences that share no term with any centroid to the weakest one, where they raise the objective most.
        labels[labels < 0] = np.where(
            norms > 0, norms.round(RANKING_DECIMALS), np.inf
        ).argmin()
        clusters, sizes = np.unique(labels, return_counts=True)
        closest_indices = np.where(
            labels == clusters[:, None],
            similarities[clusters].round(RANKING_DECIMALS),
            -1,
        ).argmax(axis=1)
        representatives = sentences.select(["asin", *SENTENCE_KEY, "sentence"]).take(
            closest_indices
        )
        yield {
            **dict(
                zip(representatives.column_names, representatives.columns, strict=True)
            ),
            "cluster": clusters,
            "strength": norms[clusters],
            "book_size": np.full(len(clusters), book_size),
            "n_sentences": sizes,
            "similarity": similarities[clusters, closest_indices],
            "leading": [
                _get_top_terms(sums.values[cluster], norms[cluster], matrix.terms)
                for cluster in clusters
            ],
        }

    def _centres(self, matrix: SentenceMatrix, labels: np.ndarray) -> np.ndarray:
        return self._sums(
            matrix, [labels == cluster for cluster in range(labels.max() + 1)]
        )

    def _sums(
        self, matrix: SentenceMatrix, row_weights: list[np.ndarray]
    ) -> np.ndarray:
        sums = np.zeros((self.n_sums, matrix.n_columns))
        for i, weights in enumerate(row_weights):
            sums[i] = matrix.weighted_sum(weights)
        return sums


def _assign_by_seed(matrix: SentenceMatrix, seeds: list[str]) -> np.ndarray:
    """Return the index of the first seed term that each sentence contains, or -1 if it contains none."""
    labels = np.full(matrix.n_rows, -1)
    for cluster, seed in reversed(list(enumerate(seeds))):
        labels[matrix.rows[matrix.columns == matrix.terms.index(seed).as_py()]] = (
            cluster
        )
    return labels


def _compute_cosine_similarities(
    matrix: SentenceMatrix, centroids: IterationSums
) -> tuple[np.ndarray, np.ndarray]:
    """Return each centroid's L2 norm and its cosine similarity to each sentence."""
    norms = np.sqrt(centroids.products.diagonal())
    return norms, divide_or_zero(
        np.array([matrix.dot(centroid) for centroid in centroids.values]),
        norms[:, None],
    )


def _find_nearest_centroid(similarities: np.ndarray) -> np.ndarray:
    """Return the index of each sentence's nearest centroid, or -1 if it shares no term with any."""
    return np.where(
        similarities.any(axis=0),
        similarities.round(RANKING_DECIMALS).argmax(axis=0),
        -1,
    )


def _get_top_terms(
    centroid: np.ndarray, norm: float, terms: pa.Array
) -> list[tuple[float, str]]:
    """Return a centroid's top terms as ``(negated_weight, term)`` pairs, breaking ties alphabetically.

    Zero-weight terms are included only if the centroid is the zero vector.
    """
    negated_weights = 0.0 - centroid.round(RANKING_DECIMALS)
    top_indices = np.lexsort([pc.rank(terms).to_numpy(), negated_weights])[
        :_NUM_LABEL_TERMS
    ]
    return [
        (negated_weights[i], terms[i].as_py())
        for i in top_indices
        if negated_weights[i] or not norm
    ]
