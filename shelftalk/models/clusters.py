"""K-means clustering of sentences on their L2-normalized TF-IDF vectors.

Centroids span the entire vocabulary, which is unbounded, so they are stored as a table with one row per term. Each
iteration of Lloyd's algorithm joins against that table and aggregates the result into the next one. Sentences are
stored in blocks, and each block receives the centroid weights once per distinct term rather than once per occurrence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftalk import settings
from shelftalk.functions.weights import round_for_ranking
from shelftalk.operators.grouped import Rows, apply_per_chunk, apply_per_row
from shelftalk.operators.packing import serialize_rows, deserialize_rows
from shelftalk.operators.ranking import top_k_per_group
from shelftalk.operators.skew import LookupTable
from shelftalk.operators.tfidf import TERM_COLUMNS, Corpus
from shelftalk.operators.totals import compute_totals
from shelftalk.operators.vocabulary import SENTENCE_COUNT_TERM
from shelftalk.sources.scratch import RollingScope, store

# Treat distances within floating-point error as equal, so that duplicate sentences always get the same cluster.
_ROUNDING_TOLERANCE = 1e-9
# A packed sentence takes only a few dozen bytes, so a block holds this multiple of the per-task row limit.
_SENTENCES_PER_ROW = 5
# Per-block output of an iteration: the sentences' ``labels`` and the partial sums (``parts``) for the next centroids.
_ASSIGNMENT_SCHEMA = "block bigint, labels binary, n_moved bigint, parts array<struct<term: string, cluster: int, total: double>>"


@dataclass(frozen=True)
class SentenceClusters:
    """K-means result. ``sentences`` holds each sentence's ``cluster`` and squared ``distance`` to its centroid."""

    sentences: DataFrame
    centres: LookupTable

    def describe(self, n_terms: int = 10) -> DataFrame:
        """Return ``(cluster, n_sentences, terms)`` per non-empty cluster, with ``terms`` in descending weight order."""
        is_size_row = F.col("term") == SENTENCE_COUNT_TERM
        sort_keys = [is_size_row.desc(), round_for_ranking("total").desc(), "term"]
        top_terms_df = top_k_per_group(
            _explode_centroids(self.centres), ["cluster"], sort_keys, n_terms + 1
        )
        return top_terms_df.groupBy("cluster").agg(
            F.max(F.when(is_size_row, F.col("total")))
            .cast("bigint")
            .alias("n_sentences"),
            F.sort_array(
                F.collect_list(F.when(~is_size_row, F.struct("rank", "term")))
            )["term"].alias("terms"),
        )


def cluster_sentences(
    corpus: Corpus, k: int = 20, tolerance: float = 0.04
) -> SentenceClusters:
    """Cluster the sentences that have tokens, iterating until at most a ``tolerance`` fraction would be reassigned.

    Each iteration reduces the within-cluster sum of squares, which guarantees convergence. Vectors are materialized
    once. An iteration writes only the centroids and cluster assignments, and deletes those of the previous iteration.
    """
    points_df = corpus.sentences.filter(F.col("n_tokens") > 0)
    block_size = _SENTENCES_PER_ROW * settings.get_max_group_rows(
        points_df.sparkSession
    )
    scope = RollingScope()
    blocks_df = apply_per_chunk(
        points_df,
        block_size,
        _pack_sentence_block,
        "sentences binary, weights binary, terms array<string>",
    )
    blocks_df = store(blocks_df.withColumn("block", F.monotonically_increasing_id()))
    n_points = points_df.count()
    terms_df = corpus.vocabulary.join(
        blocks_df.select("block", F.posexplode("terms").alias("place", "term"))
    )
    terms_df = store(
        terms_df.select("block", "place", "term", corpus.vocabulary.idf.alias("idf"))
    )

    seeds = _select_seed_terms(_with_terms(blocks_df, terms_df), n_points, k)
    assignments_df = store(
        apply_per_row(
            _with_terms(blocks_df, terms_df),
            partial(_assign_to_nearest_seeds, seeds),
            _ASSIGNMENT_SCHEMA,
        )
    )
    while True:
        with scope.next_pass():
            centroids = _centres(assignments_df, k)
            enriched_df = _with_terms(blocks_df, centroids.join(terms_df).drop("uses"))
            labelled_df = enriched_df.join(
                assignments_df.select("block", "labels").hint("merge"), "block"
            )
            assignments_df = store(
                apply_per_row(
                    labelled_df,
                    partial(
                        _assign_to_nearest_centroids,
                        _collect_cluster_stats(centroids),
                        k,
                    ),
                    _ASSIGNMENT_SCHEMA,
                )
            )
        if (
            compute_totals(assignments_df, n_moved=F.sum("n_moved")).n_moved or 0
        ) <= tolerance * n_points:
            break
    labelled_df = blocks_df.select("block", "sentences").join(
        assignments_df.select("block", "labels").hint("merge"), "block"
    )
    schema = f"{points_df.drop(*TERM_COLUMNS).schema.toNullable().toDDL()}, cluster int, distance double"
    return SentenceClusters(
        apply_per_row(labelled_df, _labelled_sentences, schema), centroids
    )


def _pack_sentence_block(sentences: pa.Table) -> Iterator[Rows]:
    """Pack sentences into one row, with their distinct ``terms`` and per-sentence term counts (``weights``)."""
    term_lists = sentences["terms"].combine_chunks()
    run_ends = sentences["run_ends"].combine_chunks()
    terms = term_lists.flatten().dictionary_encode()
    row_ids = np.repeat(np.arange(len(term_lists)), term_lists.value_lengths())
    is_first = np.diff(row_ids, prepend=-1) > 0
    counts = np.ones(len(row_ids), np.int32)
    has_repeats = run_ends.is_valid().to_numpy(zero_copy_only=False)[row_ids]
    ends = run_ends.flatten().to_numpy()
    counts[has_repeats] = np.where(
        is_first[has_repeats], ends, np.diff(ends, prepend=0)
    )
    yield {
        "sentences": [serialize_rows(sentences.drop_columns(list(TERM_COLUMNS)))],
        "weights": [
            serialize_rows(
                pa.table({"is_first": is_first, "place": terms.indices, "n": counts})
            )
        ],
        "terms": _wrap_in_list_array(terms.dictionary),
    }


def _wrap_in_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _with_terms(blocks_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Join each block's ``weights`` with a ``terms`` array collected from its rows in ``terms_df``."""
    terms = F.collect_list(F.struct(*terms_df.drop("block").columns)).alias("terms")
    block_terms_df = terms_df.repartition("block").groupBy("block").agg(terms)
    return blocks_df.select("block", "weights").join(
        block_terms_df.hint("merge"), "block"
    )


class _SparseVectors:
    """The sentence vectors of one ``_with_terms`` row in coordinate (COO) format, each with an L2 norm of 1 or 0."""

    def __init__(self, block: pa.StructScalar):
        entries = deserialize_rows(block["weights"])
        terms = block["terms"].values
        self._block = block["block"].as_py()
        self.terms = terms.take(pc.sort_indices(terms.field("place")))
        self.rows = np.cumsum(entries["is_first"].to_numpy(zero_copy_only=False)) - 1
        self.columns, self.n_rows = (
            entries["place"].to_numpy().astype(np.intp),
            self.rows[-1] + 1,
        )
        counts = entries["n"].to_numpy()
        tfidf = (
            counts
            / np.bincount(self.rows, counts)[self.rows]
            * self.terms.field("idf").to_numpy()[self.columns]
        )
        norms = np.sqrt(np.bincount(self.rows, tfidf * tfidf))
        self.weights = tfidf / np.where(norms > 0, norms, 1)[self.rows]

    def outcome(
        self, nearest: np.ndarray, n_moved: int, **extra_labels: np.ndarray
    ) -> Rows:
        """Build an ``_ASSIGNMENT_SCHEMA`` row from the sentences' ``nearest`` clusters and any ``extra_labels``."""
        sizes = np.bincount(nearest)
        n_terms = len(self.terms)
        sums = np.bincount(
            self.columns * len(sizes) + nearest[self.rows],
            self.weights,
            n_terms * len(sizes),
        )
        sums = np.vstack([sums.reshape(n_terms, -1), sizes])
        # Include zero-weight terms so that the centroid table has a row for every term.
        term_ids, clusters = np.nonzero(
            (sums > 0) | (np.arange(len(sizes)) == sums.argmax(axis=1)[:, None])
        )
        block_terms = self.terms.field("term")
        terms = pa.concat_arrays(
            [block_terms, pa.array([SENTENCE_COUNT_TERM], block_terms.type)]
        ).take(term_ids)
        partial_sums = pa.record_batch(
            {
                "term": terms,
                "cluster": clusters.astype(np.int32),
                "total": sums[term_ids, clusters],
            }
        )
        return {
            "block": [self._block],
            "labels": [
                serialize_rows(
                    pa.table({"nearest": nearest.astype(np.int32), **extra_labels})
                )
            ],
            "n_moved": [n_moved],
            "parts": _wrap_in_list_array(partial_sums.to_struct_array()),
        }


def _select_seed_terms(
    blocks_df: DataFrame, n_points: int, k: int
) -> list[tuple[str, float]]:
    """Return up to ``k`` - 1 ``(term, mean weight)`` pairs used to initialize the centroids.

    The initial centroids are the origin and the point at the mean weight on each term's axis. Terms are ranked by how
    much moving their sentences into a separate cluster would reduce the sum of squares.
    """

    def compute_term_stats(block: pa.StructScalar) -> Iterator[Rows]:
        vectors = _SparseVectors(block)
        n = np.bincount(vectors.columns)
        total = np.bincount(vectors.columns, vectors.weights)
        yield {"term": vectors.terms.field("term"), "n": n, "total": total}

    n, mean = F.sum("n"), F.sum("total") / F.sum("n")
    gain = n * mean * mean * (1 - n / max(n_points, 1))
    partial_stats_df = apply_per_row(
        blocks_df, compute_term_stats, "term string, n bigint, total double"
    )
    gains_df = partial_stats_df.groupBy("term").agg(
        mean.alias("mean"), gain.alias("gain")
    )
    return [
        (row.term, row.mean)
        for row in gains_df.orderBy(round_for_ranking("gain").desc(), "term").take(
            k - 1
        )
    ]


def _assign_to_nearest_seeds(
    seeds: list[tuple[str, float]], block: pa.StructScalar
) -> Iterator[Rows]:
    vectors = _SparseVectors(block)
    nearest = np.zeros(vectors.n_rows, np.intp)
    best_gains = np.zeros(vectors.n_rows)
    for cluster, (term, mean) in enumerate(seeds, 1):
        term_mask = vectors.columns == vectors.terms.field("term").index(term).as_py()
        row_ids = vectors.rows[term_mask]
        gains = mean * (2 * vectors.weights[term_mask] - mean)
        is_best = (gains > 0) & (gains >= best_gains[row_ids])
        nearest[row_ids[is_best]], best_gains[row_ids[is_best]] = (
            cluster,
            gains[is_best],
        )
    yield vectors.outcome(nearest, vectors.n_rows)


def _centres(assignments_df: DataFrame, k: int) -> LookupTable:
    """Sum each term's weight per cluster into ``sums``. The ``SENTENCE_COUNT_TERM`` row holds the cluster sizes."""
    sums = F.array(
        *(F.expr(f"sum(if(cluster = {cluster}, total, 0))") for cluster in range(k))
    )
    partial_sums_df = assignments_df.select(F.inline("parts"))
    return LookupTable(
        partial_sums_df.groupBy("term").agg(
            sums.alias("sums"), F.count("*").alias("uses")
        ),
        ["term"],
        uses="uses",
    )


def _explode_centroids(centroids: LookupTable) -> DataFrame:
    return centroids.table.select(
        "term", F.posexplode("sums").alias("cluster", "total")
    ).filter("total > 0")


def _collect_cluster_stats(centroids: LookupTable) -> list[tuple[int, float, float]]:
    """Collect ``(cluster, size, squared norm of the vector sum)`` for each non-empty cluster."""
    is_size_row = F.col("term") == SENTENCE_COUNT_TERM
    total = F.col("total")
    grouped = _explode_centroids(centroids).groupBy("cluster")
    stats_df = grouped.agg(
        F.sum(F.when(is_size_row, total)),
        F.sum(F.when(is_size_row, 0.0).otherwise(total * total)),
    )
    return list(map(tuple, stats_df.collect()))


def _assign_to_nearest_centroids(
    shapes: list[tuple[int, float, float]], k: int, block: pa.StructScalar
) -> Iterator[Rows]:
    """Label each sentence with its current ``cluster``, squared ``distance`` to that centroid, and nearest cluster."""
    vectors = _SparseVectors(block)
    clusters = deserialize_rows(block["labels"])["nearest"].to_numpy()
    sums = vectors.terms.field("sums").flatten().to_numpy().reshape(-1, k)
    distances = np.full((k, vectors.n_rows), np.inf)
    for cluster, size, squared_norm in shapes:
        # |x - m|^2 = sum(x * (x - 2m)) + |m|^2 for centroid m, where the sum needs only the sentence's own terms.
        twice_centroid = (2 / size * sums[:, cluster])[vectors.columns]
        distances[cluster] = (
            np.bincount(
                vectors.rows, vectors.weights * (vectors.weights - twice_centroid)
            )
            + squared_norm / size**2
        )
    current_dist = distances[clusters, np.arange(vectors.n_rows)]
    threshold = distances.min(axis=0) + _ROUNDING_TOLERANCE
    nearest = np.where(
        current_dist <= threshold, clusters, (distances <= threshold).argmax(axis=0)
    )
    yield vectors.outcome(
        nearest,
        np.count_nonzero(nearest != clusters),
        cluster=clusters,
        distance=current_dist.clip(0),
    )


def _labelled_sentences(block: pa.StructScalar) -> Iterator[Rows]:
    tables = deserialize_rows(block["sentences"]), deserialize_rows(block["labels"])
    yield {name: table[name] for table in tables for name in table.schema.names}
