"""Run iterative methods on a book's sentence vectors, with the same results in single-task and distributed execution.

A method sees the whole book only through a few term vectors summed over its sentences. Each iteration computes new
sums from the previous ones. A regular book runs all iterations in one task. A hot (skewed) book is sharded once;
in each iteration every shard computes its partial sums locally, and only those are shuffled, by term.
Shard vectors are stored in a bucketed table so that joins never shuffle them, however large the sums are.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftalk import settings
from shelftalk.functions.weights import RANKING_DECIMALS, round_for_ranking
from shelftalk.operators.grouped import Rows, apply_per_row
from shelftalk.operators.skew import LookupTable, assign_shard
from shelftalk.sources.scratch import RollingScope, store, stored_in_buckets
from shelftalk.summaries.books import SENTENCE_KEY, Books, each_book
from shelftalk.summaries.matrix import SentenceMatrix

_SHARD_KEYS = ("asin", "shard")
# Each shard is stored as a single row, so keep it well below the per-task limit.
_SHARDS_PER_TASK = 4
# A task holds the sums for every shard in its bucket in memory.
_SHARDS_PER_BUCKET = 32
_PARTIAL_SUMS_SCHEMA = (
    "asin string, term string, parts array<double>, notes string, is_last boolean"
)


class IterationSums(NamedTuple):
    """The aggregated result of an iteration, as passed to one shard.

    ``values`` has one row per sum and one column per term in the shard. ``n_holders`` counts the shards containing
    each term. ``products`` (pairwise dot products of the sums) and ``leader`` (the highest-weighted term in the first
    sum) are computed over the whole book.
    """

    values: np.ndarray
    n_holders: np.ndarray
    products: np.ndarray
    leader: str
    notes: Any


class StepResult(NamedTuple):
    """A shard's partial sums (``parts``). The carried state (``notes``) and ``is_last`` are the same in all shards."""

    parts: np.ndarray
    notes: Any
    is_last: bool = False


class IterativeMethod(Protocol):
    """An iterative algorithm that computes ``n_sums`` sums per iteration and outputs rows matching ``schema``."""

    n_sums: int
    unit_rows: bool
    schema: str

    def step(
        self, matrix: SentenceMatrix, book_size: int, sums: IterationSums | None
    ) -> StepResult:
        """Run one iteration on a shard of a book with ``book_size`` sentences. ``sums`` is initially None."""

    def report(
        self,
        sentences: pa.Table,
        matrix: SentenceMatrix,
        book_size: int,
        sums: IterationSums,
    ) -> Iterable[Rows]:
        """Return the shard's output rows, given the sums from the final iteration."""


def run_iterations(books: Books, method: IterativeMethod) -> DataFrame:
    """Run ``method`` on ``books`` and return the output of every shard. A regular book is a single shard."""
    if books.hot:
        return _run_distributed(books, method)
    return books.apply(partial(_run_books_sequentially, method), method.schema)


def _run_books_sequentially(
    method: IterativeMethod, sentences: pa.Table
) -> Iterator[Rows]:
    for book in each_book(sentences):
        yield from _run_in_task(method, book)


def _run_in_task(method: IterativeMethod, book: pa.Table) -> Iterable[Rows]:
    matrix = SentenceMatrix(book["tfidf_vector"], method.unit_rows)
    sums = None
    term_order = pc.sort_indices(matrix.terms).to_numpy()
    while True:
        values, state, is_last = method.step(matrix, len(book), sums)
        top_term = matrix.terms[
            term_order[values[0, term_order].round(RANKING_DECIMALS).argmax()]
        ].as_py()
        sums = IterationSums(
            values, np.ones(matrix.n_columns), values @ values.T, top_term, state
        )
        if is_last:
            return method.report(book, matrix, len(book), sums)


def _run_distributed(books: Books, method: IterativeMethod) -> DataFrame:
    shards = _materialize_shards(books)
    distinct_terms = F.array_distinct(F.flatten("sentences.tfidf_vector")["term"])
    shard_terms = shards.select(*_SHARD_KEYS, F.explode(distinct_terms).alias("term"))
    vectors = shards.withColumn(
        "sentences", F.transform("sentences", lambda row: row.dropFields("sentence"))
    )
    n_shards = shards.count()
    n_cores = shards.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(min(n_shards, n_cores), math.ceil(n_shards / _SHARDS_PER_BUCKET))
    with (
        stored_in_buckets(vectors, _SHARD_KEYS, n_buckets) as vectors,
        stored_in_buckets(shard_terms, _SHARD_KEYS, n_buckets) as shard_terms,
    ):
        active_shards, converged_dfs, scope = vectors, [], RollingScope()
        while active_shards is not None:
            partial_sums = apply_per_row(
                active_shards,
                partial(_apply_to_shard, method, partial(_parts, method)),
                _PARTIAL_SUMS_SCHEMA,
            )
            with scope.next_pass():
                by_term, by_book = _aggregate_partial_sums(partial_sums, method.n_sums)
            shard_sums = by_book.join(
                _group_sums_by_shard(by_term, shard_terms, n_buckets)
            ).drop("n_parts")
            convergence_flags = {
                row.is_last
                for row in by_book.table.select("is_last").distinct().collect()
            }
            if True in convergence_flags:
                converged_dfs.append(store(shard_sums.filter("is_last")))
            active_sums = shard_sums.filter("NOT is_last").hint("shuffle_hash")
            active_shards = (
                vectors.join(active_sums, list(_SHARD_KEYS))
                if False in convergence_flags
                else None
            )
    final_sums = LookupTable(
        reduce(DataFrame.union, converged_dfs), _SHARD_KEYS, uses="uses"
    )
    return apply_per_row(
        final_sums.join(shards),
        partial(_apply_to_shard, method, method.report),
        method.schema,
    )


def _materialize_shards(books: Books) -> DataFrame:
    """Materialize one row per shard, containing its ``sentences`` and the ``book_size``."""
    shard_size = max(
        settings.get_max_group_rows(books.sentences.sparkSession) // _SHARDS_PER_TASK, 1
    )
    sizes = LookupTable(
        books.sentences.groupBy("asin").agg(F.count("*").alias("book_size")),
        ["asin"],
        uses="book_size",
    )
    sized_df = sizes.join(books.sentences).withColumn(
        "n_shards", F.ceil(F.col("book_size") / shard_size)
    )
    vectors = books.corpus.vectors(
        sized_df.withColumn("shard", assign_shard(*SENTENCE_KEY)).drop("n_shards"),
        _SHARD_KEYS,
    )
    sentence_struct = F.struct(*vectors.drop("shard", "book_size").columns)
    return store(
        vectors.groupBy(*_SHARD_KEYS, "book_size").agg(
            F.collect_list(sentence_struct).alias("sentences")
        )
    )


def _aggregate_partial_sums(
    partial_sums: DataFrame, n_sums: int
) -> tuple[LookupTable, LookupTable]:
    """Aggregate partial sums into two lookup tables: totals per book and term, and statistics per book."""
    state_aggs = F.get(F.collect_set("notes"), 0).alias("notes"), F.max(
        "is_last"
    ).alias("is_last")
    values = F.array(*(F.expr(f"sum(parts[{i}])") for i in range(n_sums))).alias(
        "values"
    )
    by_term = partial_sums.groupBy("asin", "term").agg(
        values, F.count("*").alias("n_holders"), *state_aggs
    )
    term_lookup = LookupTable(by_term, ["asin", "term"], uses="n_holders")

    products_sql = ", ".join(
        f"sum(values[{i}] * values[{j}])" for i in range(n_sums) for j in range(n_sums)
    )
    top_term = F.min(F.struct(-round_for_ranking(F.col("values")[0]), "term"))[
        "term"
    ].alias("leader")
    n_parts = F.max("n_holders").alias("n_parts")
    dot_products = F.expr(f"array({products_sql})").alias("products")
    by_book = term_lookup.table.groupBy("asin").agg(
        dot_products, top_term, n_parts, *state_aggs
    )
    return term_lookup, LookupTable(by_book, ["asin"], uses="n_parts")


def _group_sums_by_shard(
    by_term: LookupTable, shard_terms: DataFrame, n_buckets: int
) -> DataFrame:
    """Group each shard's term sums into a ``terms`` array, co-partitioned with the bucketed shard vectors."""
    term_sums = F.collect_list(F.struct("term", "values", "n_holders")).alias("terms")
    partitioned_df = by_term.join(shard_terms).repartition(n_buckets, *_SHARD_KEYS)
    return partitioned_df.groupBy(*_SHARD_KEYS).agg(term_sums, F.lit(1).alias("uses"))


def _apply_to_shard(
    method: IterativeMethod,
    action: Callable[..., Iterable[Rows]],
    shard: pa.StructScalar,
) -> Iterable[Rows]:
    unsorted_sentences = pa.Table.from_struct_array(shard["sentences"].values)
    sentences = unsorted_sentences.sort_by(
        [(name, "ascending") for name in SENTENCE_KEY]
    )
    matrix = SentenceMatrix(sentences["tfidf_vector"], method.unit_rows)
    sums = None
    if "terms" in shard:
        term_sums = shard["terms"].values
        term_sums = term_sums.take(pc.index_in(matrix.terms, term_sums.field("term")))
        sums = IterationSums(
            term_sums.field("values").flatten().to_numpy().reshape(-1, method.n_sums).T,
            term_sums.field("n_holders").to_numpy(),
            shard["products"].values.to_numpy().reshape(-1, method.n_sums),
            shard["leader"].as_py(),
            json.loads(shard["notes"].as_py()),
        )
    return action(sentences, matrix, shard["book_size"].as_py(), sums)


def _parts(
    method: IterativeMethod,
    sentences: pa.Table,
    matrix: SentenceMatrix,
    book_size: int,
    sums: IterationSums | None,
) -> Iterator[Rows]:
    step_result = method.step(matrix, book_size, sums)
    n_terms = matrix.n_columns
    yield {
        "asin": pa.repeat(sentences["asin"][0], n_terms),
        "term": matrix.terms,
        "parts": pa.FixedSizeListArray.from_arrays(
            step_result.parts.T.ravel(), method.n_sums
        ),
        "notes": [json.dumps(step_result.notes)] + [None] * (n_terms - 1),
        "is_last": np.full(n_terms, step_result.is_last),
    }
