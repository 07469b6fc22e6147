"""All-pairs cosine similarity search over book vectors, without comparing every pair.

Uses prefix filtering with L2-norm bounds (Bayardo et al., 2007; Anastasiu and Karypis, 2014). Terms are ordered from
rare to common. Only a book's rarest terms (its prefix) are indexed, until the norm of the remaining suffix of its unit
vector falls below the threshold. Any two books that meet the threshold must share an indexed term, so there are no
false negatives, and common terms that would match nearly every pair are rarely indexed.

The number of pairs sharing an indexed term still grows faster than the number of books, so these pairs are never
shuffled. The index is stored in blocks of books; each task reads two blocks, computes an upper bound on the similarity
of their pairs, and emits only the few remaining candidates.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftalk import settings
from shelftalk.functions.weights import round_for_ranking
from shelftalk.operators.grouped import Rows, apply_per_group, apply_per_row
from shelftalk.operators.packing import serialize_rows, deserialize_rows
from shelftalk.operators.skew import (
    LookupTable,
    explode_shards,
    assign_shard,
    split_hot_keys,
)
from shelftalk.sources.scratch import store

# Terms are bucketed into log-scale frequency levels, so a book's cumulative sums span a few dozen rows at any size.
_LEVELS_PER_DOUBLING = 4
# An index entry is only a few numbers, so a block holds this many entries per row of the per-task row limit.
_ENTRIES_PER_ROW = 25
_PRODUCTS_PER_BATCH = 2**16
_BOOK_STRUCT = "struct<n_terms: bigint, asin: string, length: double>"
_ROUNDING_TOLERANCE = 1e-6


def find_similar_books(book_vectors: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``(asin_a, asin_b, similarity)`` for pairs of ``book_level_tfidf`` vectors with cosine >= ``threshold``."""
    bound = threshold - _ROUNDING_TOLERANCE
    level = F.floor(_LEVELS_PER_DOUBLING * F.log2("n_books")).cast("int").alias("level")
    entries = store(
        book_vectors.filter(F.col("tfidf") > 0).select("asin", "term", "tfidf", level)
    )
    candidates = store(
        _find_candidate_pairs(store(_build_index(entries, bound)), bound)
    )

    books = candidates.select(F.inline(F.array("smaller", "larger")))
    book_entries = LookupTable(books.distinct(), ["asin"], uses="n_terms").join(
        entries.filter(F.col("level") > 0)
    )
    book_entries = book_entries.withColumn("weight", F.col("tfidf") / F.col("length"))
    return _compute_cosine_similarities(candidates, book_entries).filter(
        round_for_ranking("similarity") >= threshold
    )


def _build_index(entries: DataFrame, bound: float) -> DataFrame:
    """Build the prefix index from the entries in the levels selected by ``_indexed_levels``.

    Regular books are shuffled once. The entries of a hot book are never collected into a single partition.
    """
    regular, hot = split_hot_keys(entries, ["asin"])
    # Level 0 terms occur in only one book. They contribute to its norm but cannot match another book.
    is_shared = F.col("level") > 0
    term_list = F.collect_list(F.struct("term", "tfidf"))
    levels = _indexed_levels(regular.repartition("asin"), bound, terms=term_list)
    index = levels.filter(is_shared).select("*", F.inline("terms")).drop("terms")
    if hot is None:
        return index
    return index.unionByName(
        LookupTable(_indexed_levels(hot, bound), ["asin", "level"]).join(
            hot.filter(is_shared)
        )
    )


def _indexed_levels(
    entries: DataFrame, bound: float, **aggregates: Column
) -> DataFrame:
    """Return the levels in each book's indexed prefix, with the book's ``n_terms`` and L2 norm (``length``).

    ``beyond`` is the norm of the book's unit vector over all higher-frequency levels, and ``unindexed`` is its norm
    over the unindexed levels. ``aggregates`` are extra columns aggregated over the entries of each level.
    """
    book_window = Window.partitionBy("asin")
    suffix_window = book_window.orderBy(F.desc("level")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    total = F.sum("squares").over(book_window)
    suffix = F.coalesce(F.sum("squares").over(suffix_window), F.lit(0.0))
    extra_aggs = (value.alias(name) for name, value in aggregates.items())
    return (
        entries.groupBy("asin", "level")
        .agg(
            F.sum(F.col("tfidf") * F.col("tfidf")).alias("squares"),
            F.count("*").alias("n_entries"),
            *extra_aggs,
        )
        .select(
            "asin",
            "level",
            *aggregates,
            F.sum("n_entries").over(book_window).alias("n_terms"),
            F.sqrt(total).alias("length"),
            F.sqrt(suffix / total).alias("beyond"),
            F.sqrt((suffix + F.col("squares")) / total).alias("from_here"),
        )
        .filter(F.col("from_here") >= bound)
        .withColumn("unindexed", F.min("beyond").over(book_window))
        .drop("from_here")
    )


def _find_candidate_pairs(index: DataFrame, bound: float) -> DataFrame:
    """Return the ``(smaller, larger)`` book pairs whose cosine may reach ``bound``. ``smaller`` has fewer terms."""
    n_blocks = math.ceil(
        index.count()
        / (_ENTRIES_PER_ROW * settings.get_max_group_rows(index.sparkSession))
    )
    bucketed = index.withColumn(
        "block", F.pmod(F.xxhash64("asin"), F.lit(max(n_blocks, 1)))
    )
    blocks = store(
        apply_per_group(
            bucketed,
            ["block"],
            ["asin"],
            _build_block,
            "block bigint, books binary, entries binary",
        )
    )
    other_blocks = blocks.toDF("other_block", "other_books", "other_entries").hint(
        "shuffle_replicate_nl"
    )
    tiles = blocks.join(other_blocks, F.col("block") <= F.col("other_block"))
    return apply_per_row(
        tiles,
        partial(_find_tile_candidates, bound),
        f"smaller {_BOOK_STRUCT}, larger {_BOOK_STRUCT}",
    )


def _build_block(index: pa.Table) -> Iterator[Rows]:
    """Serialize a block into a single row holding its ``books`` and their ``entries`` in the same order."""
    book_ids = index["asin"].combine_chunks().dictionary_encode().indices
    books = index.select(["n_terms", "asin", "length", "unindexed"]).take(
        np.unique(book_ids, return_index=True)[1]
    )
    term = index["term"].combine_chunks().dictionary_encode()
    weight = pc.divide(index["tfidf"], index["length"])
    entries = pa.table(
        {"book": book_ids, "term": term, "weight": weight, "beyond": index["beyond"]}
    )
    yield {
        "block": index["block"][:1],
        "books": [serialize_rows(books)],
        "entries": [serialize_rows(entries)],
    }


def _find_tile_candidates(bound: float, tile: pa.StructScalar) -> Iterator[Rows]:
    """Yield the candidate pairs across a tile's two blocks, or within one block if it is paired with itself."""
    books_a, books_b, a, b = (
        deserialize_rows(tile[name])
        for name in ("books", "other_books", "entries", "other_entries")
    )
    book_ids_a, book_ids_b = (
        side["book"].to_numpy().astype(np.int64) for side in (a, b)
    )
    weight_a, weight_b, suffix_a, suffix_b = (
        side[name].to_numpy() for name in ("weight", "beyond") for side in (a, b)
    )
    unindexed_a = books_a["unindexed"].to_numpy()
    unindexed_b = books_b["unindexed"].to_numpy()
    candidates = []
    for idx_a, idx_b in _iter_term_matches(a["term"], b["term"], book_ids_a):
        if tile["block"] == tile["other_block"]:
            is_ordered_pair = book_ids_a[idx_a] < book_ids_b[idx_b]
            idx_a = idx_a[is_ordered_pair]
            idx_b = idx_b[is_ordered_pair]
        pair_ids = book_ids_a[idx_a] * len(books_b) + book_ids_b[idx_b]
        order = np.argsort(pair_ids)
        idx_a = idx_a[order]
        idx_b = idx_b[order]
        starts = np.flatnonzero(np.diff(pair_ids[order], prepend=-1))
        left = book_ids_a[idx_a[starts]]
        right = book_ids_b[idx_b[starts]]
        # Whichever book's prefix ends first, these products of norms bound the contribution of the remaining terms.
        suffix_bound = np.maximum(
            unindexed_a[left] * np.minimum.reduceat(suffix_b[idx_b], starts),
            unindexed_b[right] * np.minimum.reduceat(suffix_a[idx_a], starts),
        )
        is_candidate = (
            np.add.reduceat(weight_a[idx_a] * weight_b[idx_b], starts) + suffix_bound
            >= bound
        )
        candidates.append((left[is_candidate], right[is_candidate]))
    left, right = (
        books.drop_columns("unindexed").to_struct_array().take(np.concatenate(indices))
        for books, indices in zip(
            (books_a, books_b), zip(*candidates, strict=True), strict=True
        )
    )
    is_smaller = pc.less(left.field("n_terms"), right.field("n_terms"))
    yield {
        "smaller": pc.if_else(is_smaller, left, right),
        "larger": pc.if_else(is_smaller, right, left),
    }


def _iter_term_matches(
    terms_a: pa.DictionaryArray, terms_b: pa.DictionaryArray, book_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of equal terms in ``terms_a`` and ``terms_b``, in batches.

    ``book_ids`` gives the book of each element of ``terms_a``. A book is never split across batches.
    """
    codes_b = terms_b.indices.to_numpy()
    missing_code = len(terms_b.dictionary)
    term_order = np.argsort(codes_b)
    term_counts = np.bincount(codes_b, minlength=missing_code + 1)
    codes_a = (
        pc.index_in(terms_a.dictionary, terms_b.dictionary)
        .fill_null(missing_code)
        .take(terms_a.indices)
        .to_numpy()
    )
    n_matches = term_counts[codes_a]
    term_end = np.cumsum(term_counts)[codes_a]
    batch_by_book = np.cumsum(np.bincount(book_ids, n_matches)) // _PRODUCTS_PER_BATCH
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(batch_by_book[book_ids], prepend=-1)), len(book_ids)]
    ):
        counts = n_matches[start:end]
        idx_a = np.repeat(np.arange(start, end), counts)
        yield idx_a, term_order[
            term_end[idx_a]
            + np.arange(len(idx_a))
            - np.repeat(np.cumsum(counts), counts)
        ]


def _compute_cosine_similarities(
    candidates: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compute each candidate pair's exact cosine similarity by joining the smaller book's terms to the larger's."""
    n_shards = F.ceil(
        F.col("n_terms") / settings.get_max_group_rows(entries.sparkSession)
    )
    left = entries.withColumn("n_shards", n_shards).select(
        "asin", assign_shard("term").alias("shard"), "term", "weight"
    )
    right = entries.select(
        F.col("asin").alias("other"), "term", F.col("weight").alias("other_weight")
    )
    return (
        candidates.select("smaller.*", F.col("larger.asin").alias("other"))
        .withColumn("n_shards", n_shards)
        .select("asin", "other", explode_shards().alias("shard"))
        .join(left, ["asin", "shard"])
        .join(right, ["other", "term"])
        .groupBy(
            F.least("asin", "other").alias("asin_a"),
            F.greatest("asin", "other").alias("asin_b"),
        )
        .agg(F.sum(F.col("weight") * F.col("other_weight")).alias("similarity"))
    )
