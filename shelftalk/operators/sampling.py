"""Book-level sampling: filter by minimum review count, cap reviews per book, and sample books up to a target."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftalk.functions.reviews import helpful_votes, is_valid
from shelftalk.operators.ranking import (
    prefilter_top_k,
    top_k_per_group,
    with_prefix_sum,
)
from shelftalk.operators.skew import LookupTable, split_hot_keys
from shelftalk.sources.scratch import store

WORKING_COLUMNS = ("reviewText", "summary", "overall", "helpful_up", "helpful_total")

# Number of leading hex digits of a book's sampling hash that determine its range bucket.
_RANGE_PREFIX_LENGTH = 3


@dataclass(frozen=True)
class SamplingRules:
    """Sampling parameters. A book needs ``min_reviews`` valid reviews and keeps its ``cap`` most helpful ones.

    Books are sampled in an order determined by ``seed`` until their total review count reaches ``target``.
    """

    min_reviews: int = 10
    cap: int = 200
    target: int = 10_000
    seed: int = 42

    def __post_init__(self) -> None:
        if self.min_reviews < 1 or self.cap < 1:
            raise ValueError("The minimum and the cap per book must be at least 1.")


DEFAULT_RULES = SamplingRules()


def with_working_columns(raw: DataFrame) -> DataFrame:
    """Add ``WORKING_COLUMNS`` to raw reviews, preserving the original columns."""
    votes = helpful_votes(F.col("helpful_vote"))
    values = (
        F.col("text"),
        F.col("title"),
        F.col("rating").try_cast("double"),
        votes,
        votes,
    )
    return raw.withColumns(dict(zip(WORKING_COLUMNS, values, strict=True)))


def valid_reviews(raw: DataFrame) -> DataFrame:
    """Filter to reviews that have an ASIN and text, and add the working columns."""
    return with_working_columns(raw.filter(is_valid()))


def helpfulness_order(tie_break: Sequence[str] = ("review_id",)) -> list[Column | str]:
    """Return the sort order used to cap a book's reviews: helpful votes descending, then ``tie_break``."""
    return [F.desc("helpful_up"), *tie_break]


def book_counts(raw: DataFrame, rules: SamplingRules = DEFAULT_RULES) -> DataFrame:
    """Return each book's valid review count (``n_reviews``), ``qualified`` flag and capped count (``n_capped``)."""
    return _with_capped_counts(
        raw.filter(is_valid()).groupBy("asin").agg(F.count("*").alias("n_reviews")),
        rules,
    )


def _with_capped_counts(counts: DataFrame, rules: SamplingRules) -> DataFrame:
    is_qualified = F.col("n_reviews") >= rules.min_reviews
    n_capped = F.when(is_qualified, F.least("n_reviews", F.lit(rules.cap))).otherwise(0)
    return counts.withColumns({"qualified": is_qualified, "n_capped": n_capped})


def qualified_reviews(
    raw: DataFrame, rules: SamplingRules = DEFAULT_RULES
) -> DataFrame:
    """Return all valid reviews of books that meet the minimum review count, without applying the cap."""
    return LookupTable(
        book_counts(raw, rules).filter("qualified").select("asin"), ["asin"]
    ).join(valid_reviews(raw))


def cap_reviews(
    raw: DataFrame,
    rules: SamplingRules = DEFAULT_RULES,
    tie_break: Sequence[str] = ("review_id",),
) -> DataFrame:
    """Return the most helpful valid reviews of each qualified book. ``tie_break`` orders reviews with equal votes.

    The minimum is checked after the top-k filter, so both rules share one shuffle and no task has to count all the
    reviews of a hot key.
    """
    order_by = helpfulness_order(tie_break)
    k = max(rules.cap, rules.min_reviews)
    regular_rows, hot_rows = split_hot_keys(raw, ["asin"])
    candidates = valid_reviews(regular_rows)
    if hot_rows is not None:
        candidates = candidates.unionByName(
            prefilter_top_k(valid_reviews(hot_rows), ["asin"], order_by, k)
        )
    return (
        top_k_per_group(candidates, ["asin"], order_by, k)
        .withColumn("_left", F.count("*").over(Window.partitionBy("asin")))
        .filter((F.col("_left") >= rules.min_reviews) & (F.col("rank") <= rules.cap))
        .drop("_left", "rank")
    )


def select_books(counts: DataFrame, rules: SamplingRules = DEFAULT_RULES) -> DataFrame:
    """Sample qualified books from ``book_counts`` until the cumulative review count reaches the target.

    Returns ``asin``, ``review_count`` and ``reviews_before``. The last book is included in full. Books are ordered by
    a hash of the seed and key, so the sample is independent of partitioning and a larger target only adds books.
    """
    sample_hash = F.md5(F.concat(F.lit(f"{rules.seed}:"), "asin"))
    books = counts.filter("qualified").select(
        "asin",
        F.col("n_capped").alias("review_count"),
        F.conv(F.substring(sample_hash, 1, _RANGE_PREFIX_LENGTH), 16, 10)
        .cast("int")
        .alias("range"),
    )
    return with_prefix_sum(
        books,
        [sample_hash, "asin"],
        F.col("review_count"),
        "reviews_before",
        below=rules.target,
    )


@dataclass(frozen=True)
class BookSample:
    """The sampled ``books`` and a single-row ``counts`` summary of the reviews and books remaining after each stage."""

    books: LookupTable
    counts: DataFrame
    rules: SamplingRules

    def reviews(
        self, raw: DataFrame, tie_break: Sequence[str] = ("review_id",)
    ) -> DataFrame:
        """Return the sampled books' capped reviews from ``raw``, without shuffling the texts of other books."""
        order_by = helpfulness_order(tie_break)
        cap = self.rules.cap
        candidates = self.books.join(valid_reviews(raw)).drop("review_count")
        return top_k_per_group(
            prefilter_top_k(candidates, ["asin"], order_by, cap),
            ["asin"],
            order_by,
            cap,
        ).drop("rank")


def draw_book_sample(
    raw: DataFrame, rules: SamplingRules = DEFAULT_RULES
) -> BookSample:
    """Sample books using only their review counts."""
    per_book = raw.groupBy("asin").agg(
        F.count("*").alias("n_rows"), F.count_if(is_valid()).alias("n_reviews")
    )
    counts = store(_with_capped_counts(per_book, rules))
    sampled_books = LookupTable(
        select_books(counts, rules).drop("reviews_before"), ["asin"]
    )
    return BookSample(sampled_books, _stage_counts(counts, sampled_books.table), rules)


def sample_books(raw: DataFrame, rules: SamplingRules = DEFAULT_RULES) -> DataFrame:
    """Sample books and return their capped reviews. The input must have a ``review_id`` column."""
    return draw_book_sample(raw, rules).reviews(raw)


def _stage_counts(counts: DataFrame, sampled_books: DataFrame) -> DataFrame:
    stage_aggs = {
        "n_rows": F.sum("n_rows"),
        "n_valid": F.sum("n_reviews"),
        "qualified_books": F.count_if("qualified"),
        "qualified_reviews": F.sum(F.when(F.col("qualified"), F.col("n_reviews"))),
        "capped_reviews": F.sum("n_capped"),
        "sampled_books": F.count("review_count"),
        "sampled_reviews": F.sum("review_count"),
    }
    books = counts.unionByName(sampled_books, allowMissingColumns=True)
    return books.agg(
        *(
            F.coalesce(count, F.lit(0)).alias(stage)
            for stage, count in stage_aggs.items()
        )
    )
