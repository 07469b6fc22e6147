"""Low-cost statistics for sizing a run. Only small aggregates are shuffled, never the tokens."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftalk.functions import text
from shelftalk.functions.evaluation import with_column_once
from shelftalk.operators import preprocessing, sampling
from shelftalk.operators.vocabulary import SENTENCE_COUNT_TERM, explode_counted_terms
from shelftalk.sources.scratch import store

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# A frequent-items sketch overcounts by at most this factor * input size / number of tracked items.
_OVERCOUNT_FACTOR = 3.5
_SKETCH_CAPACITIES = (45_000, 1_000_000)
_SKETCH_MERGE_FAN_IN = 256


def estimate_vocabulary_size(
    tokenized: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Return exact token counts and approximate distinct term counts, per book and for the corpus.

    Builds a HyperLogLog sketch per book, which stays compact for small books, and unions them for the corpus estimate.
    The default precision gives a relative error of about 1%.
    """
    book_sketches = (
        tokenized.select("asin", F.explode("tokens").alias("term"))
        .groupBy("asin")
        .agg(
            F.count("*").alias("n_tokens"),
            F.hll_sketch_agg("term", precision_bits).alias("sketch"),
        )
    )
    book_stats = book_sketches.select(
        F.lit("book").alias("scope"),
        "asin",
        "n_tokens",
        F.hll_sketch_estimate("sketch").alias("n_terms"),
    )
    corpus_stats = book_sketches.agg(
        F.lit("corpus").alias("scope"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("n_tokens"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_terms"),
    )
    return book_stats.unionByName(corpus_stats, allowMissingColumns=True)


def estimate_frequent_terms(
    tokenized: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return frequent terms with their approximate document frequency, ``df_estimate``.

    Includes every term that occurs in at least ``min_share`` of the sentences, and none below half that threshold.
    Estimates overcount by less than ``min_share / 2`` of the sentences. The sketch's error bound depends on the number
    of terms per sentence, so it is checked afterwards and a larger sketch is used if it does not hold.
    """
    terms = tokenized.select(
        F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_FAN_IN)).alias("salt"),
        explode_counted_terms(),
    )
    for capacity in _SKETCH_CAPACITIES:
        sketch = store(_build_sketch(terms, capacity))
        totals = sketch.select("terms", "sentences").first()
        n_slots = 2 ** (capacity * 4 // 3).bit_length()
        if (
            totals is None
            or _OVERCOUNT_FACTOR * totals.terms / n_slots
            < min_share / 2 * totals.sentences
        ):
            return (
                sketch.select("sentences", F.inline("items"))
                .filter(
                    (F.col("count") >= min_share * F.col("sentences"))
                    & (F.col("item") != SENTENCE_COUNT_TERM)
                )
                .select(
                    F.col("item").alias("term"), F.col("count").alias("df_estimate")
                )
            )
    raise ValueError(
        f"No sketch is large enough for a share of {min_share}; count the document frequencies exactly."
    )


def _build_sketch(terms: DataFrame, capacity: int) -> DataFrame:
    """Return at most one row with the tracked ``items`` and their counts, merging per-task sketches in two stages."""
    partial_sketches = terms.groupBy("salt").agg(
        F.expr(f"approx_top_k_accumulate(term, {capacity})").alias("sketch"),
        F.count("*").alias("terms"),
        F.count_if(F.col("term") == SENTENCE_COUNT_TERM).alias("sentences"),
    )
    # Group by a constant so that empty partitions do not emit an empty sketch, which Spark cannot combine.
    return partial_sketches.groupBy(F.lit(0).alias("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {capacity})"
        ).alias("items"),
        F.sum("terms").alias("terms"),
        F.sum("sentences").alias("sentences"),
    )


def length_quantiles(
    reviews: DataFrame,
    stop_words: Collection[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute percentiles of text length, sentences per review, tokens per sentence and reviews per book."""

    def make_metric(name: str, value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("measure"), value.cast("bigint").alias("value")
        )

    length = F.col("text_length")
    valid_text = F.when(preprocessing.DEFAULT_LIMITS.admit(length), F.col("text"))
    token_counts = F.transform(text.tokens_by_sentence(valid_text, stop_words), F.size)
    per_review = F.concat(
        F.array(
            make_metric("text_length", length),
            make_metric("sentences_per_review", F.size("sizes")),
        ),
        F.transform("sizes", lambda size: make_metric("tokens_per_sentence", size)),
    )
    text_metrics = (
        with_column_once(preprocessing.clean_reviews(reviews), "sizes", token_counts)
        .select(F.inline(per_review))
        .filter((F.col("value") > 0) | (F.col("measure") == "text_length"))
    )
    per_book = F.array(make_metric("reviews_per_book", F.col("n_reviews")))
    book_metrics = sampling.book_counts(reviews).select(F.inline(per_book))
    return count_quantiles(text_metrics.unionByName(book_metrics), percentiles)


def count_quantiles(metrics: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute exact percentiles as ``(measure, pct, n, estimate)`` from ``(measure, value)`` rows of counts.

    Counts that sum to T have fewer than sqrt(2T) + 1 distinct values, so their histogram is both exact and smaller
    than the quantile sketches of many tasks would be.
    """
    window = Window.partitionBy("measure")
    return (
        metrics.groupBy("measure", "value")
        .count()
        .withColumns(
            {
                "n": F.sum("count").over(window),
                "up_to": F.sum("count").over(window.orderBy("value")),
            }
        )
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter(100 * F.col("up_to") >= F.col("pct") * F.col("n"))
        .groupBy("measure", "pct", "n")
        .agg(F.min("value").alias("estimate"))
    )
