"""Reports for tuning the sampling rules: how much data they retain and what bias they introduce."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftalk.functions import text, weights
from shelftalk.functions.reviews import valid_star_rating
from shelftalk.operators import preprocessing, sampling
from shelftalk.operators.sampling import DEFAULT_RULES, SamplingRules
from shelftalk.operators.vocabulary import Vocabulary, document_frequencies


def threshold_sweep(
    counts: DataFrame, minimums: Sequence[int], caps: Sequence[int]
) -> DataFrame:
    """Compute corpus size and balance for each combination of minimum and cap, given ``book_counts`` output."""
    n_reviews = F.col("n_reviews")
    n_books = F.col("count")
    # Append a null row to the histogram so that every combination appears in the result, even with no books.
    histogram = (
        counts.groupBy("n_reviews")
        .count()
        .unionByName(counts.sparkSession.range(1), allowMissingColumns=True)
    )
    n_capped = F.when(n_reviews >= F.col("min_reviews"), F.least(n_reviews, "cap"))
    return (
        histogram.withColumn("min_reviews", F.explode(F.lit(list(minimums))))
        .withColumn("cap", F.explode(F.lit(list(caps))))
        .groupBy("min_reviews", "cap")
        .agg(
            F.sum(F.when(n_capped.isNotNull(), n_books)).alias("n_books"),
            F.sum(F.when(n_capped < n_reviews, n_books)).alias("books_cut"),
            F.sum(n_capped * n_books).alias("reviews_kept"),
            (F.max(n_capped) / F.sum(n_capped * n_books)).alias("largest_share"),
        )
        .fillna(0, ["n_books", "books_cut", "reviews_kept"])
    )


def rating_bias(raw: DataFrame, rules: SamplingRules = DEFAULT_RULES) -> DataFrame:
    """Compute the rating distribution, with mean votes and text length, for valid, capped and sampled reviews."""
    # Compute the metrics up front so that ranking shuffles lengths instead of full texts.
    stars = F.coalesce(valid_star_rating(F.col("rating")), F.lit(0))
    with_metrics = raw.withColumns({"stars": stars, "length": F.length("text")})
    valid = sampling.valid_reviews(with_metrics).withColumn("stage", F.lit("valid"))
    capped = sampling.draw_book_sample(raw, rules).books.join(
        sampling.cap_reviews(with_metrics, rules), "left"
    )
    later_stages = F.when(F.isnull("review_count"), F.lit(["capped"])).otherwise(
        F.lit(["capped", "sampled"])
    )
    return (
        valid.unionByName(
            capped.withColumn("stage", F.explode(later_stages)).drop("review_count")
        )
        .groupBy("stage", "stars")
        .agg(
            F.count("*").alias("n_reviews"),
            (
                F.count("*") / F.sum(F.count("*")).over(Window.partitionBy("stage"))
            ).alias("share"),
            F.avg("helpful_up").alias("avg_helpful"),
            F.avg("length").alias("avg_length"),
        )
    )


def book_attrition(
    capped: DataFrame, stop_words: Collection[str], rules: SamplingRules = DEFAULT_RULES
) -> DataFrame:
    """Count each capped book's reviews after cleaning and after tokenization, and flag books below the minimum."""
    has_valid_length = preprocessing.DEFAULT_LIMITS.admit(F.col("text_length"))
    sentences = text.split_sentences("text")
    has_token = F.exists(
        sentences, lambda sentence: F.size(text.tokenize(sentence, stop_words)) > 0
    )
    return (
        preprocessing.clean_reviews(capped)
        .groupBy("asin")
        .agg(
            F.count("*").alias("n_capped"),
            F.count_if(has_valid_length).alias("n_kept"),
            F.count(F.when(has_valid_length & has_token, True)).alias("n_scored"),
        )
        .withColumn("below_minimum", F.col("n_scored") < rules.min_reviews)
    )


def idf_drift(
    reviews: DataFrame, sample: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Compare each term's document frequency and IDF between the full corpus and a sample."""
    corpus_vocab, sample_vocab = (
        Vocabulary(
            document_frequencies(
                preprocessing.tokenized_sentences(dataset.select("text"), stop_words)
            )
        )
        for dataset in (reviews, sample)
    )
    sample_doc_freq = F.coalesce("df", F.lit(0))
    return (
        corpus_vocab.terms()
        .withColumnsRenamed({"df": "corpus_df", "idf": "corpus_idf"})
        .join(sample_vocab.table, "term", "left")
        .withColumns(
            {
                "sample_df": sample_doc_freq,
                "sample_idf": weights.idf(sample_vocab.n_sentences, sample_doc_freq),
            }
        )
        .drop("df")
    )
