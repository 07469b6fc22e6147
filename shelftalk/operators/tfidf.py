"""TF-IDF scores and vectors."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.functions import weights
from shelftalk.functions.text import MIN_TOKEN_LENGTH, tokenize
from shelftalk.operators.preprocessing import to_sentences, with_tokens
from shelftalk.operators.skew import LookupTable
from shelftalk.operators.vocabulary import Vocabulary, document_frequencies
from shelftalk.sources.scratch import store

# The columns that ``count_terms`` derives from a sentence's tokens.
TERM_COLUMNS = ("n_tokens", "terms", "run_ends")


class Corpus:
    """Review sentences, tokenized and materialized once, and the vocabulary built from them.

    ``sentences`` has the review columns, with ``text`` replaced by ``pos``, ``sentence`` and the ``TERM_COLUMNS``.
    ``rows`` also includes one row with a null ``pos`` for each review that has no sentences.

    The methods share two parameters. ``sentences`` selects a subset of the corpus to process; weights still come from
    the full corpus. ``together`` names the downstream grouping columns, such as the book. The data is repartitioned
    by those columns, so later per-group operations need no further shuffle.
    """

    def __init__(
        self,
        reviews: DataFrame,
        stop_words: Collection[str] = (),
        review_key: Sequence[str] = ("review_id",),
        keep_text: bool = True,
        frozen: Vocabulary | None = None,
        min_token_length: int = MIN_TOKEN_LENGTH,
        once_per_review: Sequence[str] = (),
    ):
        """Split and tokenize the ``text`` of ``reviews`` without cleaning it. ``review_key`` identifies a review.

        All other columns are copied to every sentence, so select only the ones you need first. Columns listed in
        ``once_per_review`` are null after a review's first sentence. If ``keep_text`` is false, the ``sentence``
        column, which accounts for most of the data size, is dropped. If a ``frozen`` vocabulary is given, sentences
        are tokenized with its settings and scored against it, and do not contribute to the document frequencies.
        """
        token_rules = (
            (frozen.stop_words, frozen.min_token_length)
            if frozen
            else (stop_words, min_token_length)
        )
        self.review_key = list(review_key)
        self.sentence_key = [*review_key, "pos"]

        term_counts = count_terms(
            with_tokens(to_sentences(reviews, outer=True), *token_rules)
        )
        masked = term_counts.withColumns(
            {name: F.when(F.col("pos") == 0, F.col(name)) for name in once_per_review}
        )
        self.rows = store(masked if keep_text else masked.drop("sentence"))
        self.sentences = self.rows.filter(F.isnotnull("pos"))
        self.vocabulary = frozen or Vocabulary(
            document_frequencies(self.sentences, F.col("terms")), *token_rules
        )

    def tokenize(self, text: Column | str) -> Column:
        """Tokenize a title, phrase or other text with the corpus's tokenization rules."""
        return tokenize(
            text, self.vocabulary.stop_words, self.vocabulary.min_token_length
        )

    def scores(
        self, sentences: DataFrame | None = None, together: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per sentence and term, like ``explode_terms`` but with ``tfidf`` instead of the counts."""
        rows = self.sentences if sentences is None else sentences
        # A broadcast join preserves partitioning, so repartition before the explode, while the data is still compact.
        if together and self.vocabulary.is_broadcast:
            rows, together = rows.repartition(*together), ()
        scores = self.vocabulary.score(explode_terms(rows)).drop("n", "tf", "df")
        return scores.repartition(*together) if together else scores

    def sorted_scores(self, sentences: DataFrame, together: Sequence[str]) -> DataFrame:
        """Return ``scores`` sorted within each partition by ``together``, sentence and term."""
        sort_cols = [*together, *self.sentence_key]
        if not self.vocabulary.is_broadcast:
            return self.scores(sentences, together).sortWithinPartitions(
                *sort_cols, "term"
            )
        # The explode and broadcast join preserve row order, so sort one row per sentence instead of one per term.
        return self.scores(
            sentences.repartition(*together).sortWithinPartitions(*sort_cols)
        )

    def fold(
        self,
        *aggregates: Column,
        sentences: DataFrame | None = None,
        together: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate ``scores`` per sentence. Sentences without tokens are omitted."""
        rows = self.sentences if sentences is None else sentences
        text_aggs = [sentence_text()] if "sentence" in rows.columns else []
        passthrough_cols = rows.drop(
            *self.sentence_key, "sentence", *TERM_COLUMNS
        ).columns
        return (
            self.scores(rows, together)
            .groupBy(*self.sentence_key, *passthrough_cols)
            .agg(*text_aggs, *aggregates)
        )

    def vectors(
        self, sentences: DataFrame | None = None, together: Sequence[str] = ()
    ) -> DataFrame:
        """Return each sentence with its ``tfidf_vector``. Sentences without tokens are omitted."""
        return self.fold(
            collect_vector(F.col("tfidf")),
            sentences=sentences,
            together=together or self.review_key,
        )


def count_terms(tokenized: DataFrame) -> DataFrame:
    """Replace ``tokens`` with the count ``n_tokens``, the distinct ``terms`` in ascending order, and ``run_ends``.

    ``run_ends`` holds the cumulative token count at each term. It is null in the common case where a sentence has no
    repeated tokens.
    """
    has_repeats = F.size("terms") < F.col("n_tokens")
    return (
        tokenized.withColumn("tokens", F.sort_array("tokens"))
        .withColumns(
            {"n_tokens": F.size("tokens"), "terms": F.array_distinct("tokens")}
        )
        .withColumn(
            "run_ends", F.when(has_repeats, weights.run_end_offsets(F.col("tokens")))
        )
        .drop("tokens")
    )


def explode_terms(term_counts: DataFrame) -> DataFrame:
    """Explode ``count_terms`` output to one row per sentence and ``term``, with count ``n`` and term frequency ``tf``.

    ``is_first`` flags the first row of each sentence. The ``sentence`` column, if present, is populated only on that
    row to avoid sorting or shuffling the text once per term. Use ``sentence_text`` to recover it when regrouping.
    """
    term_pos = F.col("_place")
    n = F.coalesce(weights.run_length(F.col("run_ends"), term_pos), F.lit(1))
    new_cols = {"n": n, "tf": n / F.col("n_tokens"), "is_first": term_pos == 0}
    if "sentence" in term_counts.columns:
        new_cols["sentence"] = F.when(term_pos == 0, F.col("sentence"))
    # With a non-outer explode, Spark would add a filter for empty arrays that evaluates ``terms`` a second time.
    exploded = term_counts.select(
        "*", F.posexplode_outer("terms").alias("_place", "term")
    ).filter(term_pos.isNotNull())
    return exploded.withColumns(new_cols).drop("_place", *TERM_COLUMNS)


def term_frequency_rows(tokenized: DataFrame) -> DataFrame:
    """Explode ``tokens`` into ``term``, ``n`` and ``tf``, one row per sentence and distinct token, with no shuffle."""
    return explode_terms(count_terms(tokenized.drop("sentence"))).drop("is_first")


def sentence_text() -> Column:
    """Aggregate to the group's only non-null ``sentence``. Avoids ``first``, which copies the text for every row."""
    return F.get(F.collect_list("sentence"), 0).alias("sentence")


def collect_vector(tfidf: Column) -> Column:
    """Aggregate rows into ``tfidf_vector``, an array of ``(term, tfidf)`` sorted by term ascending."""
    return F.sort_array(F.collect_list(F.struct("term", tfidf.alias("tfidf")))).alias(
        "tfidf_vector"
    )


def build_indexed_unit_vectors(corpus: Corpus, indexed_terms: DataFrame) -> DataFrame:
    """Build a sparse vector per sentence, as ascending term ``indices`` and L2-normalized ``weights``."""
    entry = F.struct("number", (F.col("tf") * F.col("idf")).alias("tfidf"))
    vectors = (
        LookupTable(indexed_terms, ["term"], uses="df")
        .join(explode_terms(corpus.sentences))
        .groupBy(corpus.sentence_key)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return vectors.select(
        *corpus.sentence_key,
        F.col("entries.number").alias("indices"),
        weights.l2_normalize("entries.tfidf").alias("weights"),
    )


def book_level_tfidf(tokenized: DataFrame) -> DataFrame:
    """Compute ``(asin, term, n, n_books, tfidf)``, treating all reviews of a book as one document."""
    counts = store(
        tokenized.filter(F.isnotnull("asin"))
        .select("asin", F.explode("tokens").alias("term"))
        .groupBy("asin", "term")
        .agg(F.count("*").alias("n"))
    )
    book_sizes = counts.groupBy("asin").agg(
        F.sum("n").alias("n_tokens"), F.count("*").alias("n_terms")
    )
    books = LookupTable(book_sizes, ["asin"], uses="n_terms")
    terms = LookupTable(
        counts.groupBy("term").agg(F.count("*").alias("n_books")),
        ["term"],
        uses="n_books",
    )
    tfidf = (
        F.col("n")
        / F.col("n_tokens")
        * weights.idf(books.table.count(), F.col("n_books"))
    )
    return books.join(terms.join(counts), costly=True).select(
        "asin", "term", "n", "n_books", tfidf.alias("tfidf")
    )
