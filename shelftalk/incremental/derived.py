"""Tables derived from the review store and refreshed incrementally from its changes.

Each table is committed under the source version it reflects. That version identifies the unprocessed changes and
makes a refresh idempotent, whether it is rerun or restarted after an interruption.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftalk.incremental.review_store import ReviewStore
from shelftalk.operators import sampling
from shelftalk.operators.preprocessing import tokenized_sentences
from shelftalk.operators.skew import LookupTable
from shelftalk.operators.vocabulary import (
    Vocabulary,
    explode_counted_terms,
    document_frequencies,
)
from shelftalk.sources import schemas
from shelftalk.sources.keyed_table import KeyedTable
from shelftalk.sources.scratch import scratch_scope, store


class DerivedTable(ABC):
    """Base class for tables that are built once from the full store and then updated incrementally."""

    def __init__(self, source: ReviewStore, table: KeyedTable, settings: object):
        self.source = source
        self.table = table
        self._settings = settings

    @scratch_scope()
    def refresh(self) -> None:
        """Update the table to the latest version of the store."""
        self.table.pin_settings(self._settings)
        table_version = self.table.latest_version()
        source_version = self.source.reviews.latest_version()
        if source_version is None or table_version == source_version:
            return
        if table_version is None:
            self.table.commit(
                source_version, self._build(self.source.reviews.read(source_version))
            )
        else:
            self._update(table_version, source_version)

    @abstractmethod
    def _build(self, reviews_df: DataFrame) -> DataFrame:
        """Compute the full table from a snapshot of all reviews."""

    @abstractmethod
    def _update(self, from_version: int, to_version: int) -> None:
        """Apply the source changes made after ``from_version`` and commit the result as ``to_version``."""


class TermStatistics(DerivedTable):
    """Per-term document frequencies and the total sentence count."""

    def __init__(self, source: ReviewStore, path: str, stop_words: Collection[str]):
        table = KeyedTable(source.reviews.spark, path, "term", schemas.TERM_COUNTS)
        super().__init__(source, table, sorted(stop_words))
        self._stop_words = stop_words

    def vocabulary(self) -> Vocabulary:
        """Return the current statistics as a ``Vocabulary`` for scoring."""
        return Vocabulary(self.table.read(), self._stop_words)

    def _build(self, reviews_df: DataFrame) -> DataFrame:
        return document_frequencies(
            tokenized_sentences(reviews_df.select("text"), self._stop_words)
        )

    def _update(self, from_version: int, to_version: int) -> None:
        before_df, after_df = (
            df.select("text")
            for df in self.source.reviews.replacements(from_version, to_version)
        )
        # Skip tokenizing texts whose net count is unchanged, e.g. when only the votes were updated.
        text_deltas_df = (
            before_df.withColumn("copies", F.lit(-1))
            .unionByName(after_df.withColumn("copies", F.lit(1)))
            .groupBy("text")
            .agg(F.sum("copies").alias("copies"))
            .filter(F.col("copies") != 0)
        )
        merged_df = (
            tokenized_sentences(text_deltas_df, self._stop_words)
            .select(explode_counted_terms(), "copies")
            .groupBy("term")
            .agg(F.sum("copies").alias("change"))
            .filter(F.col("change") != 0)
            .join(self.table.read(), "term", "left")
            .withColumn("df", F.coalesce("df", F.lit(0)) + F.col("change"))
        )
        self.table.commit(to_version, merged_df, removed=F.col("df") == 0)


class CappedCorpus(DerivedTable):
    """The most helpful reviews of each eligible book."""

    def __init__(
        self,
        source: ReviewStore,
        path: str,
        rules: sampling.SamplingRules = sampling.DEFAULT_RULES,
    ):
        schema = "asin string, review_id bigint, helpful_up int, reviewText string"
        super().__init__(
            source, KeyedTable(source.reviews.spark, path, "asin", schema), rules
        )
        self._rules = rules

    def moves_since(self, version: int) -> DataFrame:
        """Return ``(asin, review_id, change)`` for reviews 'added' to or 'removed' from a book after ``version``."""
        before_df, after_df = self.table.replacements(version)
        deltas_df = (
            before_df.withColumn("balance", F.lit(-1))
            .unionByName(after_df.withColumn("balance", F.lit(1)))
            .groupBy("asin", "review_id")
            .agg(F.sum("balance").alias("balance"))
        )
        change_type = F.when(F.col("balance") > 0, "added").otherwise("removed")
        return deltas_df.filter(F.col("balance") != 0).select(
            "asin", "review_id", change_type.alias("change")
        )

    def _build(self, reviews_df: DataFrame) -> DataFrame:
        return sampling.cap_reviews(reviews_df, self._rules)

    def _update(self, from_version: int, to_version: int) -> None:
        before_df, after_df = (
            df.select("asin")
            for df in self.source.reviews.replacements(from_version, to_version)
        )
        affected_books = LookupTable(
            before_df.unionByName(after_df).dropna().distinct(), ["asin"]
        )
        # A review previously excluded by the cap can qualify again, so re-rank all reviews of each affected book.
        reviews_df = self.source.reviews.read(to_version, restrict=affected_books.join)
        capped_df = self._build(
            store(reviews_df.select("review_id", *schemas.RAW_REVIEW_COLUMNS))
        )
        self.table.commit(
            to_version,
            affected_books.table.join(capped_df, "asin", "left"),
            removed=F.isnull("review_id"),
        )
