"""Tables maintained incrementally by streaming queries. Each micro-batch upserts only the keys it changed.

These tables accept arbitrarily late data, so none of them uses a watermark.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelftalk.operators import preprocessing, sampling
from shelftalk.operators.ranking import prefilter_top_k, top_k_per_group
from shelftalk.operators.sampling import DEFAULT_RULES, SamplingRules
from shelftalk.operators.skew import LookupTable
from shelftalk.operators.vocabulary import Vocabulary, document_frequencies
from shelftalk.sources import schemas
from shelftalk.sources.keyed_table import KeyedTable
from shelftalk.sources.scratch import scratch_scope
from shelftalk.streaming.arrivals import deduplicate_deliveries, start


class LiveTable(ABC):
    """A ``KeyedTable`` with one version per micro-batch. Commits are idempotent, so replayed batches are safe."""

    def __init__(self, table: KeyedTable, settings: object = None):
        """``settings`` is the configuration the stored rows depend on; it must not change when the stream resumes."""
        self.table, self._settings = table, settings

    def follow(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume updating the table from ``stream``. See ``start`` for the trigger ``interval``.

        The checkpoint is stored in the table directory because its batch IDs are the table's version numbers.
        """
        self.table.pin_settings(self._settings)
        writer = (
            self._prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._commit)
        )
        return start(writer, f"{self.table.path}/checkpoint", interval)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the latest committed micro-batch."""

    @abstractmethod
    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    def _new_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for one micro-batch of the prepared stream."""
        return batch_df

    @scratch_scope()
    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.commit(batch_id, self._new_rows(batch_df)):
            # The batch is already committed, but Spark saves streaming state only when the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()


class BookCounts(LiveTable):
    """The number of valid reviews per book, from a stream of raw reviews."""

    def __init__(
        self, spark: SparkSession, path: str, rules: SamplingRules = DEFAULT_RULES
    ):
        super().__init__(
            KeyedTable(spark, path, "asin", "asin string, n_reviews bigint")
        )
        self._rules = rules

    def read(self) -> DataFrame:
        """Return ``(asin, n_reviews, qualified)`` for each book."""
        return self.table.read().withColumn(
            "qualified", F.col("n_reviews") >= self._rules.min_reviews
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return sampling.book_counts(stream)


class MostHelpfulReviews(LiveTable):
    """The top ``rules.cap`` reviews per book by helpfulness, from a stream of raw reviews with a ``review_id``.

    Each book is stored as one row with its review count and at most ``cap`` review IDs. Each micro-batch is reduced
    to the same form before merging, so hot keys do not increase the merge cost.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: SamplingRules = DEFAULT_RULES
    ):
        schema = "asin string, n_seen bigint, best array<struct<minus_votes:bigint,review_id:bigint>>"
        super().__init__(KeyedTable(spark, path, "asin", schema), {"cap": rules.cap})
        self._rules = rules

    def read(self) -> DataFrame:
        """Return ``(asin, rank, review_id, helpful_up, n_seen)`` for books that meet the minimum review count."""
        qualified_books = self.table.read().filter(
            F.col("n_seen") >= self._rules.min_reviews
        )
        return qualified_books.select(
            "*", F.posexplode("best").alias("place", "review")
        ).select(
            "asin",
            (F.col("place") + 1).alias("rank"),
            "review.review_id",
            (-F.col("review.minus_votes")).cast("int").alias("helpful_up"),
            "n_seen",
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return sampling.valid_reviews(stream).select("asin", "review_id", "helpful_up")

    def _new_rows(self, batch_df: DataFrame) -> DataFrame:
        order_by = sampling.helpfulness_order()
        cap = self._rules.cap
        review_struct = F.struct(
            (-F.col("helpful_up").cast("bigint")).alias("minus_votes"), "review_id"
        )
        top_reviews = top_k_per_group(
            prefilter_top_k(batch_df, ["asin"], order_by, cap), ["asin"], order_by, cap
        )
        incoming_df = top_reviews.groupBy("asin").agg(
            F.collect_list(review_struct).alias("arrived")
        )
        batch_counts = LookupTable(batch_df.groupBy("asin").count(), ["asin"])
        existing_df = self.table.read(
            restrict=lambda df: batch_counts.join(df).drop("count")
        )
        joined_df = batch_counts.join(incoming_df).join(existing_df, "asin", "left")
        return joined_df.select(
            "asin",
            (F.col("count") + F.coalesce("n_seen", F.lit(0))).alias("n_seen"),
            F.slice(
                F.sort_array(F.concat("arrived", F.coalesce("best", F.array()))), 1, cap
            ).alias("best"),
        )


class TermWeights(LiveTable):
    """Document frequencies and the total sentence count, from a stream of reviews."""

    def __init__(
        self, spark: SparkSession, path: str, stop_words: Collection[str] = ()
    ):
        super().__init__(
            KeyedTable(spark, path, "term", schemas.TERM_COUNTS), sorted(stop_words)
        )
        self._stop_words = stop_words

    def vocabulary(self) -> Vocabulary:
        """Return a ``Vocabulary`` for scoring, as of the latest committed micro-batch."""
        return Vocabulary(self.table.read())

    def read(self) -> DataFrame:
        """Return ``(term, df, total_sentences, idf)``. IDF is not stored, as each batch changes it for all terms."""
        vocabulary = self.vocabulary()
        total_sentences = (
            F.lit(vocabulary.n_sentences).cast("bigint").alias("total_sentences")
        )
        return vocabulary.terms().select("term", "df", total_sentences, "idf")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return document_frequencies(
            preprocessing.tokenized_sentences(stream.select("text"), self._stop_words)
        )


class DailyProfile(LiveTable):
    """Review feed metrics per UTC change date: total deliveries, late deliveries and reviews passing preprocessing.

    Row-level metrics are computed before deduplication, so no text is shuffled and the state is one ID per delivery.
    """

    def __init__(self, spark: SparkSession, path: str, late_after_hours: int = 24):
        schema = "change_date date, n_deliveries bigint, n_late bigint, n_kept bigint, avg_text_length double"
        super().__init__(
            KeyedTable(spark, path, "change_date", schema),
            {"late_after_hours": late_after_hours},
        )
        self._late_after_micros = late_after_hours * 3_600_000_000

    def read(self) -> DataFrame:
        """Return one row per day, including all late deliveries processed so far."""
        return self.table.read()

    def _prepare(self, stream: DataFrame) -> DataFrame:
        changed_at_micros = F.unix_micros("changed_at")
        text_length = F.col("text_length")
        delivery_metrics = preprocessing.clean_reviews(
            stream.filter(F.isnotnull("changed_at"))
        ).select(
            "delivery_id",
            F.date_from_unix_date(
                F.floor(F.unix_seconds("changed_at") / 86_400).cast("int")
            ).alias("change_date"),
            (
                F.unix_micros("received_at") - changed_at_micros
                > self._late_after_micros
            ).alias("late"),
            F.when(preprocessing.DEFAULT_LIMITS.admit(text_length), text_length).alias(
                "kept_length"
            ),
        )
        return (
            deduplicate_deliveries(delivery_metrics)
            .groupBy("change_date")
            .agg(
                F.count("*").alias("n_deliveries"),
                F.count_if("late").alias("n_late"),
                F.count("kept_length").alias("n_kept"),
                F.avg("kept_length").alias("avg_text_length"),
            )
        )
