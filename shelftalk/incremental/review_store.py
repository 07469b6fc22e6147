"""The persisted review corpus, updated from a change feed that may contain late or replayed messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.operators.ranking import top_k_per_group
from shelftalk.sources import schemas
from shelftalk.sources.keyed_table import KeyedTable
from shelftalk.sources.scratch import scratch_scope, store

_RECENCY_COLUMNS = ("changed_at", "delivery_id")


class ReviewStore:
    """The ``reviews`` table, with the ``changed_at`` and ``delivery_id`` of each row's source message.

    Messages with a null ``review_id`` or ``changed_at`` are routed to the ``quarantine`` table.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{schemas.REVIEW}, changed_at timestamp, delivery_id bigint"
        self.reviews = KeyedTable(spark, f"{path}/reviews", "review_id", schema)
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", "delivery_id", schemas.FEED_MESSAGE
        )

    def load_export(self, export_df: DataFrame) -> None:
        """Initialize the store from an export. This is a no-op if the store is already initialized."""
        null_metadata = {
            "changed_at": F.lit(None).cast("timestamp"),
            "delivery_id": F.lit(None).cast("bigint"),
        }
        self.reviews.commit(0, export_df.withColumns(null_metadata))

    def merge(self, messages_df: DataFrame) -> None:
        """Upsert a batch of feed messages, writing only new and updated reviews.

        A message replaces a stored review only if it is newer, ordered by ``changed_at`` and then ``delivery_id``.
        Merging is therefore independent of batch order and idempotent: replaying a batch writes nothing.
        """
        is_valid = F.isnotnull("review_id") & F.isnotnull("changed_at")
        invalid_df = messages_df.filter(~is_valid).dropDuplicates(["delivery_id"])
        quarantined_ids_df = self.quarantine.read().select(
            F.col("delivery_id").alias("known")
        )
        _commit_if_not_empty(
            self.quarantine,
            invalid_df.join(
                quarantined_ids_df, F.expr("delivery_id <=> known"), "left_anti"
            ),
        )

        latest_df = top_k_per_group(
            messages_df.filter(is_valid),
            ["review_id"],
            [F.desc(name) for name in _RECENCY_COLUMNS],
            1,
        )
        # Any message supersedes an exported row, so those rows are pruned using file statistics and never joined.
        stored_df = self.reviews.read(
            restrict=lambda df: df.filter(F.isnotnull("delivery_id"))
        )
        joined_df = latest_df.join(
            stored_df.select("review_id", F.struct(*_RECENCY_COLUMNS).alias("stored")),
            "review_id",
            "left",
        )
        upserts_df = joined_df.filter(
            F.isnull("stored") | (F.struct(*_RECENCY_COLUMNS) > F.col("stored"))
        )
        _commit_if_not_empty(self.reviews, upserts_df)


def _commit_if_not_empty(table: KeyedTable, df: DataFrame) -> None:
    """Commit ``df`` as a new table version unless it is empty."""
    with scratch_scope():
        if not (changes_df := store(df)).isEmpty():
            table.commit(table.next_version(), changes_df)


def split_by_arrival_time(feed_df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a feed backlog into batches covering equal ``received_at`` intervals, in arrival order."""
    arrival_micros = F.unix_micros("received_at")
    start, end = (
        micros or 0
        for micros in feed_df.agg(F.min(arrival_micros), F.max(arrival_micros)).first()
    )
    interval = (end - start) // n_batches + 1
    return [
        feed_df.filter(
            arrival_micros.between(start + i * interval, start + (i + 1) * interval - 1)
        )
        for i in range(n_batches)
    ]
