"""Streaming file sources, deduplication and query startup."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelftalk.sources.review_lines import to_raw_lines, parse_reviews

FILES_PER_BATCH = 1000


def read_raw_review_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream reviews from JSON Lines files using the raw review schema. Malformed lines are skipped."""
    text_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        path, lineSep="\n"
    )
    return parse_reviews(to_raw_lines(text_df))


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream rows from incoming Parquet files."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate by ``delivery_id``. Replays can arrive at any time, so every ID is kept in state indefinitely.

    Spark shuffles all rows of a stream before dropping duplicates. Each Arrow batch is therefore deduplicated locally
    first, so that a heavily replayed message cannot overload the task that holds its state.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["delivery_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    return feed.mapInArrow(deduplicate_within_batches, feed.schema).dropDuplicates(
        ["delivery_id"]
    )


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from ``checkpoint_path``.

    With a trigger ``interval`` such as '5 minutes', the query runs indefinitely. Without one, it processes all
    available data in micro-batches and then stops.
    """
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()
