"""Exact deduplication using content-defined chunking.

A rolling hash picks the chunk boundaries, so a shared passage is split the same way regardless of its offset. Each
distinct chunk gets an identifier that is verified against its bytes. A text's *recipe* is the ordered list of its chunk
identifiers, so two texts are equal if and only if their recipes are, even when chunk hashes collide.

Chunk bytes are shuffled once, as each task's distinct chunks. Later steps shuffle only recipes, about 1% of the size.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftalk.llm.documents import document_key, filter_kept_documents, null_to_empty
from shelftalk.llm.workers import apply_to_batches
from shelftalk.operators.skew import LookupTable
from shelftalk.sources.scratch import store

# One fixed random number per byte value. The gear hash sums them over a sliding window, shifting older bytes further.
_GEAR = np.frombuffer(hashlib.shake_128(b"gear").digest(256 * 4), "<u4")
_WINDOW_BYTES = 32


@dataclass(frozen=True)
class Chunker:
    """Splits data into chunks of ``min_bytes`` to ``max_bytes``, at boundaries that average ``gap_bytes`` apart.

    Lowering ``digest_bits`` only causes more digest collisions; chunk identifiers remain exact.
    """

    min_bytes: int = 512
    gap_bytes: int = 1024
    max_bytes: int = 8192
    digest_bits: int = 64

    def __post_init__(self) -> None:
        if not (
            0 < self.min_bytes <= self.max_bytes
            and self.gap_bytes > 1
            and 0 < self.digest_bits <= 64
        ):
            raise ValueError(
                "Chunk sizes must be positive and in order, and a digest has 1 to 64 bits."
            )

    def cuts(self, data: bytes) -> Iterator[int]:
        """Yield the end offset of each chunk of ``data``. Empty data produces one empty chunk."""
        boundaries = self._places(data) if len(data) > self.min_bytes else []
        end = 0
        while True:
            index = bisect_left(boundaries, end + self.min_bytes)
            end = min(
                boundaries[index] if index < len(boundaries) else len(data),
                end + self.max_bytes,
            )
            yield end
            if end == len(data):
                return

    def _places(self, data: bytes) -> list[int]:
        rolling_hashes = _GEAR.take(np.frombuffer(data, np.uint8))
        window_size = 1
        while window_size < _WINDOW_BYTES:
            rolling_hashes[window_size:] += rolling_hashes[:-window_size] << window_size
            window_size *= 2
        return (np.flatnonzero(rolling_hashes < 2**32 // self.gap_bytes) + 1).tolist()


def split_into_chunks(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Explode each text into one row per ``chunk``, with its 0-based index ``place``, ``digest`` and text SHA-256."""

    def split_batch(texts: pa.Array) -> Iterator[list[bytes]]:
        for data in texts.to_pylist():
            ends = list(chunker.cuts(data))
            yield [data[start:end] for start, end in zip([0, *ends], ends)]

    text_bytes = null_to_empty("text").cast("binary")
    chunked_docs = docs.select(
        document_key().alias("identity"),
        F.sha2(text_bytes, 256).alias("text_sha256"),
        apply_to_batches(split_batch, text_bytes, "array<binary>").alias("chunks"),
    )
    chunks = chunked_docs.select(
        "identity", "text_sha256", F.posexplode("chunks").alias("place", "chunk")
    )
    return chunks.withColumn(
        "digest", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - chunker.digest_bits)
    )


def build_recipes(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return each document's ``recipe`` and ``n_rows``, the number of rows with the same id and text.

    A chunk is identified by its ``digest`` and a ``variant`` number that distinguishes chunks with colliding digests.
    """
    chunks = _with_collision_variant(split_into_chunks(docs, chunker))
    ordered_chunks = F.sort_array(
        F.collect_set(
            F.struct("place", F.struct("digest", "variant").alias("identifier"))
        )
    )
    per_document = chunks.groupBy("identity", "text_sha256")
    return per_document.agg(
        ordered_chunks["identifier"].alias("recipe"),
        F.count_if(F.col("place") == 0).alias("n_rows"),
    )


def find_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return one row per input row, with its duplicate group's ``group_size`` and ``keep_id``, and a ``kept`` flag.

    Texts are compared without normalization, treating null as empty. Each group keeps its largest ``doc_id``, or null
    if it has no other. Of rows with that id and text, exactly one is kept. Long texts need no special handling.
    """
    recipes = store(build_recipes(docs, chunker))
    groups = recipes.groupBy("recipe").agg(
        F.max("identity.doc_id").alias("keep_id"), F.sum("n_rows").alias("size")
    )
    joined = LookupTable(groups.filter("size > 1"), ["recipe"], uses="size").join(
        recipes, "left"
    )
    doc_id = F.col("identity.doc_id")
    keep_id = F.coalesce("keep_id", doc_id)
    return joined.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "n_rows"))
    ).select(
        doc_id,
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (doc_id.eqNullSafe(keep_id) & (F.col("repeat") == 1)).alias("kept"),
        "text_sha256",
        "identity",
    )


def drop_exact_duplicates(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, chunker))


def _with_collision_variant(chunks: DataFrame) -> DataFrame:
    """Detect digest collisions by comparing chunk bytes, and add a ``variant`` that numbers the colliding chunks."""
    digest_stats = chunks.groupBy("digest").agg(
        (F.min("chunk") != F.max("chunk")).alias("differ"), F.count("*").alias("n")
    )
    collisions = LookupTable(
        digest_stats.filter("differ").drop("differ"), ["digest"], uses="n"
    )
    if collisions.table.isEmpty():
        return chunks.withColumn("variant", F.lit(0))
    colliding_chunks = (
        collisions.join(chunks).groupBy("digest", "chunk").agg(F.count("*").alias("n"))
    )
    variants = colliding_chunks.withColumn(
        "variant", F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    )
    return (
        LookupTable(variants, ["digest", "chunk"], uses="n")
        .join(chunks, "left")
        .fillna({"variant": 0})
    )
