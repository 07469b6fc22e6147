"""Export a corpus to token files for training, and read those files back.

Texts are range-partitioned by ``doc_id`` in one shuffle. Each task tokenizes its partition and streams it to files
with names unique to the task attempt. Spark then commits a manifest of the files from successful attempts, so executor
loss or speculative execution can leave orphaned files but never produces incorrect results.
"""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelftalk.llm import pfor
from shelftalk.llm.ordering import with_offset
from shelftalk.llm.token_file import ID_BYTES, TokenFileReader, TokenFileWriter
from shelftalk.llm.workers import WorkerSingleton, WordCache, iter_slices, sanitize_utf8
from shelftalk.sources import filesystem
from shelftalk.sources.scratch import store

MANIFEST = "manifest"
_TOKENS_PER_BATCH = 2**18
_TEXTS_PER_CALL = 128
_PROBE_TEXT = "It's 10 Words,  or so.\nÉtude"


@dataclass(frozen=True)
class TokenFormat:
    """Token export settings. ``tokenizer_path`` is a ``tokenizers`` file, and ``end_id`` is appended to each document.

    Set ``by_words`` if the tokenizer lowercases, drops whitespace and tokenizes each run of letters independently; each
    distinct word is then encoded only once per worker. Files roll over at the first document boundary at or after
    ``file_tokens`` tokens.
    """

    tokenizer_path: str
    end_id: int
    by_words: bool = False
    file_tokens: int = 2**26
    percentile: float = pfor.PERCENTILE

    def __post_init__(self) -> None:
        if self.file_tokens < 1 or not 0 < self.percentile <= 100:
            raise ValueError(
                "A file holds at least one token, and the percentile lies above 0 and at most at 100."
            )


def write_tokens(docs_df: DataFrame, path: str, token_format: TokenFormat) -> None:
    """Tokenize all documents and write them to ``path`` in ascending ``doc_id`` order.

    ``path`` must not exist yet and must be accessible to all executors. A null or empty text produces only ``end_id``.
    Null document IDs sort last, ties are broken by text hash, and duplicate rows are preserved. Empty input produces
    an empty manifest.
    """
    spark = docs_df.sparkSession
    if filesystem.exists(spark, path):
        raise FileExistsError(path)
    output_dir = filesystem.qualify_path(spark, path)
    tokenizer_json = Path(token_format.tokenizer_path).read_bytes()
    encoder = WorkerSingleton(
        spark, TextEncoder, tokenizer_json, token_format.end_id, token_format.by_words
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            zip(batch["doc_id"].to_pylist(), encoder.get().encode(batch["text"]))
            for batch in batches
        )
        return _write_files(chain.from_iterable(encoded), output_dir, token_format)

    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files_df = store(
        sorted_df.mapInArrow(
            write_partition, "file string, n_docs bigint, n_tokens bigint"
        )
    )
    with_offset(files_df, ["file"], "n_tokens", "start").write.parquet(
        f"{path}/{MANIFEST}"
    )


def read_tokens(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Return one row per document, with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array column, or a binary column of little-endian uint32 values if ``packed`` is set.
    """
    input_dir = filesystem.qualify_path(spark, path)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = _resolve_filesystem(input_dir)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{base_path}/{entry['file']}") as file:
                yield from _read_document_batches(
                    TokenFileReader(file), entry["start"], packed
                )

    manifest_df = spark.read.parquet(f"{path}/{MANIFEST}").select("file", "start")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<bigint>'}"
    return manifest_df.repartition(max(1, manifest_df.count())).mapInArrow(
        read_files, schema
    )


class TextEncoder:
    """Encodes texts as little-endian uint32 token IDs, adding no special tokens except a trailing ``end_id``."""

    def __init__(self, tokenizer_json: bytes, end_id: int, by_words: bool):
        # Each task has one core, so prevent the library from starting a thread for every core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = _pack_ids([end_id])
        self._words = WordCache(self._tokenize_words) if by_words else None
        if (
            by_words
            and next(self.encode(pa.array([_PROBE_TEXT])))
            != next(self._tokenize([_PROBE_TEXT])) + self._end
        ):
            raise ValueError("This tokenizer cannot be applied word by word.")

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token IDs of each text, without truncation."""
        for chunk in iter_slices(texts):
            if self._words is None:
                encoded = self._tokenize(chunk.to_pylist())
            else:
                encoded = self._words.encode(_split_words(chunk)).to_pylist()
            yield from (ids + self._end for ids in encoded)

    def _tokenize_words(self, words: list[str]) -> Iterator[bytes]:
        """Tokenize words. Alphabetic ASCII words skip normalization and splitting, which cost more than the merges."""
        fast_path_mask = [word.isascii() and word.isalpha() for word in words]
        tokenize = self._tokenizer.model.tokenize
        fallback_ids = self._tokenize(
            [
                word
                for word, is_fast in zip(words, fast_path_mask, strict=True)
                if not is_fast
            ]
        )
        for word, is_fast in zip(words, fast_path_mask, strict=True):
            yield (
                _pack_ids([token.id for token in tokenize(word.lower())])
                if is_fast
                else next(fallback_ids)
            )

    def _tokenize(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield _pack_ids(encoding.ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _split_words(texts: pa.Array) -> pa.ListArray:
    """Split on whitespace and between a lowercase letter and a period or comma, greatly reducing word cardinality."""
    return pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts, r"([a-z])([.,])", r"\1 \2")
    )


def _write_files(
    docs: Iterator[tuple[int | None, bytes]], output_dir: str, token_format: TokenFormat
):
    """Write one partition's documents, rolling over to new files as needed, and yield a manifest row per file."""
    context, (fs, base_path) = TaskContext.get(), _resolve_filesystem(output_dir)
    for file_index, first_doc in zip(count(), docs):
        filename = f"tokens-{context.partitionId():07d}-{file_index:05d}-{context.taskAttemptId()}.pfor"
        fs.create_dir(base_path)
        with fs.open_output_stream(f"{base_path}/{filename}") as stream:
            writer = TokenFileWriter(stream, token_format.percentile)
            for doc_id, ids in chain([first_doc], docs):
                writer.add(doc_id, ids)
                if writer.n_tokens >= token_format.file_tokens:
                    break
            writer.finish()
        yield pa.record_batch(
            {
                "file": [filename],
                "n_docs": [writer.n_docs],
                "n_tokens": [writer.n_tokens],
            }
        )


def _read_document_batches(
    reader: TokenFileReader, file_start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    _, batch_starts = np.unique(
        reader.doc_starts[:-1] // _TOKENS_PER_BATCH, return_index=True
    )
    for start_doc, stop_doc in pairwise([*batch_starts, len(reader.doc_ids)]):
        doc_starts = reader.doc_starts[start_doc : stop_doc + 1]
        tokens, offsets = (
            reader.tokens(doc_starts[0], doc_starts[-1]),
            doc_starts - doc_starts[0],
        )
        if packed:
            data = tokens.astype("<u4").tobytes()
            ids = pa.array(
                [
                    data[start:end]
                    for start, end in pairwise((offsets * ID_BYTES).tolist())
                ],
                pa.binary(),
            )
        else:
            ids = pa.ListArray.from_arrays(
                offsets.astype(np.int32), tokens.astype(np.int64)
            )
        span_columns = {
            "start": file_start + doc_starts[:-1],
            "n_tokens": np.diff(doc_starts),
        }
        yield pa.record_batch(
            {
                "doc_id": pa.array(reader.doc_ids[start_doc:stop_doc]),
                **span_columns,
                "ids": ids,
            }
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
