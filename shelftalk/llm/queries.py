"""Predefined corpus queries over a directory containing the Parquet tables ``documents`` and ``pages``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.llm import (
    chunk_recipes,
    html_extraction,
    language_id,
    line_dedup,
    simhash,
)
from shelftalk.llm.documents import null_to_empty
from shelftalk.llm.hash_ring import HashRing
from shelftalk.llm.line_minhash import LineMatchConfig
from shelftalk.llm.mixing import CorpusMix, MixConfig, cyclic_weights
from shelftalk.llm.pieces import SentencePiece
from shelftalk.llm.token_export import TokenFormat, read_tokens, write_tokens
from shelftalk.sources.scratch import scratch_path, store
from shelftalk.sources.tables import spread

N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(budget=1.5, max_epochs=2)
LINE_MATCH_CONFIG = LineMatchConfig()
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``, partitioned for text processing."""
    path = f"{data_dir}/{name}.parquet"
    return spread(spark.read.parquet(path), path)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def standard_mix(docs: DataFrame) -> CorpusMix:
    """Build a mix of 1.5 times the words in ``docs``, with source weights cycling 5, 2, 1 and at most two epochs."""
    return CorpusMix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG)


def is_held_out() -> Column:
    """Return whether a document is in the language model's 25% holdout set. A null ``doc_id`` is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards whose row counts differ by at most one; include each document's size and checksum.

    ``law`` identifies that balance guarantee. ``grown_shard`` is null: with bounded loads, the key alone does not
    determine where a document would go if a shard were added.
    """
    text_bytes = null_to_empty("text").cast("binary")
    size = (F.octet_length(text_bytes).cast("bigint") + ROW_OVERHEAD_BYTES).alias(
        "size"
    )
    doc_stats = store(
        read_corpus(spark, data_dir).select(
            "doc_id", size, F.crc32(text_bytes).alias("text_crc32")
        )
    )
    sharded = HashRing(N_SHARDS).assign(doc_stats, ties=["text_crc32", "size"])
    balance_guarantee = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_guarantee, "shard", "slot", grown_shard
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each text through SentencePiece; return the token count and digests of the ids and decoded text."""
    tokenizer = SentencePiece(spark, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return tokenizer.round_trip(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``standard_mix`` samples from each document, with its source's size and target."""
    return standard_mix(read_corpus(spark, data_dir)).usage().drop("identity")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles and its group, linked by Hamming distance <= 3."""
    groups = simhash.find_near_duplicates(read_corpus(spark, data_dir)).drop("identity")
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained without any label or text of the ``held_out`` 25%."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", is_held_out().alias("held_out")
    )
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    predicted = docs.select(
        "doc_id",
        "held_out",
        language_id.identify_language(spark, model, "text").alias("language"),
    )
    return predicted.select("doc_id", "held_out", "language.*")


def deduplicated_lines(
    spark: SparkSession, data_dir: str, config: LineMatchConfig = LINE_MATCH_CONFIG
) -> DataFrame:
    """Drop exact and near duplicates of earlier lines; return each document's text and its removed line numbers."""
    deduplicated = line_dedup.drop_duplicate_lines(
        read_corpus(spark, data_dir).select("doc_id", "text"), config
    )
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("bigint"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using a block labeller trained on the same pages."""
    pages = read_corpus(spark, data_dir, "pages")
    text = html_extraction.extract_main_text(
        spark, html_extraction.fit_labeller(pages), "html"
    )
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all texts as token files and read them back; return each document's offset, token count and checksum."""
    output_dir = scratch_path(spark, "tokens")
    token_format = TokenFormat(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
        by_words=True,
    )
    write_tokens(read_corpus(spark, data_dir), output_dir, token_format)
    tokens = read_tokens(spark, output_dir, packed=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest ``doc_id`` in each group as kept."""
    return chunk_recipes.find_exact_duplicates(read_corpus(spark, data_dir)).drop(
        "identity"
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""
