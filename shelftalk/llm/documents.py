"""Shared document conventions, and helpers for joining operator decisions back to the full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.operators.skew import LookupTable

WORD = r"[^\x20\x09-\x0D]+"
# A decision that is a single flag or number takes about eight times its stored size in a broadcast hash table.
_NARROW_BROADCAST_FRACTION = 1 / 8


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def document_key() -> Column:
    """Build a non-null document key that distinguishes different texts with the same ``doc_id``.

    Keys sort by ``doc_id``, nulls last. Only duplicate rows, with the same id and text, share a key.
    """
    doc_id = F.col("doc_id").cast("bigint")
    text_hash = F.xxhash64(null_to_empty("text"))
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_decision(
    docs: DataFrame,
    decisions: DataFrame,
    output_col: str,
    share: float = _NARROW_BROADCAST_FRACTION,
) -> DataFrame:
    """Add ``output_col`` with each document's decision, or null if it has none.

    ``decisions`` has one row per ``identity``, with its ``decision`` and the ``n_rows`` it applies to. If it fits in
    the fraction ``share`` of the broadcast threshold, ``docs`` is not shuffled; otherwise it is shuffled once.
    """
    key_col = unique_column_name(docs, "_identity")
    count_col = unique_column_name(docs, "_n_rows")
    lookup = LookupTable(
        decisions.select("identity", "n_rows", "decision").toDF(
            key_col, count_col, output_col
        ),
        [key_col],
        count_col,
        share,
    )
    return lookup.join(docs.withColumn(key_col, document_key()), "left").drop(
        key_col, count_col
    )


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row per document marked ``kept`` in ``keep_flags``, which has the ``identity`` of every input row."""
    decisions = keep_flags.groupBy("identity").agg(
        F.count("*").alias("n_rows"), F.max("kept").alias("decision")
    )
    kept_col = unique_column_name(docs, "_kept")
    flagged_docs = with_decision(
        docs, decisions.filter("n_rows > 1 OR NOT decision"), kept_col
    )
    unique_docs = flagged_docs.filter(F.col(kept_col).isNull()).drop(kept_col)
    if decisions.filter("n_rows > 1 AND decision").isEmpty():
        return unique_docs
    duplicates = (
        flagged_docs.filter(kept_col)
        .drop(kept_col)
        .select(document_key().alias("identity"), F.struct("*").alias("row"))
    )
    return unique_docs.union(
        duplicates.groupBy("identity")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )
