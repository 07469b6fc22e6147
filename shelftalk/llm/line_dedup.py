"""Corpus-wide removal of exact and near-duplicate lines, using only DataFrame operations by default."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.functions.evaluation import let
from shelftalk.llm.documents import (
    document_key,
    null_to_empty,
    unique_column_name,
    with_decision,
)
from shelftalk.llm.line_minhash import LineMatchConfig, group_similar_lines
from shelftalk.operators.skew import LookupTable
from shelftalk.sources.scratch import store

_LINE_BREAK = "\n"
_INLINE_WHITESPACE = " \t\v\f\r"


def find_duplicate_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return one row per duplicate line, with its ``doc_id`` and 0-based ``line_no`` and those of the retained line.

    Each connected component of identical or similar lines retains its first line, ordered by ``doc_id`` (nulls last)
    and then ``line_no``. Blank lines are treated as formatting and are never removed.
    """
    keyed_docs = docs.select(
        document_key().alias("identity"), null_to_empty("text").alias("text")
    )
    numbered_lines = keyed_docs.select(
        "identity", F.posexplode(F.split("text", _LINE_BREAK)).alias("line_no", "line")
    )
    non_blank_lines = numbered_lines.filter(
        F.ltrim("line", F.lit(_INLINE_WHITESPACE)) != ""
    )
    occurrences = non_blank_lines.select(
        F.struct("identity", "line_no").alias("place"), "line"
    )
    # Flatten the root key: Spark sorts and joins much faster on individual fields than on a struct.
    clustered_lines = store(
        group_similar_lines(occurrences, matching).select("place", "root.*")
    )
    components = clustered_lines.groupBy("id", "check").agg(
        F.min("place").alias("first"), F.count("*").alias("n")
    )
    duplicates = (
        LookupTable(components.filter("n > 1"), ["id", "check"], uses="n")
        .join(clustered_lines)
        .filter("place != first")
    )
    return duplicates.select(
        "place.identity.doc_id",
        "place.line_no",
        F.col("first.identity.doc_id").alias("kept_doc_id"),
        F.col("first.line_no").alias("kept_line_no"),
        "place.identity",
    )


def drop_duplicate_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` from ``text`` and list their numbers in ``removed_lines``.

    All rows are preserved, and an existing ``removed_lines`` column is overwritten. Null text stays null, and text
    with every line removed becomes empty. Rows with the same id and text are treated as one document and get the same
    result. Lines are compared in full, regardless of length.
    """
    line_numbers = F.sort_array(F.collect_set("line_no"))
    per_document = find_duplicate_lines(docs, matching).groupBy(
        "identity.text_hash", "identity"
    )
    decisions = per_document.agg(
        line_numbers.alias("decision"),
        F.ceil(F.count("*") / F.size(line_numbers)).alias("n_rows"),
    )
    removed_col = unique_column_name(docs, "_removed")

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_col
        )
        return F.array_join(
            F.transform(retained_indices, lambda line_no: lines[line_no]), _LINE_BREAK
        )

    text = F.when(F.isnull(removed_col), F.col("text")).otherwise(
        let(F.split("text", _LINE_BREAK), join_retained_lines)
    )
    updated_columns = {
        "text": text,
        "removed_lines": F.coalesce(removed_col, F.array()),
    }
    return (
        with_decision(docs, decisions, removed_col, share=1)
        .withColumns(updated_columns)
        .drop(removed_col)
    )
