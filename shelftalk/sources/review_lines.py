"""Read and validate raw JSON Lines review exports, which may contain malformed lines and mistyped values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.functions import json_values
from shelftalk.functions.reviews import has_text
from shelftalk.sources.files import write_json
from shelftalk.sources.scratch import store

REASONS = ("blank", "malformed", "no_asin", "no_text", "valid")

_PARSE_SCHEMA = (
    "asin string, title string, text string, rating variant, helpful_vote variant"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``(file_name, raw_line)`` rows. ``file_name`` is the full path."""
    return to_raw_lines(spark.read.text(path, lineSep="\n"))


def to_raw_lines(text_df: DataFrame) -> DataFrame:
    """Convert a batch or streaming text source to ``(file_name, raw_line)``, stripping a trailing carriage return."""
    line = F.col("value")
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("raw_line"),
    )


def read_raw_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse reviews from a file, directory or glob, keeping ``file_name`` and ``raw_line``."""
    return parse_reviews(read_lines(spark, path))


def parse_reviews(lines: DataFrame) -> DataFrame:
    """Keep lines that contain a single JSON object and add the raw review schema columns.

    Numeric strings are cast to numbers. An unparseable value becomes null without affecting other fields.
    """
    return _parse_json_objects(lines).select(
        *lines.columns,
        "record.asin",
        "record.title",
        "record.text",
        json_values.as_double(F.col("record.rating")).alias("rating"),
        json_values.as_bigint(F.col("record.helpful_vote")).alias("helpful_vote"),
    )


def parse_texts(lines: DataFrame) -> DataFrame:
    """Like ``parse_reviews``, but parse only ``asin`` and ``text``, the columns needed to count valid reviews."""
    return _parse_json_objects(lines, "asin string, text string").select(
        "record.asin", "record.text"
    )


def with_unvalidated_asin(lines: DataFrame) -> DataFrame:
    """Add ``asin`` without validation. Matches a full parse on well-formed lines at less than half the cost."""
    return lines.select("*", F.json_tuple("raw_line", "asin").alias("asin"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first entry in ``REASONS`` that applies to each line."""
    reason = (
        F.when(
            F.isnull("record"),
            F.when(F.col("raw_line").rlike(r"\A[ \t]*\z"), "blank").otherwise(
                "malformed"
            ),
        )
        .when(F.isnull("record.asin"), "no_asin")
        .when(~has_text("record.text"), "no_text")
        .otherwise("valid")
    )
    return _with_records(lines).select(*lines.columns, reason.alias("reason"))


def audit_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Count lines by file and reason, and quarantine the invalid lines that sampling would drop.

    The quarantine output is JSON Lines with ``file_name``, ``reason`` and the original ``raw_line``.
    """
    is_rejected = F.col("reason") != "valid"
    rejected_line = F.when(is_rejected, F.col("raw_line")).alias("raw_line")
    classified_df = store(
        classify_lines(lines).select("file_name", "reason", rejected_line)
    )
    write_json(classified_df.filter(is_rejected), quarantine_path)
    return classified_df.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(F.col("reason") == reason).alias(f"n_{reason}")
            for reason in REASONS
        ),
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Count lines and files for each combination of top-level field and JSON type."""
    return (
        _parse_json_objects(lines)
        .select(
            "file_name",
            F.explode(json_values.json_field_types(F.col("raw_line"))).alias(
                "field", "kind"
            ),
        )
        .groupBy("field", "kind")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("file_name").alias("n_files"),
        )
    )


def _with_records(lines: DataFrame, schema: str = _PARSE_SCHEMA) -> DataFrame:
    return json_values.with_parsed_record(lines, F.col("raw_line"), schema)


def _parse_json_objects(lines: DataFrame, schema: str = _PARSE_SCHEMA) -> DataFrame:
    return _with_records(lines, schema).filter(F.isnotnull("record"))
