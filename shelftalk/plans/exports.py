"""Queries for profiling a raw export and writing reviews and vectors."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelftalk.operators import nesting
from shelftalk.operators.preprocessing import preprocess
from shelftalk.plans import inputs
from shelftalk.plans.shared_sql import CORPUS_CTES, PARSING_CTES
from shelftalk.sources import files, review_lines, schemas
from shelftalk.sources.scratch import scratch_path
from shelftalk.sources.tables import read_spread, read_table


def review_line_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the raw lines of each file and quarantine those that sampling would drop in ``output_dir``.

    Use this to detect corrupt files before their reviews are silently dropped. Returns ``n_lines`` per ``file_name``,
    broken down into ``n_blank``, ``n_malformed``, ``n_no_asin``, ``n_no_text`` and ``n_valid``.
    """
    lines = read_spread(spark, data_dir, "review_lines")
    return review_lines.audit_lines(
        lines, output_dir or scratch_path(spark, "quarantine")
    )


REVIEW_LINE_AUDIT_SQL = rf"""
WITH {PARSING_CTES},
judged AS (
    SELECT file_name, CASE
        WHEN regexp_full_match(raw_line, '[ \t]*') THEN 'blank'
        WHEN record IS NULL THEN 'malformed'
        WHEN (record ->> '$.asin') IS NULL THEN 'no_asin'
        WHEN replace(coalesce(record ->> '$.text', ''), ' ', '') = '' THEN 'no_text'
        ELSE 'valid' END AS reason
    FROM lines)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (reason = 'blank') AS n_blank, count(*) FILTER (reason = 'malformed') AS n_malformed,
       count(*) FILTER (reason = 'no_asin') AS n_no_asin, count(*) FILTER (reason = 'no_text') AS n_no_text,
       count(*) FILTER (reason = 'valid') AS n_valid
FROM judged GROUP BY file_name
"""


def review_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in the raw lines by value type and frequency.

    Run this on a new export to find unexpected fields and numbers encoded as strings. Returns the occurrence counts
    ``n_lines`` and ``n_files`` for each top-level ``field`` and value type (``kind``).
    """
    return review_lines.profile_fields(read_spread(spark, data_dir, "review_lines"))


REVIEW_FIELD_CENSUS_SQL = f"""
WITH {PARSING_CTES}
SELECT entry.key AS field,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS kind,
       count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM lines, json_each(record) AS entry GROUP BY ALL
"""


def assign_sentence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the keyless export into sentences and assign surrogate keys that distinguish duplicate reviews.

    ``sentence_id`` and ``review_id`` are unique within a run but not stable across runs.
    """
    records = review_lines.parse_reviews(read_spread(spark, data_dir, "review_lines"))
    sentences = nesting.split_sentences_with_ids(
        preprocess(records.select("asin", "text"))
    )
    return sentences.select("sentence_id", "review_id", "asin", "pos", "sentence")


def json_save_modes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the reviews and the feed to one JSON Lines directory, exercising every save mode, and read it back.

    The first write is overwritten, and the last two write nothing because the path already exists.
    """
    output_path = output_dir or scratch_path(spark, "reviews")
    reviews, feed = (
        read_table(spark, data_dir, name).select(
            "review_id", *schemas.RAW_REVIEW_COLUMNS
        )
        for name in ("reviews", "review_feed")
    )
    files.write_json(feed, output_path, single_file=single_file)
    files.write_json(reviews, output_path, "overwrite", single_file)
    files.write_json(feed, output_path, "append", single_file)
    files.write_json(feed, output_path, "ignore", single_file)
    try:
        files.write_json(feed, output_path, "errorifexists", single_file)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_ALREADY_EXISTS":
            raise
    return files.read_json(spark, output_path, reviews.schema)


JSON_SAVE_MODES_SQL = """
SELECT review_id, asin, title, text, rating, helpful_vote FROM reviews
UNION ALL
SELECT review_id, asin, title, text, rating, helpful_vote FROM review_feed
"""


def review_vectors_parquet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = "overwrite",
    single_file: bool = False,
) -> DataFrame:
    """Write all sentence vectors to Parquet, nested by review, and read them back.

    Returns one row per review with at least one token; ``sentences`` lists its ``(sentence, tfidf_vector)`` in text
    order. Unlike nesting by book, this keeps rows small without needing a cap.
    """
    output_path = output_dir or scratch_path(spark, "review_vectors")
    vectors = inputs.corpus(spark, data_dir, "asin", keep_text=True).vectors()
    files.write_parquet(nesting.nest_by_review(vectors), output_path, mode, single_file)
    return files.read_parquet(spark, output_path, schemas.REVIEW_VECTORS)


REVIEW_VECTORS_PARQUET_SQL = f"""
WITH {CORPUS_CTES}
SELECT review_id, asin, list({{'sentence': sentence, 'tfidf_vector': tfidf_vector}} ORDER BY pos) AS sentences
FROM vectors GROUP BY ALL
"""
