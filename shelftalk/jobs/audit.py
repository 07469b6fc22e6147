"""Audit a raw export before sampling: report the lines that would be dropped and profile the fields of the rest."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelftalk.jobs.folders import validate_output_path
from shelftalk.operators.totals import compute_totals
from shelftalk.sources.files import write_json
from shelftalk.sources.review_lines import (
    REASONS,
    audit_lines,
    profile_fields,
    read_lines,
)
from shelftalk.sources.scratch import scratch_scope


@scratch_scope()
def run(spark: SparkSession, input_path: str, output_path: str) -> dict[str, int]:
    """Overwrite ``quarantine``, ``files`` and ``fields`` under ``output_path``, and return line counts by reason."""
    validate_output_path(spark, input_path, output_path)
    lines_df = read_lines(spark, input_path)
    file_stats_df = audit_lines(lines_df, f"{output_path}/quarantine")
    write_json(file_stats_df, f"{output_path}/files")
    write_json(profile_fields(lines_df), f"{output_path}/fields")
    return compute_totals(
        file_stats_df,
        **{reason: F.coalesce(F.sum(f"n_{reason}"), F.lit(0)) for reason in REASONS},
    ).asDict()
