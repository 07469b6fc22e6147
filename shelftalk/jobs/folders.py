"""Validation of job input and output paths."""

from pyspark.sql import SparkSession

from shelftalk.sources import filesystem


def validate_output_path(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise ``ValueError`` if the output directory contains the input, since overwriting would delete unread data."""
    qualified_output = filesystem.qualify_path(spark, output_path).rstrip("/")
    if any(
        f"{path}/".startswith(f"{qualified_output}/")
        for path in filesystem.glob(spark, input_path)
    ):
        raise ValueError(
            f"The input {input_path} lies in the output folder {output_path}, which is overwritten."
        )
