"""Job 2: strip markup and URLs from sampled reviews and filter them by text length."""

from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelftalk.jobs.folders import validate_output_path
from shelftalk.operators.preprocessing import DEFAULT_LIMITS, LengthLimits, preprocess
from shelftalk.operators.profiles import preprocess_profile
from shelftalk.sources import schemas
from shelftalk.sources.files import read_json, write_json


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    limits: LengthLimits = DEFAULT_LIMITS,
    single_file: bool = False,
) -> dict[str, Any]:
    """Overwrite ``output_path`` with JSON Lines of ``asin``, ``text`` and ``text_length``, and return their profile."""
    validate_output_path(spark, input_path, output_path)
    reviews_df = read_json(spark, input_path, schemas.SAMPLED_REVIEW).select(
        "asin", F.col("reviewText").alias("text")
    )
    write_json(preprocess(reviews_df, limits), output_path, single_file=single_file)
    # Profile the written output to avoid recomputing the text cleaning.
    return (
        preprocess_profile(read_json(spark, output_path, schemas.PREPROCESSED_REVIEW))
        .first()
        .asDict()
    )
