"""Summarize each book from the nested vectors written by the vectorize job."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelftalk.jobs.folders import validate_output_path
from shelftalk.operators.totals import compute_totals
from shelftalk.sources import schemas
from shelftalk.sources.files import read_json, write_json
from shelftalk.summaries.weighted import summarize_book_vectors


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    k: int = 5,
    single_file: bool = False,
) -> dict[str, int]:
    """Overwrite ``output_path`` with each book's top ``k`` sentences as JSON Lines; return book and sentence counts."""
    validate_output_path(spark, input_path, output_path)
    summaries_df = summarize_book_vectors(
        read_json(spark, input_path, schemas.BOOK_VECTORS), k
    )
    write_json(summaries_df, output_path, single_file=single_file)
    output_df = read_json(spark, output_path, summaries_df.schema)
    return compute_totals(
        output_df, books=F.count_if(F.col("rank") == 1), sentences=F.count("*")
    ).asDict()
