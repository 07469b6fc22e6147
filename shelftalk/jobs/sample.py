"""Job 1: sample whole books from a raw export, up to a target number of reviews."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelftalk.functions.json_values import add_json_fields
from shelftalk.jobs.folders import validate_output_path
from shelftalk.operators.sampling import (
    DEFAULT_RULES,
    WORKING_COLUMNS,
    SamplingRules,
    draw_book_sample,
)
from shelftalk.sources.files import write_lines
from shelftalk.sources.review_lines import (
    parse_reviews,
    parse_texts,
    read_lines,
    with_unvalidated_asin,
)
from shelftalk.sources.scratch import scratch_scope

DEFAULT_OUTPUT = "./books_sample_10k_min10"

# Exports have no review key, so ties in vote count are broken by review content.
_TIE_BREAK_COLUMNS = ("reviewText", "summary", "overall", "raw_line")


@scratch_scope()
def run(
    spark: SparkSession,
    input_path: str,
    output_path: str = DEFAULT_OUTPUT,
    rules: SamplingRules = DEFAULT_RULES,
    single_file: bool = False,
) -> dict[str, int]:
    """Overwrite ``output_path`` with the sample, and return counts after loading, filtering, capping and sampling.

    ``input_path`` is a JSON Lines file, directory or glob; malformed and invalid records are dropped. Each sampled
    record keeps its original fields verbatim, with the five ``WORKING_COLUMNS`` appended.
    """
    validate_output_path(spark, input_path, output_path)
    lines_df = read_lines(spark, input_path).select("raw_line")
    book_sample = draw_book_sample(parse_texts(lines_df), rules)
    # The export is scanned a second time, but only the lines of sampled books are fully parsed.
    candidate_lines_df = book_sample.books.join(with_unvalidated_asin(lines_df)).select(
        "raw_line"
    )
    sample_df = book_sample.reviews(
        parse_reviews(candidate_lines_df), _TIE_BREAK_COLUMNS
    )
    output_df = sample_df.select(
        add_json_fields(F.col("raw_line"), WORKING_COLUMNS).alias("line")
    )
    write_lines(output_df, output_path, single_file=single_file)
    return book_sample.counts.first().asDict()
