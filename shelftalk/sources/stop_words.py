"""Load stop words from the built-in English list or a custom file with one word per line."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.functions.text import trim_controls

log = logging.getLogger(__name__)

# The default stop list: 111 common English words, in alphabetical order.
ENGLISH = frozenset("""
    a about after all also am an and any are as at back be because been but by can come could day did do even first
    for from get give go good had has have he her him his how i if in into is it its just know like look make me most
    my new no not now of on one only or other our out over people said say see she should so some take than that the
    their them then there these they think this time to two up us use want was way we well were what when which who
    will with work would year you your
    """.split())


def normalize_stop_words(lines: DataFrame) -> DataFrame:
    """Trim and lowercase ``raw_line`` into a ``word`` column, dropping blank lines."""
    return lines.select(F.lower(trim_controls("raw_line")).alias("word")).filter(
        F.col("word") != ""
    )


def collect_stop_words(words: DataFrame) -> frozenset[str]:
    """Collect normalized words into a set for the tokenizer, deduplicating on the executors first."""
    return frozenset(words.distinct().toArrow()["word"].to_pylist())


def read_stop_words(spark: SparkSession, path: str) -> DataFrame:
    """Read a file's distinct stop words into a DataFrame, which is empty if ``load_stop_words`` finds none."""
    if not load_stop_words(spark, path):
        return spark.range(0).select(F.lit("").alias("word"))
    return _read_normalized_words(spark, path).distinct()


def load_stop_words(spark: SparkSession, path: str | None = None) -> frozenset[str]:
    """Load a stop-word file into a set, or return the English list if ``path`` is None.

    If the file is missing or unreadable, log a warning and return an empty set so that scoring can continue.
    """
    if path is None:
        return ENGLISH
    try:
        return collect_stop_words(_read_normalized_words(spark, path))
    except (PySparkException, Py4JJavaError) as error:
        log.warning(
            "Cannot read stop words from %s, going on without any: %s",
            path,
            str(error).partition("\n")[0],
        )
        return frozenset()


def _read_normalized_words(spark: SparkSession, path: str) -> DataFrame:
    return normalize_stop_words(spark.read.schema("raw_line string").text(path))
