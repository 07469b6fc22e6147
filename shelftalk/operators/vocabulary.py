"""Document frequencies and IDF, treating each sentence as a document."""

import json
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.functions import weights
from shelftalk.functions.text import MIN_TOKEN_LENGTH
from shelftalk.operators.ranking import with_range_bucket, with_prefix_sum
from shelftalk.operators.skew import LookupTable
from shelftalk.sources import filesystem, schemas
from shelftalk.sources.files import read_parquet, write_parquet

# Sentinel term added to every sentence, so its document frequency is the total sentence count. This lets a single
# aggregation and a single table, batch or streaming, provide all the inputs to IDF.
SENTENCE_COUNT_TERM = ""

_TOKEN_RULES_FILE = "_TOKEN_RULES.json"


def explode_counted_terms(distinct_terms: Column | None = None) -> Column:
    """Explode a sentence's distinct ``tokens``, plus ``SENTENCE_COUNT_TERM``, into a ``term`` column."""
    terms = F.array_distinct("tokens") if distinct_terms is None else distinct_terms
    return F.explode(F.concat(terms, F.array(F.lit(SENTENCE_COUNT_TERM)))).alias("term")


def document_frequencies(
    sentences: DataFrame, distinct_terms: Column | None = None
) -> DataFrame:
    """Compute ``(term, df)`` over ``explode_counted_terms``. Each task shuffles one partial count per distinct term."""
    return (
        sentences.select(explode_counted_terms(distinct_terms))
        .groupBy("term")
        .agg(F.count("*").alias("df"))
    )


class Vocabulary(LookupTable):
    """The materialized document frequencies of a corpus, used to score any sentence."""

    def __init__(
        self,
        frequencies: DataFrame,
        stop_words: Collection[str] = (),
        min_token_length: int = MIN_TOKEN_LENGTH,
    ):
        """Wrap ``document_frequencies`` output. ``stop_words`` and ``min_token_length`` must match its tokenization."""
        super().__init__(frequencies, ["term"], uses="df")
        self.stop_words = frozenset(stop_words)
        self.min_token_length = min_token_length

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a vocabulary written by ``save``."""
        token_rules = json.loads(
            filesystem.read_text(spark, f"{path}/{_TOKEN_RULES_FILE}")
        )
        return cls(read_parquet(spark, path, schemas.TERM_COUNTS), **token_rules)

    def save(self, path: str) -> None:
        """Save the vocabulary as a Parquet directory, with the tokenization rules that new sentences must use."""
        write_parquet(self.table, path)
        token_rules = {
            "stop_words": sorted(self.stop_words),
            "min_token_length": self.min_token_length,
        }
        filesystem.write_text(
            self.table.sparkSession,
            f"{path}/{_TOKEN_RULES_FILE}",
            json.dumps(token_rules),
        )

    @cached_property
    def n_sentences(self) -> int:
        """The total number of sentences, including those without tokens."""
        return sum(
            row.df
            for row in self.table.filter(F.col("term") == SENTENCE_COUNT_TERM).collect()
        )

    @cached_property
    def n_terms(self) -> int:
        """The number of distinct terms."""
        return max(self.table.count() - 1, 0)

    @property
    def idf(self) -> Column:
        """The IDF expression for rows joined to the vocabulary. Out-of-vocabulary terms use a ``df`` of 0."""
        return weights.idf(self.n_sentences, F.coalesce("df", F.lit(0)))

    def score(self, entries: DataFrame) -> DataFrame:
        """Add ``tfidf`` and ``df`` to rows with ``term`` and ``tf``. ``df`` is null for out-of-vocabulary terms."""
        return self.join(entries, "left").withColumn("tfidf", F.col("tf") * self.idf)

    def terms(self) -> DataFrame:
        """Return ``(term, df, idf)`` for every term."""
        return self.table.filter(F.col("term") != SENTENCE_COUNT_TERM).withColumn(
            "idf", self.idf
        )

    def numbered(self) -> DataFrame:
        """Return ``(number, term, df, idf)`` with contiguous 0-based indices, by ``df`` descending, then term."""
        sort_cols = [F.desc("df"), "term"]
        indexed_terms = with_prefix_sum(
            with_range_bucket(self.terms(), sort_cols), sort_cols, F.lit(1), "number"
        )
        return indexed_terms.select("number", "term", "df", "idf")
