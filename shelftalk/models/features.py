"""MLlib feature vectors built using only column functions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shelftalk.functions.evaluation import let
from shelftalk.functions.reviews import valid_star_rating
from shelftalk.functions.weights import (
    array_sum,
    run_end_offsets,
    run_length,
    l2_normalize,
)
from shelftalk.sources.scratch import store

# Default number of hashed term features. Model coefficients are sent to every task. Increase this for a large
# vocabulary, but avoid oversizing it: if most coefficients are unused, MLlib scans all of them for every prediction.
N_TERM_FEATURES = 2**15

_SECONDS_PER_DECADE = 315_576_000
_EPOCH_SECONDS_2020 = 1_577_836_800


def term_features(
    scores_df: DataFrame, keys: Sequence[str], n_features: int
) -> DataFrame:
    """Materialize one sparse ``features`` vector per ``keys`` group from rows of ``term`` and ``tfidf``.

    Each term is hashed into one of ``n_features`` buckets and weighted by the square root of its highest score. Hash
    collisions are summed, and the vector is L2-normalized. The square root prevents a very short sentence, whose few
    scores are large, from dominating the review. Null terms are ignored.
    """
    index = F.pmod(F.hash("term"), F.lit(n_features)).alias("index")
    entry = F.when(
        F.isnotnull("term"), F.struct(index, "term", F.sqrt("tfidf").alias("root"))
    )
    entries = F.col("entries")
    indices = F.col("indices")
    max_per_term = F.filter(
        entries, lambda x, i: ~x["term"].eqNullSafe(F.get(entries, i + 1)["term"])
    )

    def sum_collisions(ends: Column) -> Column:
        lengths = F.transform(ends, lambda _, i: run_length(ends, i))
        return F.zip_with(
            ends,
            lengths,
            lambda end, length: array_sum(F.slice("roots", end - length + 1, length)),
        )

    has_collision = F.size(F.array_distinct(indices)) < F.size(indices)
    # No built-in function creates a sparse vector, so write its underlying struct to Parquet and read it as a vector.
    sparse_vector = F.struct(
        F.lit(0), F.lit(n_features), F.array_distinct(indices), l2_normalize("values")
    )
    examples_df = (
        scores_df.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .withColumn("entries", max_per_term)
        .withColumns({"indices": entries["index"], "roots": entries["root"]})
        .withColumn(
            "values",
            F.when(
                has_collision, let(run_end_offsets(indices), sum_collisions)
            ).otherwise(F.col("roots")),
        )
        .select(
            *keys,
            sparse_vector.cast(VectorUDT.sqlType().toNullable()).alias("features"),
        )
    )
    return store(
        examples_df,
        read_as=StructType(
            [*examples_df.select(*keys).schema, StructField("features", VectorUDT())]
        ),
    )


def metadata_features() -> Column:
    """Build a feature vector from a preprocessed review's length, date and star rating.

    Each feature is scaled to roughly [-1, 1]. Missing or invalid dates and ratings get their own indicator features.
    """
    log_length = F.log(F.col("text_length") / 300)
    epoch_seconds = F.unix_seconds("reviewed_at")
    decades_since_2020 = (epoch_seconds - _EPOCH_SECONDS_2020) / _SECONDS_PER_DECADE
    has_valid_date = F.coalesce(F.abs(decades_since_2020) < 3, F.lit(False))
    stars = F.coalesce(valid_star_rating(F.col("rating")), F.lit(0))
    scaled_date = F.when(has_valid_date, decades_since_2020).otherwise(0)
    values = [
        log_length,
        log_length * log_length,
        has_valid_date,
        scaled_date,
        *(stars == n for n in range(5)),
    ]
    return array_to_vector(F.array(*(value.cast("double") for value in values)))
