"""Language identification: train on a bounded sample of labelled documents, then run inference on the executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.llm import language_model
from shelftalk.llm.documents import unique_column_name
from shelftalk.llm.language_model import (
    SubwordBag,
    TrainingExample,
    LanguageModel,
    build_subword_bag,
    sample_excerpt,
)
from shelftalk.llm.workers import WorkerSingleton, apply_to_batches, sanitize_utf8
from shelftalk.operators.skew import LookupTable

UNDETERMINED = "und"
MAX_EXAMPLES = 3000
MIN_SCORE = 0.5

_BAG_SCHEMA = "struct<buckets: array<int>, counts: array<float>>"


def fit_language_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 42
) -> LanguageModel:
    """Train on up to ``max_examples`` distinct, untruncated texts that have a ``lang`` and contain a letter.

    The sample is selected by text hash, roughly balanced across languages, and deduplicated. Subword counts are
    collected to the driver; the raw text stays on the executors.
    """
    labelled = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), sanitize_utf8("text").alias("text")
    )
    lang_counts = LookupTable(
        labelled.groupBy("lang").agg(F.count("*").alias("n_docs")),
        ["lang"],
        uses="n_docs",
    )
    # Approximate rank of the text within its language, under a random ordering.
    approx_rank = (F.xxhash64(F.lit(seed), "text") / 2.0**64 + 0.5) * F.col("n_docs")
    ranked = lang_counts.join(labelled).select(
        approx_rank.alias("place"), "lang", "text"
    )
    eligible = ranked.filter(
        (F.col("place") < max_examples) & F.col("text").rlike(r"\p{L}")
    ).distinct()
    sample = eligible.orderBy("place", "lang").limit(max_examples)
    features = sample.select(
        "place",
        "lang",
        apply_to_batches(
            _build_subword_bags, F.col("text"), f"array<{_BAG_SCHEMA}>"
        ).alias("bags"),
    )
    table = features.toArrow().sort_by([("place", "ascending"), ("lang", "ascending")])
    examples = [
        TrainingExample(
            lang,
            *(
                SubwordBag(
                    *(bag[name].values.to_numpy() for name in SubwordBag._fields)
                )
                for bag in bags
            ),
        )
        for lang, bags in zip(table["lang"].to_pylist(), table["bags"], strict=True)
    ]
    return language_model.fit(examples, seed)


def identify_language(
    spark: SparkSession,
    model: LanguageModel,
    text: Column | str,
    min_score: float = MIN_SCORE,
) -> Column:
    """Classify the full text and return a struct of ``lang_pred``, its calibrated ``score``, and ``rejected``.

    A text is rejected unless its score exceeds ``min_score``; the default requires the prediction to be more likely
    right than wrong. Null texts and texts without letters are labelled ``und`` with score 0 and rejected. A model
    with no trained languages labels every text ``und`` but does not reject those that contain letters.
    """
    shared_model = WorkerSingleton(spark, LanguageModel, *model)

    def predict_batch(texts: pa.Array) -> Iterator[tuple[str, float, bool]]:
        return (
            _predict(shared_model.get(), text, min_score) for text in texts.to_pylist()
        )

    return apply_to_batches(
        predict_batch,
        sanitize_utf8(text),
        "struct<lang_pred: string, score: double, rejected: boolean>",
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop rows whose text is rejected by ``identify_language``, leaving the remaining rows unchanged."""
    prediction_col = unique_column_name(docs, "_language")
    predictions = docs.withColumn(
        prediction_col, identify_language(docs.sparkSession, model, "text", min_score)
    )
    return predictions.filter(~F.col(prediction_col)["rejected"]).drop(prediction_col)


def _build_subword_bags(texts: pa.Array) -> Iterator[list[SubwordBag]]:
    return (
        [build_subword_bag(text), build_subword_bag(sample_excerpt(text))]
        for text in texts.to_pylist()
    )


def _predict(
    model: LanguageModel, text: str, min_score: float
) -> tuple[str, float, bool]:
    mean_embedding, n_subwords = model.embed(text)
    if not n_subwords or not model.languages:
        return UNDETERMINED, 0.0, not n_subwords
    [probabilities] = model.probabilities(mean_embedding[None], np.array([n_subwords]))
    score = float(probabilities.max())
    return model.languages[probabilities.argmax()], score, score <= min_score
