"""Linear models that predict review ratings, sentence sentiment, and whether a review receives helpful votes."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftalk.functions.reviews import (
    helpful_votes,
    is_positive_rating,
    valid_star_rating,
)
from shelftalk.models import features
from shelftalk.operators.preprocessing import preprocess
from shelftalk.operators.tfidf import Corpus
from shelftalk.operators.totals import compute_totals
from shelftalk.operators.vocabulary import Vocabulary
from shelftalk.sources.scratch import store

log = logging.getLogger(__name__)

# Reviews whose ID is divisible by this are held out of training for evaluation. They still receive predictions.
HELD_OUT_EVERY = 5

_MAX_ITERATIONS = 20


@dataclass(frozen=True)
class Target:
    """A prediction target: the positive-class probability or, if ``scale`` is set, a numeric value in that range.

    ``examples`` returns a materialized table with ``review_id``, the column named by ``label``, and ``features``. If
    ``reads_terms`` is set, it takes the corpus of preprocessed reviews and the feature count; otherwise it takes the
    preprocessed reviews. ``penalty`` is the L2 regularization strength before division by the training set size.
    """

    label: str
    output: str
    examples: Callable[[Corpus, int], DataFrame] | Callable[[DataFrame], DataFrame]
    penalty: float
    reads_terms: bool = True
    scale: tuple[float, float] | None = None

    @property
    def neutral(self) -> float:
        """The fallback prediction when no model could be trained."""
        return sum(self.scale or (0, 1)) / 2


def _build_rating_examples(corpus: Corpus, n_features: int) -> DataFrame:
    # Reviews without tokens have no TF-IDF scores but still count as examples.
    no_tokens_df = corpus.rows.filter(F.col("n_tokens") == 0).select(
        "review_id", "rating"
    )
    scores_df = corpus.scores().unionByName(no_tokens_df, allowMissingColumns=True)
    labelled_df = scores_df.withColumn("stars", valid_star_rating(F.col("rating")))
    return features.term_features(labelled_df, ["review_id", "stars"], n_features)


def _build_sentiment_examples(corpus: Corpus, n_features: int) -> DataFrame:
    labelled_df = corpus.scores().withColumn(
        "label", is_positive_rating(F.col("rating")).cast("int")
    )
    return features.term_features(
        labelled_df, ["review_id", "pos", "label"], n_features
    )


def _build_helpfulness_examples(reviews: DataFrame) -> DataFrame:
    label = (helpful_votes(F.col("helpful_vote")) > 0).cast("int").alias("label")
    return store(
        reviews.select(
            "review_id", label, features.metadata_features().alias("features")
        )
    )


RATING = Target(
    "stars", "predicted", _build_rating_examples, penalty=2.0, scale=(1.0, 5.0)
)
SENTIMENT = Target("label", "p_praise", _build_sentiment_examples, penalty=1.0)
HELPFULNESS = Target(
    "label", "p_helpful", _build_helpfulness_examples, penalty=1.0, reads_terms=False
)


@dataclass(frozen=True)
class Predictor:
    """A trained model and the state needed to score new reviews. ``model`` has no stages if training was skipped."""

    target: Target
    model: PipelineModel
    vocabulary: Vocabulary | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str, target: Target) -> "Predictor":
        """Load a predictor for ``target`` that was written by ``save``."""
        model = PipelineModel.load(f"{path}/model")
        return cls(
            target,
            model,
            (
                Vocabulary.load(spark, f"{path}/vocabulary")
                if target.reads_terms
                else None
            ),
        )

    def save(self, path: str) -> None:
        """Save the model (including its feature count) and the vocabulary, if any (including its stop words)."""
        self.model.write().overwrite().save(f"{path}/model")
        if self.vocabulary is not None:
            self.vocabulary.save(f"{path}/vocabulary")

    def predict(self, reviews: DataFrame) -> DataFrame:
        """Score raw reviews. Their labels may be null."""
        n_features = self.model.stages[0].numFeatures if self.model.stages else 1
        examples_df, _ = _build_examples(
            self.target, reviews, n_features, frozen=self.vocabulary
        )
        return self.predict_examples(examples_df)

    def predict_examples(self, examples_df: DataFrame) -> DataFrame:
        """Score examples, replacing ``features`` with the target's output column."""
        if not self.model.stages:
            prediction = F.lit(self.target.neutral)
        elif self.target.scale:
            lower_bound, upper_bound = map(F.lit, self.target.scale)
            prediction = F.greatest(lower_bound, F.least(upper_bound, "prediction"))
        else:
            prediction = vector_to_array(F.col("probability"))[1]
        passthrough_columns = examples_df.drop("features").columns
        return self.model.transform(examples_df).select(
            *passthrough_columns, prediction.alias(self.target.output)
        )


@dataclass(frozen=True)
class TrainingResult:
    """A trained predictor, its predictions for all examples, and its evaluation metrics on the held-out set."""

    predictor: Predictor
    predictions: DataFrame
    quality: dict[str, float | None]


def train(
    target: Target,
    reviews: DataFrame,
    stop_words: Collection[str] = (),
    n_features: int = features.N_TERM_FEATURES,
) -> TrainingResult:
    """Train a predictor for ``target`` on raw reviews, excluding unlabelled and held-out ones.

    Terms are hashed into ``n_features`` buckets.
    """
    examples_df, vocabulary = _build_examples(target, reviews, n_features, stop_words)
    examples_df = examples_df.withColumn(
        "held_out", F.col("review_id") % HELD_OUT_EVERY == 0
    )
    has_label = F.isnotnull(target.label)
    is_held_out = F.col("held_out")
    train_df = examples_df.filter(has_label & ~is_held_out)
    n_train, label_mean = compute_totals(
        train_df, n=F.count("*"), mean=F.avg(target.label)
    )

    stages = []
    if n_train and (target.scale or 0 < label_mean < 1):
        estimator = (
            LinearRegression(solver="l-bfgs")
            if target.scale
            else LogisticRegression(family="binomial")
        )
        estimator.setParams(
            labelCol=target.label,
            regParam=target.penalty / n_train,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        stages.append(estimator.fit(train_df))

    predictor = Predictor(target, PipelineModel(stages), vocabulary)
    predictions_df = predictor.predict_examples(examples_df)
    metrics = _compute_metrics(
        target, predictions_df.filter(has_label & is_held_out), label_mean
    )
    log.info("Quality of %s on held-out reviews: %s", target.output, metrics)
    return TrainingResult(predictor, predictions_df, metrics)


def _build_examples(
    target: Target,
    reviews: DataFrame,
    n_features: int,
    stop_words: Collection[str] = (),
    frozen: Vocabulary | None = None,
) -> tuple[DataFrame, Vocabulary | None]:
    """Build the target's examples from raw reviews and return them with the TF-IDF vocabulary used, if any."""
    if not target.reads_terms:
        return target.examples(preprocess(reviews)), None
    preprocessed_df = preprocess(reviews.select("review_id", "rating", "text"))
    corpus = Corpus(preprocessed_df, stop_words, keep_text=False, frozen=frozen)
    return target.examples(corpus, n_features), corpus.vocabulary


def _compute_metrics(
    target: Target, held_out_df: DataFrame, training_mean: float | None
) -> dict[str, float | None]:
    """Compute the RMSE of the model and of a training-mean baseline for regression, or the AUC for classification."""
    label = F.col(target.label)
    if target.scale:
        predictions = {
            "rmse": F.col(target.output),
            "baseline_rmse": F.lit(training_mean or target.neutral),
        }
        rmse_exprs = {
            name: F.sqrt(F.avg(F.pow(prediction - label, 2)))
            for name, prediction in predictions.items()
        }
        return compute_totals(
            held_out_df, n_held_out=F.count("*"), **rmse_exprs
        ).asDict()
    n_held_out, n_positive = compute_totals(
        held_out_df, n=F.count("*"), positive=F.count_if(label == 1)
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=target.output, labelCol=target.label
    )
    return {
        "n_held_out": n_held_out,
        "auc": evaluator.evaluate(held_out_df) if 0 < n_positive < n_held_out else None,
    }
