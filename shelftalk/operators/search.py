"""Search review sentences by TF-IDF similarity to query phrases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftalk.functions import weights
from shelftalk.operators.ranking import top_k_per_group
from shelftalk.operators.skew import LookupTable
from shelftalk.operators.tfidf import TERM_COLUMNS, Corpus
from shelftalk.sources.scratch import store


def search_sentences(corpus: Corpus, phrases: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` sentences by cosine similarity for each ``(phrase_id, phrase)``.

    Sentences are matched against an inverted index of the phrases, so only those that share a term with a phrase are
    shuffled and scored. Sentence text is joined back afterwards, for the top matches only.
    """
    key = corpus.sentence_key
    tfidf = F.col("tfidf")
    index = _build_phrase_index(corpus, phrases)
    term_matches = index.join(
        corpus.sentences.select(*key, *TERM_COLUMNS, F.explode("terms").alias("term"))
    )
    candidates = store(term_matches.select(*key, *TERM_COLUMNS).distinct())
    hit = F.when(F.isnotnull("phrases"), F.struct(tfidf, "phrases"))
    matches = (
        index.join(
            corpus.scores(candidates).select(*key, "term", tfidf), "left", costly=True
        )
        .groupBy(key)
        .agg(
            weights.l2_norm_agg(tfidf).alias("length"),
            F.collect_list(hit).alias("hits"),
        )
        .select(*key, "length", F.inline("hits"))
        .select(*key, "length", tfidf, F.inline("phrases"))
        .groupBy(*key, "phrase_id")
        .agg(F.sum(F.col("weight") * tfidf / F.col("length")).alias("similarity"))
    )
    top_matches = top_k_per_group(
        matches,
        ["phrase_id"],
        [weights.round_for_ranking("similarity").desc(), *key],
        k,
    )
    by_sentence = top_matches.groupBy(key).agg(
        F.collect_list(F.struct("phrase_id", "rank", "similarity")).alias("found")
    )
    with_texts = (
        LookupTable(by_sentence, key)
        .join(corpus.sentences)
        .select("*", F.inline("found"))
    )
    return with_texts.select(
        "phrase_id", "rank", *key, "asin", "sentence", "similarity"
    )


def _build_phrase_index(corpus: Corpus, phrases: DataFrame) -> LookupTable:
    """Build an inverted index from each positive-weight term to its phrases and its L2-normalized weight in each."""
    term_counts = phrases.select(
        "phrase_id", F.inline(weights.term_counts(corpus.tokenize("phrase")))
    )
    weight = F.col("n") * F.col("idf")
    l2_norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("phrase_id")))
    index = (
        term_counts.join(corpus.vocabulary.terms(), "term")
        .filter(weight > 0)
        .withColumn("weight", weight / l2_norm)
        .groupBy("term")
        .agg(F.collect_list(F.struct("phrase_id", "weight")).alias("phrases"))
    )
    return LookupTable(index, ["term"])
