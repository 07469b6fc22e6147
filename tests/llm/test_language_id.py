"""Tests for language identification, evaluated on held-out documents."""

import random

import numpy as np
import pytest

from shelftalk.llm import language_id, language_model, queries
from tests.comparing import assert_same_rows
from tests.llm import corpus


def test_held_out_documents_are_classified_correctly_and_accepted(spark, data_dir):
    languages = {row["doc_id"]: row["lang"] for row in corpus.read_rows(data_dir)}
    rows = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(languages)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_handles_edge_cases_and_does_not_leak_held_out_labels(
    spark, odd_corpus, tmp_path
):
    docs = corpus.read_rows(odd_corpus)
    rows = queries.document_languages(spark, odd_corpus).collect()
    for doc, row in zip(docs, rows, strict=True):
        if any(map(str.isalpha, doc["text"] or "")):
            assert row.lang_pred in ("aa", "bb", "cc") and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    relabelled = [
        doc | {"lang": "zz"} if row.held_out else doc
        for doc, row in zip(docs, rows, strict=True)
    ]
    rerun_df = queries.document_languages(
        spark, corpus.write_documents(tmp_path, relabelled[::-1])
    )
    assert_same_rows(rerun_df.collect(), rows)


def test_classifies_on_full_text_and_rejects_unknown_script(spark, odd_docs):
    rng = random.Random(2)
    mixed_text = f"{corpus.generate_text(rng, 12_000, 'aa')} {corpus.generate_text(rng, 60_000, 'cc')}"
    texts_df = spark.createDataFrame(
        [(mixed_text,), ("совсем другой язык " * 30,)], "text string"
    )
    model = language_id.fit_language_model(odd_docs, max_examples=60)
    mixed, unknown = (
        value
        for [value] in texts_df.select(
            language_id.identify_language(spark, model, "text")
        ).collect()
    )
    assert (mixed.lang_pred, mixed.rejected, unknown.rejected) == ("cc", False, True)


def test_scores_are_calibrated():
    rng = random.Random(4)

    def generate_noisy_example() -> tuple[str, str]:
        lang = rng.choice(["aa", "bb"])
        return (
            lang if rng.random() < 0.6 else rng.choice(["aa", "bb"])
        ), corpus.generate_text(rng, 30, lang)

    bags = [
        (lang, language_model.build_subword_bag(text))
        for lang, text in (generate_noisy_example() for _ in range(1500))
    ]
    model = language_model.fit(
        [language_model.TrainingExample(lang, bag, bag) for lang, bag in bags], seed=1
    )
    languages, texts = zip(
        *(generate_noisy_example() for _ in range(1000)), strict=True
    )
    probabilities = model.probabilities(
        *map(np.array, zip(*map(model.embed, texts), strict=True))
    )
    accuracy = np.mean(
        np.array(model.languages)[probabilities.argmax(axis=1)] == languages
    )
    assert probabilities.max(axis=1).mean() == pytest.approx(accuracy, abs=0.06)


def test_without_labels_only_texts_without_letters_are_dropped(
    spark, odd_docs, empty_corpus
):
    filtered_df = language_id.drop_unidentified(
        odd_docs, language_id.fit_language_model(odd_docs.filter("lang IS NULL"))
    )
    assert_same_rows(
        filtered_df.collect(),
        [row for row in odd_docs.collect() if any(map(str.isalpha, row.text or ""))],
    )
    assert queries.document_languages(spark, empty_corpus).collect() == []
