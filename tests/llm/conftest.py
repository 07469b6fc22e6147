"""Shared document table fixtures for the corpus operator tests."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a corpus with nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names."""
    return corpus.write_documents(
        tmp_path_factory.mktemp("odd_corpus"), corpus.make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    """Write an empty corpus with the same schema."""
    return corpus.write_documents(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    """Parametrize a test over the provided, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def odd_docs(spark, odd_corpus):
    """Read the edge-case documents as a DataFrame."""
    return spark.read.parquet(f"{odd_corpus}/documents.parquet")


@pytest.fixture
def without_python(monkeypatch):
    """Fails the test if a Python function is sent to the executors."""

    def fail_on_serialization(*_):
        raise AssertionError("A Python function was sent to the executors.")

    monkeypatch.setattr(
        "pyspark.core.rdd._prepare_for_python_RDD", fail_on_serialization
    )
