"""Tests for the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelftalk import settings
from shelftalk.operators import nesting, preprocessing, tfidf
from shelftalk.plans import estimates, sampling, scoring, summaries, terms
from shelftalk.sources.review_lines import parse_reviews, parse_texts
from shelftalk.sources.tables import read_spread, read_table
from tests import brute_force


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def stored(monkeypatch):
    """Capture the DataFrames written as Parquet during the test, in write order."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        written_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return written_dfs


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_text_preprocessing_runs_once_per_row_without_python_udf_or_shuffle(
    spark, odd_dir, plan_of
):
    tokenized_df = preprocessing.tokenized_sentences(
        read_table(spark, odd_dir, "reviews"), {"the"}
    )
    plan = plan_of(
        tfidf.term_frequency_rows(tokenized_df).select("review_id", "term", "tf")
    )
    assert (plan.count("http\\S"), plan.count("split("), plan.count("lower(")) == (
        1,
        1,
        1,
    )
    assert "ReadSchema: struct<review_id:bigint,text:string>" in plan
    assert "Python" not in plan
    assert count_shuffles(plan) == 0


def test_json_is_parsed_once_when_filtering_on_multiple_fields(spark, odd_dir, plan_of):
    parsed_df = parse_reviews(read_table(spark, odd_dir, "review_lines")).filter(
        "asin > '' AND rating > 1 AND text > ''"
    )
    assert plan_of(parsed_df).count("from_json(") == 1


def test_cap_reviews_pushes_down_filter_and_limit_before_single_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(sampling.cap_reviews(spark, odd_dir))
    assert "IsNotNull(asin)" in plan
    assert re.search(r"WindowGroupLimit .* 200, Partial", plan)
    assert count_shuffles(plan) == 1


def test_tfidf_scores_do_not_shuffle_and_sentence_vectors_shuffle_once(
    spark, odd_dir, plan_of
):
    assert count_shuffles(plan_of(scoring.tfidf_scores(spark, odd_dir))) == 0
    assert count_shuffles(plan_of(scoring.sentence_vectors(spark, odd_dir))) == 1


def test_three_level_nesting_shuffles_text_once(spark, odd_dir, plan_of, stored):
    books_df = nesting.nest_by_book(
        nesting.build_keyless_corpus(
            read_table(spark, odd_dir, "reviews").select("asin", "text")
        )
    )
    sentences_df, vocab_df = stored
    assert (
        count_shuffles(plan_of(sentences_df)),
        vocab_df.columns,
        count_shuffles(plan_of(books_df)),
    ) == (0, ["term", "df"], 1)


def test_parse_texts_parses_only_asin_and_text(spark, odd_dir, plan_of):
    lines_df = read_table(spark, odd_dir, "review_lines")
    assert not re.search("title|rating|Variant", plan_of(parse_texts(lines_df)))
    assert (
        parse_texts(lines_df).collect()
        == parse_reviews(lines_df).select("asin", "text").collect()
    )


def test_search_scores_only_sentences_containing_a_query_term(spark, odd_dir, stored):
    terms.search_sentences(spark, odd_dir)
    [candidates_df] = (
        df for df in stored if df.columns == ["review_id", "pos", *tfidf.TERM_COLUMNS]
    )
    matches = [
        row
        for row in brute_force.sentences(odd_dir)
        if {"dragon", "castle", "glass"} & row.vector.keys()
    ]
    assert candidates_df.count() == len(matches)


@pytest.mark.usefixtures("tight_limits")
def test_hot_book_sentences_are_materialized_once_across_iterations(
    spark, uniform_dir, stored
):
    summaries.book_main_theme(spark, uniform_dir)
    assert sum("tfidf" in df.schema.simpleString() for df in stored) == 1
    assert sum("n_holders" in df.columns for df in stored) == 3


@pytest.mark.parametrize(("n_files", "n_shuffles"), [(1, 1), (3, 0)])
def test_table_is_repartitioned_only_if_cores_would_be_idle(
    spark, tmp_path, plan_of, n_files, n_shuffles
):
    df = spark.range(0, 50_000, 1, n_files).select(
        F.sha2(F.col("id").cast("string"), 512).alias("text")
    )
    df.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        count_shuffles(plan_of(read_spread(spark, str(tmp_path), "documents")))
        == n_shuffles
    )


@pytest.mark.parametrize(
    "query",
    [
        terms.book_keywords,
        summaries.book_summary_budgeted,
        summaries.book_summary_centroid,
        summaries.book_summary_pros_cons,
        summaries.representative_review,
        summaries.book_summary_diverse,
        summaries.book_main_theme,
    ],
)
def test_non_skewed_books_are_summarized_with_one_shuffle(
    spark, odd_dir, plan_of, query
):
    assert count_shuffles(plan_of(query(spark, odd_dir))) == 1


@pytest.mark.usefixtures("tight_limits")
def test_candidate_book_pairs_are_computed_without_shuffle(
    spark, odd_dir, plan_of, stored
):
    estimates.approx_similar_books(spark, odd_dir)
    [candidates_df] = (df for df in stored if df.columns == ["smaller", "larger"])
    assert "Exchange" not in plan_of(candidates_df)


@pytest.mark.parametrize(
    "query", [summaries.book_summary_diverse, summaries.book_summary_budgeted]
)
def test_non_skewed_summaries_sort_once_and_are_independent_of_batch_size(
    spark, odd_dir, plan_of, configure, query
):
    summary_df = query(spark, odd_dir)
    assert len(re.findall(r"\bSort \[", plan_of(summary_df))) == 1
    expected = sorted(summary_df.collect())
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    assert sorted(query(spark, odd_dir).collect()) == expected


def test_hot_book_shards_are_not_reshuffled_across_iterations(
    spark, odd_dir, plan_of, configure, stored
):
    configure(
        {
            settings.GROUP_ROWS_KEY: 60,
            settings.BROADCAST_BYTES_KEY: 4000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    summaries.book_summary_by_aspect(spark, odd_dir)
    iteration_plans = [plan_of(df) for df in stored if "n_holders" in df.columns]
    assert len(iteration_plans) > 2
    assert not any(
        re.search(r"Exchange hashpartitioning\(asin#\d+, shard#.*ENSURE", plan)
        for plan in iteration_plans
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
