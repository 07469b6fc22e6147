"""End-to-end tests for the batch jobs and the CLI."""

import json
from collections import Counter
from pathlib import Path

import pytest

from shelftalk import cli
from shelftalk.jobs import audit, chain, preprocess, sample, vectorize
from shelftalk.operators.sampling import SamplingRules
from shelftalk.plans.catalogue import get_queries
from tests import brute_force, made_up
from tests.comparing import assert_same_rows


def records(folder) -> list[dict]:
    return [
        json.loads(line)
        for part in Path(folder).glob("part-*")
        for line in part.read_bytes().splitlines()
    ]


def run_command(capsys, *args) -> str:
    cli.main(["--log-level", "OFF", *map(str, args)])
    return capsys.readouterr().out


@pytest.fixture
def export(odd_dir, tmp_path):
    path = tmp_path / "export" / "reviews.jsonl"
    path.parent.mkdir()
    path.write_text(
        "\n".join(
            row["raw_line"] for row in brute_force.table(odd_dir, "review_lines")
        ),
        encoding="utf-8",
    )
    return str(path)


@pytest.fixture
def stop_list(tmp_path):
    (tmp_path / "stop.txt").write_text(
        "\n".join(made_up.STOP_WORD_LINES), encoding="utf-8"
    )
    return f"{tmp_path}/stop.txt"


@pytest.mark.usefixtures("spark")
def test_cli_pipeline_builds_summaries_from_raw_lines(
    tmp_path, capsys, export, stop_list
):
    counts = json.loads(
        run_command(capsys, "sample", export, tmp_path / "sample", 230, "--single-file")
    )
    sampled = records(tmp_path / "sample")
    assert 230 <= len(sampled) == counts["sampled_reviews"] <= counts["capped_reviews"]
    assert len(list(tmp_path.glob("sample/part-*"))) == 1

    profile = json.loads(
        run_command(capsys, "preprocess", tmp_path / "sample", tmp_path / "clean")
    )
    cleaned = sorted(
        (row["asin"], brute_force.clean(row["reviewText"])) for row in sampled
    )
    filtered = [
        {"asin": asin, "text": text, "text_length": len(text)}
        for asin, text in cleaned
        if 50 <= len(text) <= 2000
    ]
    assert_same_rows(records(tmp_path / "clean"), filtered)
    assert profile["total_reviews"] == len(filtered)

    report = json.loads(
        run_command(
            capsys, "vectorize", tmp_path / "clean", tmp_path / "vectors", stop_list
        )
    )
    tables_dir = made_up.write_tables(
        tmp_path / "tables",
        reviews=[
            made_up.make_review(i, row["asin"], row["text"])
            for i, row in enumerate(filtered)
        ],
        stop_word_lines=[{"raw_line": line} for line in made_up.STOP_WORD_LINES],
    )
    expected_books = []
    for asin, sentences in brute_force.books(tables_dir).items():
        reviews = {}
        for row in sentences:
            vector = [
                {"term": term, "tfidf": tfidf} for term, tfidf in row.vector.items()
            ]
            reviews.setdefault(row.review_id, []).append(
                {"sentence": row.text, "tfidf_vector": vector}
            )
        expected_books.append(
            {
                "asin": asin,
                "reviews": list(reviews.values()),
                "num_reviews": len(reviews),
            }
        )
    assert_same_rows(records(tmp_path / "vectors"), expected_books)
    assert (report["total_reviews"], report["total_sentences"]) == (
        len(filtered),
        len(brute_force.sentences(tables_dir)),
    )
    assert len(report["some_books"]) == 3

    summary = json.loads(
        run_command(
            capsys,
            "summarize",
            tmp_path / "vectors",
            tmp_path / "summary",
            "--sentences",
            2,
        )
    )
    assert summary == {
        "books": len(expected_books),
        "sentences": 2 * len(expected_books),
    }
    expected_summary = []
    for asin, sentences in brute_force.books(tables_dir).items():
        scores, occurrences = {
            row.text: sum(row.vector.values()) for row in sentences
        }, Counter(row.text for row in sentences)
        ranked = sorted(scores, key=lambda text: (-round(scores[text], 9), text))[:2]
        expected_summary += [
            (asin, rank, text, scores[text], occurrences[text])
            for rank, text in enumerate(ranked, 1)
        ]
    assert_same_rows(
        [tuple(row.values()) for row in records(tmp_path / "summary")], expected_summary
    )


@pytest.mark.usefixtures("spark")
def test_vectorize_writes_large_book_as_one_record_unless_by_review_is_set(
    tmp_path, capsys
):
    texts = [f"Review number {i * 7919 % 10_007} of it." for i in range(10_001)]
    (tmp_path / "in.jsonl").write_text(
        "\n".join(json.dumps({"asin": "B", "text": text}) for text in texts)
    )
    run_command(capsys, "vectorize", tmp_path / "in.jsonl", tmp_path / "books")
    [book] = records(tmp_path / "books")
    assert [review[0]["sentence"] for review in book["reviews"]] == sorted(texts)

    options = ("--by-review", "--min-token-length", 7)
    report = json.loads(
        run_command(
            capsys, "vectorize", tmp_path / "in.jsonl", tmp_path / "reviews", options[0]
        )
    )
    assert (
        len({row["review_id"] for row in records(tmp_path / "reviews")})
        == book["num_reviews"]
        == 10_001
    )
    assert report["some_books"] == [{"asin": "B", "num_reviews": 10_001}]
    run_command(
        capsys, "vectorize", tmp_path / "in.jsonl", tmp_path / "reviews", *options
    )
    assert records(tmp_path / "reviews") == []


def test_sample_preserves_all_fields_and_overwrites_previous_output(spark, tmp_path):
    raw_record = {
        "asin": "007",
        "text": "t",
        "rating": "4.0",
        "helpful_vote": "n/a",
        "reply": {"text": "r"},
        "images": [],
    }
    (tmp_path / "in.jsonl").write_text(f"{json.dumps(raw_record)}\n" * 10)
    added_fields = {
        "reviewText": "t",
        "overall": 4.0,
        "helpful_up": 0,
        "helpful_total": 0,
    }
    for cap in (10, 4):
        sample.run(
            spark, f"{tmp_path}/in.jsonl", f"{tmp_path}/out", SamplingRules(cap=cap)
        )
        assert records(tmp_path / "out") == [raw_record | added_fields] * cap


def test_export_without_valid_reviews_produces_empty_outputs_and_reports(
    spark, tmp_path
):
    (tmp_path / "in.jsonl").write_text("\n".join(made_up.MALFORMED_LINES))
    reports = chain.run(spark, f"{tmp_path}/in.jsonl", f"{tmp_path}/work")
    assert not any(map(records, chain.StageFolders.inside(f"{tmp_path}/work")))
    assert (
        reports["vectorize"]["total_books"],
        reports["vectorize"]["avg_tokens"],
    ) == (0, None)


def test_chain_reruns_only_failed_or_stale_stages(
    spark, tmp_path, monkeypatch, export, stop_list
):
    def run_chain(work_dir: str, **options) -> list[str]:
        return list(
            chain.run(
                spark,
                str(Path(export).parent),
                f"{tmp_path}/{work_dir}",
                stop_list,
                **options,
            )
        )

    def fail_after_partial_write(_spark, _input, output_dir, _limits):
        Path(output_dir).mkdir()
        Path(output_dir, "part-00000.json").write_text(
            '{"asin": "STALE", "text": "Half a stage, made up for the test."}'
        )
        raise ConnectionError

    assert run_chain("unbroken") == ["sample", "preprocess", "vectorize"]
    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(preprocess, "run", fail_after_partial_write)
        run_chain("broken")
    assert run_chain("broken") == ["preprocess", "vectorize"]
    assert_same_rows(
        records(tmp_path / "broken/book_vectors"),
        records(tmp_path / "unbroken/book_vectors"),
    )

    assert run_chain("broken") == []
    Path(stop_list).write_text("dragon")
    assert run_chain("broken") == ["vectorize"]
    max(tmp_path.glob("broken/preprocessed/part-*")).unlink()
    assert run_chain("broken") == ["preprocess"]
    assert run_chain("broken", rules=SamplingRules(target=5)) == [
        "sample",
        "preprocess",
        "vectorize",
    ]

    Path(export).write_bytes(Path(export).read_bytes().replace(b'"WARM"', b'"COLD"'))
    assert run_chain("unbroken") == ["sample", "preprocess", "vectorize"]
    assert "COLD" in {
        book["asin"] for book in records(tmp_path / "unbroken/book_vectors")
    }


@pytest.mark.parametrize(
    "job", [audit, sample, preprocess, vectorize], ids=lambda job: job.__name__
)
def test_job_refuses_to_overwrite_its_input(spark, export, job):
    with pytest.raises(ValueError, match="lies in the output folder"):
        job.run(spark, export, str(Path(export).parent))
    assert Path(export).exists()


def test_cli_runs_queries_and_streams(
    spark, odd_dir, tmp_path, capsys, export, stop_list
):
    assert "too_short" in run_command(capsys, "query", "cleaning_effects", odd_dir)
    run_command(
        capsys,
        "query",
        "term_idf",
        odd_dir,
        tmp_path / "terms",
        "--keep",
        tmp_path / "frozen",
    )
    assert spark.read.parquet(f"{tmp_path}/terms").columns == ["term", "df", "idf"]

    made_up.write_rows(
        tmp_path / "feed/0.parquet",
        "review_feed",
        brute_force.table(odd_dir, "review_feed"),
    )
    scoring_args = (
        "stream",
        "scores",
        tmp_path / "feed",
        tmp_path / "scores",
        "--vocabulary",
        tmp_path / "frozen",
    )
    run_command(capsys, *scoring_args)
    scores = spark.read.parquet(f"{tmp_path}/scores").collect()
    assert {row.known for row in scores} == {True, False}
    assert (
        "could"
        in {row.term for row in scores} - made_up.STOP_WORDS
        == {row.term for row in scores}
    )
    with pytest.raises(SystemExit, match="takes its stop words"):
        run_command(capsys, *scoring_args, "--stop-words", stop_list)
    run_command(
        capsys, "stream", "book-counts", Path(export).parent, tmp_path / "counts"
    )
    assert list(tmp_path.glob("counts/changes-*/_SUCCESS"))
    assert "WARM" in run_command(capsys, "current", "book-counts", tmp_path / "counts")


@pytest.mark.usefixtures("spark")
def test_audit_counts_reconcile_with_export_lines(odd_dir, tmp_path, capsys, export):
    counts = json.loads(run_command(capsys, "audit", export, tmp_path / "audit"))
    assert sum(counts.values()) == len(brute_force.table(odd_dir, "review_lines"))
    assert counts["blank"] + counts["malformed"] == len(made_up.MALFORMED_LINES)
    assert (
        len(records(tmp_path / "audit/quarantine"))
        == sum(counts.values()) - counts["valid"]
    )
    assert [row["n_valid"] for row in records(tmp_path / "audit/files")] == [
        counts["valid"]
    ]
    assert {"field": "reply", "kind": "object", "n_lines": 1, "n_files": 1} in records(
        tmp_path / "audit/fields"
    )


def test_cli_lists_every_query_with_description(capsys):
    descriptions = dict(
        line.split(maxsplit=1) for line in run_command(capsys, "queries").splitlines()
    )
    assert descriptions.keys() == get_queries().keys()


@pytest.mark.usefixtures("spark")
def test_merge_feed_is_idempotent(odd_dir, tmp_path, capsys, stop_list):
    feed = brute_force.table(odd_dir, "review_feed")
    changed_ids = {row["review_id"] for row in feed if row["changed_at"]} - {None}
    args = (
        "merge-feed",
        f"{odd_dir}/reviews.parquet",
        f"{odd_dir}/review_feed.parquet",
        tmp_path,
        stop_list,
    )
    assert json.loads(run_command(capsys, *args)) == {
        "version": 1,
        "changed_reviews": len(changed_ids),
    }
    assert json.loads(run_command(capsys, *args)) == {
        "version": 1,
        "changed_reviews": 0,
    }


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["sample"],
        ["preprocess", "in"],
        ["vectorize", "in"],
        ["query", "unknown", "in"],
    ],
)
def test_missing_or_invalid_arguments_print_usage(capsys, arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "usage: shelftalk" in capsys.readouterr().err
