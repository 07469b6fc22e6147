"""Tests for reading raw exports. All input lines, including the corrupt ones, are synthetic."""

import json

from pyspark.sql import functions as F

from shelftalk.functions.json_values import add_json_fields
from shelftalk.sources import review_lines, schemas
from shelftalk.sources.files import read_json
from tests.comparing import assert_same_rows, collect_rows
from tests.made_up import MALFORMED_LINES, NUMBER_PARSING_CASES

NON_STRICT_JSON_LINES = [
    '{"rating": NaN}',
    '{"asin": "A",}',
    '{"rating": 01}',
    '{"text": "a\tb"}',
    '{"text": "\\q"}',
    "{} // c",
    '{}, "another": 1',
    '{}], "items": [{}, {}',
    '{"skipped": [1, }, "asin": "A"}',
    '{"skipped": "a\tb", "asin": "A"}',
    '{"skipped": tru, "asin": "A"}',
    '""',
    "[]",
]


def make_lines_df(spark, lines):
    return spark.createDataFrame(
        [("f", line) for line in lines], schemas.TABLES["review_lines"]
    )


def test_parses_only_lines_that_are_a_single_json_object(spark):
    valid_lines = ["{}", ' \t{"asin": "007"} ', '{"asin": "007"}', '{"asin": "007"}']
    parsed_df = review_lines.parse_reviews(
        make_lines_df(spark, valid_lines + MALFORMED_LINES + NON_STRICT_JSON_LINES)
    )
    assert sorted(row.raw_line for row in parsed_df.collect()) == sorted(valid_lines)


def test_mutated_line_is_kept_iff_it_is_a_valid_json_object(spark):
    line = '{"asin": "0\\u00e9", "images": [{"url": null}], "rating": -4.5e0, "ok": true, "text": "a \\"b\\""}'
    offsets = range(len(line) + 1)
    mutated = (
        {line[:i] for i in offsets}
        | {line[i:] for i in offsets}
        | {line[:i] + line for i in offsets}
    )
    mutated |= {
        line[:i] + char + line[i + n_deleted :]
        for i in offsets
        for char in ("", *'{}[]",:\\1')
        for n_deleted in (0, 1)
    }

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    parsed_df = review_lines.parse_reviews(make_lines_df(spark, mutated))
    assert {row.raw_line for row in parsed_df.collect()} == set(
        filter(is_json_object, mutated)
    )


def test_numeric_fields_are_parsed_leniently_without_dropping_records(spark):
    lines = [
        f'{{"rating": {n}, "helpful_vote": {n}, "asin": "{i:03}"}}'
        for i, (n, _, _) in enumerate(NUMBER_PARSING_CASES)
    ]
    parsed_df = review_lines.parse_reviews(make_lines_df(spark, lines)).orderBy("asin")
    assert [(row.rating, row.helpful_vote) for row in parsed_df.collect()] == [
        case[1:] for case in NUMBER_PARSING_CASES
    ]


def test_field_matching_is_case_sensitive_and_top_level_only(spark):
    line = '{"ASIN": "no", "reply": {"text": "no"}, "title": null, "\\u0061sin": "0\\u00e9\\n"}'
    [row] = collect_rows(
        review_lines.parse_reviews(make_lines_df(spark, [line])).select(
            *schemas.RAW_REVIEW_COLUMNS
        )
    )
    assert row == {
        "asin": "0é\n",
        "title": None,
        "text": None,
        "rating": None,
        "helpful_vote": None,
    }


def test_unvalidated_asin_matches_fully_parsed_asin(spark):
    lines = [
        '{"reply": {"asin": "nested"}, "text": "\\"asin\\": \\"quoted\\"", "asin": "top"}',
        ' {"\\u0061sin" : "\\u00e9 "}\t',
        '{"asin": "first", "asin": "last"}',
        '{"asin": 12.50}',
        '{"asin": "null"}',
        '{"asin": null}',
    ]
    lines_df = make_lines_df(spark, lines)
    unvalidated_df = review_lines.with_unvalidated_asin(lines_df)
    assert_same_rows(
        unvalidated_df.collect(),
        review_lines.parse_reviews(lines_df).select(unvalidated_df.columns).collect(),
    )


def test_reads_file_directory_or_glob_with_lf_or_crlf(spark, tmp_path):
    (tmp_path / "a.jsonl").write_bytes(b'{"asin": "1"}\r\n\r\n{"asin":\r"2"}\r\n')
    (tmp_path / "b.jsonl").write_bytes(b'{"asin": "3"}\nbroken')
    (tmp_path / "c.txt").write_bytes(b'{"asin": "4"}')
    for path, expected in (("a.jsonl", "12"), ("*.jsonl", "123"), ("", "1234")):
        reviews_df = review_lines.read_raw_reviews(spark, f"{tmp_path}/{path}")
        assert sorted(row.asin for row in reviews_df.collect()) == [*expected]
    lines = review_lines.read_lines(spark, f"{tmp_path}/a.jsonl").collect()
    assert [row.raw_line for row in lines] == ['{"asin": "1"}', "", '{"asin":\r"2"}']
    assert lines[0].file_name.endswith("/a.jsonl")


def test_quarantines_every_rejected_line_unchanged(spark, tmp_path):
    reason_by_line = {
        "": "blank",
        "\t ": "blank",
        '{"asin": "cut': "malformed",
        '{"asin": null, "text": "t"}': "no_asin",
        '{"asin": "", "text": "  "}': "no_text",
    }
    lines = [
        *reason_by_line,
        *reason_by_line,
        '{"asin": "", "text": "\\t", "rating": "n/a"}',
    ]
    [counts] = review_lines.audit_lines(
        make_lines_df(spark, lines), f"{tmp_path}/quarantine"
    ).collect()
    assert tuple(counts) == ("f", 11, 4, 2, 2, 2, 1)
    quarantine_df = read_json(
        spark,
        f"{tmp_path}/quarantine",
        "file_name string, raw_line string, reason string",
    )
    assert_same_rows(
        quarantine_df.collect(),
        [("f", *rejected) for rejected in reason_by_line.items()] * 2,
    )


def test_add_json_fields_overwrites_conflicting_keys_and_preserves_others(spark):
    lines = [
        ' {"rating":5.0,\r"reply": {"text": "}"} }\t',
        '{"summary": "old", "rating": "n/a"}',
    ]
    df = make_lines_df(spark, lines).withColumn("summary", F.lit('"new"'))
    appended, overwritten = (
        row[0]
        for row in df.select(add_json_fields(F.col("raw_line"), ["summary"])).collect()
    )
    assert appended == '{"rating":5.0,"reply": {"text": "}"} ,"summary":"\\"new\\""}'
    assert json.loads(overwritten, object_pairs_hook=list) == [
        ("rating", "n/a"),
        ("summary", '"new"'),
    ]


def test_rewritten_line_preserves_values_of_all_json_types(spark):
    other_fields = {
        'é"': "ü\n\U0001f600",
        "n": 4.5,
        "quoted": "4.5",
        "no": None,
        "yes": True,
        "in": {"summary": ["ß", 1]},
    }
    lines = [
        json.dumps({"summary": "old", **fields}, ensure_ascii=False)
        for fields in (other_fields, {})
    ]
    df = make_lines_df(spark, lines).withColumn("summary", F.lit("né"))
    rewritten = df.select(add_json_fields(F.col("raw_line"), ["summary"])).collect()
    assert [json.loads(row[0]) for row in rewritten] == [
        {**other_fields, "summary": "né"},
        {"summary": "né"},
    ]


def test_profile_fields_distinguishes_types_and_preserves_field_names(spark):
    profile_df = review_lines.profile_fields(
        make_lines_df(
            spark, ['{"é": 1, "n": null}', '{"é": "1"}', '{"é": 2e0}', '{"é"']
        )
    )
    assert_same_rows(
        profile_df.collect(),
        [("é", "number", 2, 1), ("é", "string", 1, 1), ("n", "null", 1, 1)],
    )
