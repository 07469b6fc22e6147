"""Tests for file I/O, stop-word files, scratch tables and keyed tables."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelftalk.functions.text import tokenize
from shelftalk.sources import files, scratch, stop_words
from shelftalk.sources.keyed_table import KeyedTable
from tests import made_up
from tests.comparing import assert_same_rows

FORMATS = {
    "json": (files.write_json, files.read_json),
    "parquet": (files.write_parquet, files.read_parquet),
}


@pytest.mark.parametrize("file_format", FORMATS)
def test_write_respects_save_modes_and_round_trips_values(spark, tmp_path, file_format):
    write, read = FORMATS[file_format]
    values = [(text, None) for text in made_up.EDGE_CASE_TEXTS]
    df = spark.createDataFrame(values, "text string, always_null double")
    path = f"{tmp_path}/out"
    write(df.limit(1), path)
    write(df, path)
    write(df, path, "append")
    write(df, path, "ignore")
    with pytest.raises(AnalysisException):
        write(df, path, "errorifexists")
    assert_same_rows(read(spark, path, df.schema).collect(), values * 2)


@pytest.mark.parametrize("file_format", FORMATS)
def test_single_file_option_and_schema_inference(spark, tmp_path, file_format):
    write, read = FORMATS[file_format]
    for single_file, n_files in ((False, 4), (True, 1)):
        write(spark.range(0, 20, 1, 4), f"{tmp_path}/out", single_file=single_file)
        assert len(list(tmp_path.glob("out/part-*"))) == n_files
        assert sorted(
            row.id for row in read(spark, f"{tmp_path}/out").collect()
        ) == list(range(20))


def test_stop_words_are_trimmed_lowercased_and_deduplicated(spark, tmp_path):
    (tmp_path / "stop.txt").write_text(
        "\n".join(made_up.STOP_WORD_LINES), encoding="utf-8"
    )
    words_df = stop_words.read_stop_words(spark, f"{tmp_path}/stop.txt")
    assert sorted(row.word for row in words_df.collect()) == sorted(made_up.STOP_WORDS)
    assert (
        stop_words.load_stop_words(spark, f"{tmp_path}/stop.txt") == made_up.STOP_WORDS
    )


@pytest.mark.parametrize("name", ["missing.txt", "damaged.gz"])
def test_unreadable_stop_word_file_logs_warning_and_returns_empty(
    spark, tmp_path, caplog, name
):
    (tmp_path / "damaged.gz").write_text("made up for the test: this is no gzip data")
    assert stop_words.load_stop_words(spark, f"{tmp_path}/{name}") == frozenset()
    assert stop_words.read_stop_words(spark, f"{tmp_path}/{name}").collect() == []
    assert "Cannot read stop words" in caplog.text


def test_stop_words_default_to_english(spark):
    assert len(stop_words.load_stop_words(spark)) == 111


def test_repeated_stop_word_lines_are_deduplicated(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("the\n" * 100_001)
    assert stop_words.load_stop_words(spark, f"{tmp_path}/stop.txt") == {"the"}


def test_tokenize_applies_large_stop_word_list(spark, tmp_path):
    (tmp_path / "stop.txt").write_text(
        "\n".join(f"word{i}" for i in range(0, 240_000, 2))
    )
    words = stop_words.load_stop_words(spark, f"{tmp_path}/stop.txt")
    df = spark.createDataFrame(
        [("abc word0 word1 word7 word7 word99998 word239998 zzz",)], "text string"
    )
    assert df.select(tokenize("text", words)).first()[0] == [
        "abc",
        "word1",
        "word7",
        "word7",
        "zzz",
    ]


def test_scratch_tables_are_written_to_shared_dir(spark):
    stored_df = scratch.store(spark.range(5))
    assert sorted(row.id for row in stored_df.collect()) == [0, 1, 2, 3, 4]
    assert all(
        scratch.get_shared_dir(spark).removeprefix("file:") in uri
        for uri in stored_df.inputFiles()
    )


def test_store_sized_reports_uncompressed_size(spark):
    _, size_bytes = scratch.store_sized(
        spark.range(1000).select(F.lit("x" * 100).alias("repeated"))
    )
    assert 100_000 < size_bytes < 120_000


def is_on_disk(stored) -> bool:
    return all(Path(urlparse(uri).path).exists() for uri in stored.inputFiles())


def test_scratch_scope_cleans_up_only_its_own_tables_even_on_error(spark):
    outer_df = scratch.store(spark.range(1))
    with pytest.raises(ConnectionError), scratch.scratch_scope():
        inner_df = scratch.store(outer_df)
        rolling_scope = scratch.RollingScope()
        iteration_dfs = [inner_df]
        for _ in range(3):
            with rolling_scope.next_pass():
                iteration_dfs.append(scratch.store(iteration_dfs[-1]))
        assert list(map(is_on_disk, iteration_dfs)) == [True, False, False, True]
        raise ConnectionError
    assert not any(map(is_on_disk, iteration_dfs))
    assert is_on_disk(outer_df) and is_on_disk(scratch.store(outer_df))


def test_cluster_requires_configured_shared_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert scratch.get_shared_dir(mock_spark) == "hdfs:///shared"


class TestKeyedTable:
    SCHEMA = "key string, value int"

    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark, f"{tmp_path}/table", "key", self.SCHEMA, snapshot_every=3
        )

    def commit(self, table, version, *rows):
        return table.commit(
            version,
            table.spark.createDataFrame(rows, self.SCHEMA),
            removed=F.isnull("value"),
        )

    def test_commit_replaces_or_deletes_all_rows_for_its_keys(self, table):
        assert table.read().collect() == []
        self.commit(table, 0, ("a", 1), ("a", 2), ("b", 1), ("c", 1))
        self.commit(table, 1, ("a", 3), ("b", None))
        self.commit(table, 5, ("a", 4), ("a", 5), ("d", 1))
        assert_same_rows(
            table.read().collect(), [("a", 4), ("a", 5), ("c", 1), ("d", 1)]
        )
        assert_same_rows(table.read(1).collect(), [("a", 3), ("c", 1)])
        assert_same_rows(table.changes(0, 5).collect(), [("a", 4), ("a", 5), ("d", 1)])
        assert_same_rows(
            table.read(restrict=lambda df: df.filter("value < 4")).collect(),
            [("c", 1), ("d", 1)],
        )

    def test_commit_is_idempotent_and_incomplete_versions_are_ignored(self, table):
        assert self.commit(table, 0, ("a", 1))
        assert not self.commit(table, 0, ("a", 2))
        self.commit(table, 1, ("a", 3), ("cut off", 3))
        Path(table.path, "changes-0000000001", "_SUCCESS").unlink()
        assert table.read().collect() == [("a", 1)]
        assert self.commit(table, 1, ("a", 4))
        assert table.read().collect() == [("a", 4)]

    def test_read_starts_from_latest_snapshot(self, table):
        for version in range(5):
            self.commit(
                table,
                version,
                (f"k{version}", version),
                ("last", version),
                ("k0x", None),
            )
        assert_same_rows(
            table.read().collect(), [*((f"k{i}", i) for i in range(5)), ("last", 4)]
        )
        scanned_dirs = {Path(uri).parent.name for uri in table.read().inputFiles()}
        assert scanned_dirs == {"snapshot-0000000003", "changes-0000000004"}
