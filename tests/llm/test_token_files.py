"""Round-trip tests for the PFOR codec and token files, with token ids checked against the tokenizers library."""

import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from shelftalk.llm import pfor, queries
from shelftalk.llm.token_export import (
    TextEncoder,
    TokenFormat,
    read_tokens,
    write_tokens,
)
from shelftalk.llm.token_file import TokenFileReader, TokenFileWriter
from tests.comparing import assert_same_rows
from tests.llm import corpus

TEXT_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    chr(0x301),
    "e",
    "Σ",
    "İ",
    "'s",
    "'",
    "12",
    ".",
    ",",
]
TEXT_FRAGMENTS += ["word", "WORD", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def word_encoder():
    return TextEncoder(
        Path(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)).read_bytes(),
        end_id=2,
        by_words=True,
    )


def read_rows_in_file_order(corpus_dir: str, tokenizer: Tokenizer) -> list[tuple]:
    texts = [(row["doc_id"], row["text"] or "") for row in corpus.read_rows(corpus_dir)]
    texts.sort(
        key=lambda row: (
            corpus.id_order(row[0]),
            xxh64_intdigest(row[1].encode(), 42) ^ 2**63,
        )
    )
    rows, offset = [], 0
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        rows.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    return rows


def test_pfor_block_matches_hand_computed_bytes():
    values = np.array([1000, 1001] * 64)
    values[4] = 1000 + 0x0A0B * 2
    data, sizes = pfor.encode(values)
    assert data.tobytes() == (1000).to_bytes(4, "little") + bytes(
        [1, 1, 2]
    ) + b"\xaa" * 16 + bytes([4, 0x0B, 0x0A])
    assert sizes.tolist() == [26]


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.floats(0, 0.3),
    st.sampled_from([1, 50, 90, 100]),
)
def test_pfor_round_trip_is_lossless(length, bit_width, outlier_fraction, percentile):
    rng = np.random.default_rng(length)
    values = rng.integers(
        0, np.where(rng.random(length) < outlier_fraction, 2**32, 2**bit_width)
    )
    data, sizes = pfor.encode(values, percentile)
    assert (
        pfor.decode(data, np.cumsum(sizes) - sizes)[:length].tolist() == values.tolist()
    )


def test_reader_supports_arbitrary_token_ranges():
    values = np.random.default_rng(1).integers(0, 50_000, 600_000).astype("<u4")
    file = io.BytesIO()
    writer = TokenFileWriter(file)
    for doc_id, ids in zip([-5, None, 0], np.split(values, [3, 599_990]), strict=True):
        writer.add(doc_id, ids.tobytes())
    writer.finish()
    reader = TokenFileReader(file)
    assert (reader.doc_ids.tolist(), reader.doc_starts.tolist()) == (
        [-5, None, 0],
        [0, 3, 599_990, 600_000],
    )
    for start, stop in [
        (0, 0),
        (127, 129),
        (128, 256),
        (262_100, 262_200),
        (599_999, 600_000),
        (0, 600_000),
    ]:
        assert np.array_equal(reader.tokens(start, stop), values[start:stop])
    with pytest.raises(ValueError, match="not a complete token file"):
        TokenFileReader(io.BytesIO(file.getvalue()[:-1]))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map("".join))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, word_encoder, text):
    expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
    assert [
        np.frombuffer(ids, "<u4").tolist()
        for ids in word_encoder.encode(pa.array([text]))
    ] == [expected]


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(
            Path(queries.resolve_tokenizer_path("byte_bpe_50k.json")).read_bytes(),
            end_id=2,
            by_words=True,
        )


def test_documents_round_trip_through_token_files(spark, any_corpus, tokenizer):
    rows = read_rows_in_file_order(any_corpus, tokenizer)
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4").tobytes()))
        for *metadata, ids in rows
    ]
    assert_same_rows(
        queries.token_file_round_trip(spark, any_corpus).collect(), expected
    )


@pytest.mark.usefixtures("tight_limits")
def test_multi_file_export_preserves_order_and_ignores_orphan_files(
    spark, odd_corpus, odd_docs, tmp_path
):
    tokenizer_path = queries.resolve_tokenizer_path("byte_bpe_50k.json")
    output_dir = tmp_path / "my tokens"
    token_format = TokenFormat(tokenizer_path, end_id=2, file_tokens=3000)
    write_tokens(odd_docs, str(output_dir), token_format)
    assert len(list(output_dir.glob("*.pfor"))) > 10
    (output_dir / "tokens-0000000-00000-999999.pfor").write_bytes(
        b"left by a lost executor; made up for the test"
    )
    assert_same_rows(
        read_tokens(spark, str(output_dir)).collect(),
        read_rows_in_file_order(odd_corpus, Tokenizer.from_file(tokenizer_path)),
    )
    with pytest.raises(FileExistsError):
        write_tokens(odd_docs, str(output_dir), token_format)
