"""Tests for the backtracking encoder and the decoder against the sentencepiece library and standard BPE merging."""

import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftalk.llm import queries
from shelftalk.llm.backtracking import BacktrackingEncoder
from shelftalk.llm.piece_model import parse_model
from shelftalk.llm.pieces import Decoder, Encoder, SentencePiece
from tests.comparing import assert_same_rows
from tests.llm import corpus

FRAGMENTS = [
    " ",
    "   ",
    " " * 17,
    "\n",
    "\r\n",
    "\t",
    "▁",
    "the",
    "ing",
    "aaa",
    "=",
    "----",
    "12",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def model_file():
    return Path(queries.resolve_tokenizer_path(queries.PIECE_MODEL)).read_bytes()


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_proto=model_file)


@pytest.fixture(scope="module")
def encoder(model_file):
    return Encoder(model_file)


@pytest.fixture(scope="module")
def decoder(model_file):
    return Decoder(model_file)


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(st.text("abc", min_size=2, max_size=4), st.integers(0, 5)),
    st.text("abcd", max_size=30),
)
def test_backtracking_matches_bpe_merging_for_any_vocabulary_with_ties(merges, text):
    bpe_encoder = BacktrackingEncoder({"a": 0, "b": 0} | merges)
    assert bpe_encoder.split(text) == bpe_encoder.merge(text)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4)).map("".join))
def test_encode_matches_sentencepiece_for_any_text(library, encoder, text):
    assert encoder.encode(pa.array([text, "", text])).to_pylist() == library.encode(
        [text, "", text]
    )


def test_encode_matches_sentencepiece_for_all_pieces_and_long_runs(library, encoder):
    pieces = [library.id_to_piece(piece_id) for piece_id in range(len(library))]
    texts = [
        "".join(pieces),
        *(" " * n + "x" for n in range(70)),
        " " * 20_001,
        "ab" * 20_000,
        "=" * 20_003,
    ]
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.integers(0, 270)
        | st.sampled_from([0, 1, 2, 35, 172, 198, 28705])
        | st.integers(0, 31_999)
    )
)
def test_decode_matches_sentencepiece_for_any_ids(library, decoder, ids):
    assert decoder.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_rejects_out_of_range_ids_and_unsupported_model_types(model_file, decoder):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        decoder.decode(np.array([-1]))
    with pytest.raises(ValueError, match="not of the merge type"):
        parse_model(model_file + b"\x12\x02\x18\x01")


def test_document_round_trip_matches_sentencepiece(spark, any_corpus, library):
    encoded = [
        (row["doc_id"], library.encode(row["text"] or ""))
        for row in corpus.read_rows(any_corpus)
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
    assert_same_rows(queries.piece_round_trip(spark, any_corpus).collect(), expected)


def test_preserves_other_columns_and_handles_invalid_utf8_and_null_ids(
    spark, odd_docs, library
):
    model = SentencePiece(spark, queries.resolve_tokenizer_path(queries.PIECE_MODEL))
    decoded = model.decode(model.encode(odd_docs)).collect()
    assert [row[:-1] for row in decoded] == odd_docs.drop("text", "ids").collect()
    assert [row.decoded for row in decoded] == [
        (row.text or "").replace("▁", " ") for row in odd_docs.collect()
    ]

    # The invalid UTF-8 byte is synthetic test data.
    edge_case_df = spark.sql(
        "SELECT string(x'61FF62') AS text, CAST(NULL AS array<int>) AS ids"
    )
    assert model.encode(edge_case_df).first().ids == library.encode(b"a\xffb")
    assert model.decode(edge_case_df.drop("text")).first().decoded is None
