"""Tests for SentencePiece encoding and round-trip decoding against the ``sentencepiece`` package."""

import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from martlet.llm import jobs
from martlet.llm.piece_model import PieceModel
from martlet.llm.pieces import decode_pieces, encode_pieces
from tests.llm.corpus import make_documents, get_executed_plan, random_text
from tests.support import assert_same_rows, to_tuples

# Appending this protobuf field to a model file sets the model type to unigram.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"

TEXTS = st.lists(
    st.text(max_size=30) | st.text(" aeinst=-*.\nпри日本", max_size=120),
    min_size=1,
    max_size=8,
)


@pytest.fixture(scope="module")
def content():
    return Path(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def package(content):
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def model(content):
    return PieceModel(content)


@search(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_encode_and_decode_match_sentencepiece(model, package, texts):
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == package.encode(texts)
    assert model.decode(ids) == [
        package.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_long_unbroken_text_matches_sentencepiece(model, package):
    letters = "".join(random.Random(0).choices("aeinrst", k=5000))
    texts = [
        letters,
        "a" * 20_001,
        "=" * 999,
        "the" * 500,
        *(" " * count + "x" for count in range(70)),
    ]
    assert model.encode(pa.array(texts)).to_pylist() == package.encode(texts)


def test_unigram_model_finds_highest_scoring_segmentation(content):
    # Replace the -1e9 scores, which would cause all other scores to be rounded away in sentencepiece's float32 sums.
    content = (
        content.replace(struct.pack("<f", -1e9), struct.pack("<f", -100))
        + UNIGRAM_MODEL_TYPE_PROTO
    )
    processor = SentencePieceProcessor(model_proto=content)
    model = PieceModel(content)
    long_word = "".join(random.Random(0).choices("aeinrst", k=300))
    texts = [random_text(seed, 20) for seed in range(30)] + [long_word, "日本\0ȸ", ""]
    ids = model.encode(pa.array(texts))
    for actual_ids, expected_ids in zip(ids.to_pylist(), processor.encode(texts)):
        assert sum(map(processor.get_score, actual_ids)) == sum(
            map(processor.get_score, expected_ids)
        )
    assert model.decode(ids) == texts


def test_job_matches_sentencepiece_on_corpus(spark, medium_source, package):
    table = pq.read_table(f"{medium_source}/documents.parquet").to_pydict()
    result = jobs.piece_encoding(spark, medium_source)
    assert "Exchange" not in get_executed_plan(result)
    expected = [
        (doc_id, len(ids), ids, True)
        for doc_id, ids in zip(table["doc_id"], package.encode(table["text"]))
    ]
    assert sorted(to_tuples(result)) == sorted(expected)


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<s> \t\n</s>  "),
        *[(3, "twice \N{GRINNING FACE}")] * 2,
    ]
    rows.append((4, random_text(0, 1_000_000)))
    encoded = encode_pieces(make_documents(spark, rows), jobs.PIECE_MODEL).filter(
        "round_trip"
    )
    assert_same_rows(
        to_tuples(decode_pieces(encoded, jobs.PIECE_MODEL)),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_literal_whitespace_marker_does_not_round_trip(spark):
    docs = make_documents(spark, [(1, "a\N{LOWER ONE EIGHTH BLOCK}b")])
    assert not encode_pieces(docs, jobs.PIECE_MODEL).first().round_trip


def test_decodes_null_control_and_invalid_token_ids(spark, package):
    word_ids = package.encode("word")
    lead_byte_id = package.piece_to_id("<0xC3>")
    rows = [
        (1, None),
        (2, [1, *word_ids, 2]),
        (3, [*word_ids, None, 99_999]),
        (4, [*word_ids, lead_byte_id]),
    ]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>"),
        jobs.PIECE_MODEL,
    )
    assert sorted(to_tuples(decoded)) == [
        (1, ""),
        (2, "word"),
        (3, "word ⁇  ⁇ "),
        (4, "word\N{REPLACEMENT CHARACTER}"),
    ]


def test_empty_input_with_model_uri_returns_no_rows(spark):
    model_uri = Path(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL).as_uri()
    assert encode_pieces(make_documents(spark, []), model_uri).count() == 0
