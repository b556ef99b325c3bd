"""Tests for SentencePiece encoding and decoding against the reference library."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from claimlens.errors import SettingsError
from claimlens.llm.inputs import SENTENCEPIECE_MODEL, get_tokenizer_path
from claimlens.llm.piece_model import (
    BPE,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from claimlens.llm.pieces import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from claimlens.llm.suffix_array import PatternSet
from tests.by_hand import values
from tests.llm.texts import EDGE_CASE_TEXTS, edge_case_text_strategy

MODEL_PATH = get_tokenizer_path(SENTENCEPIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def encoder():
    return PieceEncoder(PieceModel.read(MODEL_PATH))


@pytest.fixture(scope="module")
def decoder():
    return PieceDecoder(PieceModel.read(MODEL_PATH))


def write_model(path, algorithm, pieces):
    """Write a synthetic vocabulary of (text, score, kind) tuples as a SentencePiece model file."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, kind]),
        )
        for text, score, kind in [("<unk>", 0, UNKNOWN), *pieces]
    )
    path.write_bytes(b"".join(entries) + encode_field(2, bytes([0x18, algorithm])))
    return str(path)


@given(
    st.text("ab\x00\U0010ffff", min_size=1),
    st.sets(st.text("ab\U0010ffff", min_size=1), min_size=1),
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    patterns = list(patterns)
    matches = PatternSet(patterns).occurrences(
        np.array(list(map(ord, text)), np.uint32)
    )
    candidates = ((pos, n) for pos in range(len(text)) for n in range(len(patterns)))
    assert sorted(zip(*matches)) == [
        (pos, n) for pos, n in candidates if text.startswith(patterns[n], pos)
    ]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        edge_case_text_strategy | st.text(" a=", max_size=60), min_size=1, max_size=8
    )
)
def test_batch_encoding_matches_reference(encoder, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


def test_encodes_random_pieces_repeated_characters_and_very_long_word(encoder):
    rng = random.Random(1)
    texts = [
        REFERENCE_TOKENIZER.decode(rng.choices(range(259, 32_000), k=50))
        for _ in range(400)
    ]
    texts += [char * size for char in " =." for size in range(1, 70)] + ["ab" * 100_000]
    assert encoder.encode(pa.array(texts)).to_pylist() == REFERENCE_TOKENIZER.encode(
        texts
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 270) | st.integers(0, 31_999), max_size=9), min_size=1
    )
)
def test_batch_decoding_matches_reference(decoder, id_lists):
    decoded = decoder.decode(pa.array([[5], *id_lists], pa.list_(pa.int32()))[1:])
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) if ids else "" for ids in id_lists
    ]


@pytest.mark.parametrize("algorithm", [BPE, UNIGRAM])
@pytest.mark.parametrize("seed", range(8))
def test_small_vocab_with_ties_gaps_and_no_byte_fallback_matches_reference(
    tmp_path, algorithm, seed
):
    rng = random.Random(seed)
    alphabet = "aabbc" + "▁" * (seed % 2)
    random_pieces = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(40)
    )
    vocab = {"▁", "a", "b", *random_pieces}
    pieces = [(text, -rng.randint(1, 9), NORMAL) for text in sorted(vocab)]
    path = write_model(tmp_path / "small.model", algorithm, pieces)
    samples = [
        "".join(rng.choices("aaabbbc z", k=rng.randint(0, 30))) for _ in range(300)
    ]
    reference = SentencePieceProcessor(model_file=path)
    model = PieceModel.read(path)
    encoded = PieceEncoder(model).encode(pa.array(samples))
    assert encoded.to_pylist() == reference.encode(samples)
    assert PieceDecoder(model).decode(encoded).to_pylist() == reference.decode(
        encoded.to_pylist()
    )


def test_rejects_model_with_user_defined_pieces(tmp_path):
    with pytest.raises(SettingsError):
        PieceModel.read(
            write_model(tmp_path / "own.model", BPE, [("<mask>", 0, USER_DEFINED)])
        )


def test_edge_case_and_duplicate_rows_round_trip(documents):
    docs_df = documents(EDGE_CASE_TEXTS, extra=["piece_ids", "encoded"])
    encoded_df = encode_pieces(docs_df.union(docs_df), MODEL_PATH)
    rows = decode_pieces(encoded_df, MODEL_PATH).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        text = EDGE_CASE_TEXTS[row.doc_id] or ""
        assert (
            row.piece_ids == REFERENCE_TOKENIZER.encode(text) and row.encoded == "given"
        )
        assert row.round_trips == (row.text == text) == ("▁" not in text)


def test_decoding_handles_null_and_out_of_range_ids(spark):
    ids_df = spark.sql(
        "VALUES (NULL), (array()), (array(1, NULL, -1, 99999, 2)) AS t(piece_ids)"
    )
    assert values(decode_pieces(ids_df, MODEL_PATH), "text") == ["", "", " ⁇ " * 3]
