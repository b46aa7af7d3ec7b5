"""Test the rebuilt SentencePiece model against the sentencepiece library."""

import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from sentencepiece import SentencePieceProcessor

from holdfast.errors import DataError
from holdfast.execution import create_small_dataframe
from holdfast.llm.piece_model import SPACE_MARK, Kind, PieceModel
from holdfast.llm.pieces import decode_pieces, encode_pieces
from holdfast.llm.segments import split_into_segments
from holdfast.llm.tokenizing import encode_ids, concat_segment_ids, read_tokenizer_file
from tests.llm.builders import documents, odd_rows, table, edge_case_texts

TOKENIZER_MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def original():
    return SentencePieceProcessor(model_proto=read_tokenizer_file(TOKENIZER_MODEL))


@pytest.fixture(scope="module")
def rebuilt():
    return PieceModel.parse(read_tokenizer_file(TOKENIZER_MODEL)).tokenizer()


def test_parsed_vocabulary_matches_sentencepiece(original):
    pieces = PieceModel.parse(read_tokenizer_file(TOKENIZER_MODEL)).pieces
    expected = [
        (original.id_to_piece(n), original.get_score(n)) for n in range(len(original))
    ]
    assert [piece[:2] for piece in pieces] == expected


@settings(deadline=None, database=None, max_examples=300)
@given(texts=edge_case_texts)
def test_segmented_encoding_matches_sentencepiece(original, rebuilt, texts):
    segments, offsets = split_into_segments(
        pa.array([text and f" {text}" for text in texts])
    )
    actual = concat_segment_ids(encode_ids(rebuilt, segments.to_pylist()), offsets)
    assert actual.to_pylist() == original.encode(texts)


def test_repeated_characters_merge_left_to_right(original, rebuilt):
    texts = [
        f"a{pattern * count}b"
        for pattern in (" ", "-", "a", "ab", " \r")
        for count in range(70)
    ]
    assert encode_ids(
        rebuilt, [f" {text}" for text in texts]
    ).to_pylist() == original.encode(texts)


def test_edge_case_rows_round_trip_exactly(spark, original):
    encoded_df = encode_pieces(table(spark, odd_rows()), TOKENIZER_MODEL)
    actual = decode_pieces(
        encoded_df.withColumnRenamed("text", "given"), TOKENIZER_MODEL
    ).collect()
    assert len(actual) == len(odd_rows())
    for row in actual:
        assert row.ids == original.encode(row.given or "")
        assert (row.text, row.parity, row.round_trip) == (row.given or "", True, True)


def test_literal_space_marker_fails_round_trip_check(spark):
    row = encode_pieces(documents(spark, [f"a{SPACE_MARK}b"]), TOKENIZER_MODEL).first()
    assert (row.parity, row.round_trip) == (True, False)


def test_decoding_special_and_invalid_ids_matches_sentencepiece(spark, original):
    word_ids = original.encode("word")
    truncated_utf8_ids = original.piece_to_id(["<0xE8>", "<0xAA>"])
    in_vocab_ids = [
        [],
        [1, *word_ids, 2],
        [0, *word_ids],
        [*truncated_utf8_ids, *word_ids],
        [1],
        word_ids * 2,
    ]
    rows = [(ids,) for ids in (*in_vocab_ids, None, [None, -1, 32_000])]
    actual = decode_pieces(
        create_small_dataframe(spark, rows, "ids array<long>"), TOKENIZER_MODEL
    ).collect()
    assert [row.text for row in actual] == [
        original.decode(ids) for ids in (*in_vocab_ids, [], [0] * 3)
    ]


def message(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


@pytest.fixture
def unigram_file(tmp_path):
    """Write a minimal unigram model that collapses repeated spaces and uses byte fallback."""
    scores = {
        "_": -2,
        "a": -3,
        "b": -3,
        "ab": -4,
        "_a": -3.5,
        "ba": -2.75,
        "<": -5,
        "s": -5,
    }
    pieces = [("<unk>", 0, Kind.UNKNOWN), ("<s>", 0, Kind.CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, Kind.BYTE) for byte in range(256)]
    pieces += [
        (text.replace("_", SPACE_MARK), s, Kind.NORMAL) for text, s in scores.items()
    ]
    serialized_pieces = b"".join(
        message(
            1, message(1, text.encode()) + struct.pack("<BfBB", 0x15, score, 0x18, kind)
        )
        for text, score, kind in pieces
    )
    byte_fallback_spec = message(2, b"\x98\x02\x01")
    (tmp_path / "unigram.model").write_bytes(serialized_pieces + byte_fallback_spec)
    return str(tmp_path / "unigram.model")


def test_unigram_model_is_rebuilt_from_scores(spark, unigram_file):
    texts = ["aba", "  ab   baba ", "<s>", "aéb", " ", ""]
    expected = SentencePieceProcessor(model_file=unigram_file).encode(texts)
    actual = (
        encode_pieces(documents(spark, texts), unigram_file).orderBy("doc_id").collect()
    )
    assert [(row.ids, row.parity) for row in actual] == [
        (ids, True) for ids in expected
    ]


def test_parity_mismatch_is_flagged_only_on_affected_rows(spark, monkeypatch):
    def build_faulty_tokenizer(model, build_tokenizer=PieceModel.tokenizer):
        tokenizer = build_tokenizer(model)
        tokenizer.add_tokens(["odd"])
        return tokenizer

    monkeypatch.setattr(PieceModel, "tokenizer", build_faulty_tokenizer)
    encoded_df = encode_pieces(
        documents(spark, ["an even one", "an odd one"]), TOKENIZER_MODEL
    ).orderBy("doc_id")
    assert [row.parity for row in encoded_df.collect()] == [True, False]


@pytest.mark.parametrize("content", [b"", b'{"model": {}}', message(1, b"\x0a\x09cut")])
def test_rejects_invalid_model_files(content):
    with pytest.raises(DataError):
        PieceModel.parse(content)
