"""SentencePiece encoding and decoding, with the tokenizers library as the encoder."""

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from holdfast.llm.batches import (
    arrow_safe_text,
    broadcast_object,
    slice_arrow_array,
    sizes_to_offsets,
    segment_sums,
    with_batch_columns,
)
from holdfast.llm.piece_model import SPACE_MARK, WITHOUT_DUMMY_PREFIX, Kind, PieceModel
from holdfast.llm.segments import SegmentEncoder, split_into_segments
from holdfast.llm.tokenizing import encode_ids, concat_segment_ids, read_tokenizer_file
from holdfast.llm.words import utf8_bytes

# Each worker holds two encoders and a decoder, which leaves less memory for the batch and cache.
_BATCH_BYTES = 1024 * 1024
_CACHE_BYTES = 2 * 1024 * 1024

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(docs: DataFrame, model_file: str, threads: int = 2) -> DataFrame:
    """Add the token ``ids`` of each full text and two validation flags, without a shuffle.

    Each task encodes its batches with ``threads`` threads. ``parity`` is true if the sentencepiece
    library returns the same ids for every segment of the text. ``round_trip`` is true if decoding
    the ids reproduces the text. It fails only where the model itself is lossy: normalisation,
    unknown characters, and a literal U+2581, which decodes to a space.

    Null or empty texts have no ids and pass both checks. Very long texts are encoded in chunks if
    the model supports it. Rows are encoded independently, regardless of id or duplicates. Existing
    columns with the output names are overwritten and all others are preserved. Empty input
    returns an empty result.
    """
    model_bytes = read_tokenizer_file(model_file)
    model = PieceModel.parse(model_bytes)
    # A model that collapses whitespace strips the prefix added here and then adds its own.
    proto_override = b"" if model.squeezes_spaces else WITHOUT_DUMMY_PREFIX
    reference = SentencePieceProcessor(model_proto=model_bytes + proto_override)
    encode_checked = partial(
        _encode_with_parity_check, model.tokenizer(), reference, threads
    )
    codec = SegmentEncoder(
        encode_checked, _supports_segmentation(model), _CACHE_BYTES
    ), _PieceDecoder(model)
    codec_bc = broadcast_object(docs.sparkSession, codec)
    prefix = " " if model.dummy_prefix else ""

    def encode_batch(texts: pa.Array) -> list:
        encoder, decoder = codec_bc.value
        texts = texts.cast(pa.string())
        prefixes = pc.if_else(pc.equal(texts, ""), "", prefix)
        segments, offsets = encoder(pc.binary_join_element_wise(prefixes, texts, ""))
        ids = concat_segment_ids(segments.field("ids"), offsets)
        mismatch_counts = segment_sums(
            segments.field("differs").to_numpy(False), offsets
        )
        round_trip = [
            pc.equal(decoder(ids[chunk]), texts[chunk])
            for chunk in slice_arrow_array(texts)
        ]
        return [ids, mismatch_counts == 0, pa.concat_arrays(round_trip)]

    schema = "ids array<int>, parity boolean, round_trip boolean"
    return with_batch_columns(
        docs, encode_batch, [arrow_safe_text()], schema, _BATCH_BYTES
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode the ``ids`` column into a new or overwritten ``text`` column, without a shuffle.

    Null or empty id arrays decode to an empty string. Control pieces are skipped, null or
    out-of-vocabulary ids map to the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    decoder = _PieceDecoder(PieceModel.parse(read_tokenizer_file(model_file)))
    decoder_bc = broadcast_object(df.sparkSession, decoder)
    ids = F.coalesce(F.col("ids").try_cast("array<int>"), F.array().cast("array<int>"))
    return with_batch_columns(
        df, lambda id_lists: [decoder_bc.value(id_lists)], [ids], "text string"
    )


def _encode_with_parity_check(
    tokenizer: Tokenizer,
    original: SentencePieceProcessor,
    threads: int,
    texts: list[str],
) -> pa.Array:
    ids = encode_ids(tokenizer, texts, threads)
    expected_ids = original.encode(texts, num_threads=1)
    is_mismatch = np.zeros(len(texts), bool)
    if not ids.equals(pa.array(expected_ids, ids.type)):
        is_mismatch[:] = [
            actual != expected
            for actual, expected in zip(ids.to_pylist(), expected_ids)
        ]
    return pa.StructArray.from_arrays([ids, is_mismatch], ["ids", "differs"])


def _supports_segmentation(model: PieceModel) -> bool:
    """Check that no normalisation rule, run of unknown characters or piece can span segments."""
    if model.character_map or model.squeezes_spaces or not model.byte_fallback:
        return False
    piece_texts = pa.array(
        [piece.text.replace(SPACE_MARK, " ") for piece in model.pieces]
    )
    return len(split_into_segments(piece_texts)[0]) == len(piece_texts)


class _PieceDecoder:
    """Decodes lists of token ids to text with a vectorised lookup of each piece's bytes."""

    def __init__(self, model: PieceModel):
        self._size = len(model.pieces)
        self._unknown_id = model.unknown_id
        self._surfaces = pa.array(
            model.surfaces(opening=False) + model.surfaces(opening=True)
        )
        self._is_visible = np.array(
            [piece.kind != Kind.CONTROL for piece in model.pieces]
        )

    def __call__(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        offsets = sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
        visible_indices = np.flatnonzero(np.append(self._is_visible[ids], True))
        first_visible = visible_indices[visible_indices.searchsorted(offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += self._size

        data, piece_offsets = utf8_bytes(self._surfaces.take(ids))
        buffers = [None, pa.py_buffer(piece_offsets[offsets]), pa.py_buffer(data)]
        texts = pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [_INVALID_BYTE_PATTERN.sub("\ufffd", text) for text in escaped]
            )
