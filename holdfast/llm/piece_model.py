"""Parse a SentencePiece model file and convert it to a Hugging Face tokenizer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple, Self

from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from holdfast.errors import DataError

SPACE_MARK = "\u2581"

# Field numbers and enum values from the published SentencePiece model schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_UNIGRAM, _BPE = 1, 2
Kind = IntEnum("Kind", "NORMAL UNKNOWN CONTROL USER_DEFINED UNUSED BYTE")

# Protobuf wire types, and the byte sizes of the fixed-width types.
_VARINT, _DELIMITED = 0, 2
_FIXED_BYTES = {1: 8, 5: 4}

# Append this message to a model file to disable its dummy prefix: later fields take precedence.
WITHOUT_DUMMY_PREFIX = bytes(
    [_NORMALIZER << 3 | _DELIMITED, 2, _DUMMY_PREFIX << 3 | _VARINT, 0]
)


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding settings of a SentencePiece model."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> Self:
        """Parse a serialized unigram or BPE model that prefixes words with the space marker."""
        try:
            fields = list(_iter_protobuf_fields(model_bytes))
            pieces = [
                _parse_piece(value)
                for field_number, value in fields
                if field_number == _PIECES
            ]
            trainer, normalizer = (
                dict(
                    _iter_protobuf_fields(
                        b"".join(
                            value
                            for field_number, value in fields
                            if field_number == spec_field
                        )
                    )
                )
                for spec_field in (_TRAINER, _NORMALIZER)
            )
        except (LookupError, TypeError, ValueError, struct.error) as error:
            raise DataError("The file is not a SentencePiece model.") from error
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        marks_word_starts = normalizer.get(_MARK_SPACES, 1) and not trainer.get(
            _SPACE_AS_SUFFIX
        )
        if not pieces or model_type not in (_UNIGRAM, _BPE) or not marks_word_starts:
            raise DataError(
                "Only unigram and BPE models that mark word starts can be rebuilt."
            )
        return cls(
            pieces=pieces,
            is_unigram=model_type == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " \u2047 ".encode()),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
            squeezes_spaces=bool(normalizer.get(_SQUEEZE_SPACES, 1)),
        )

    def tokenizer(self) -> Tokenizer:
        """Build the equivalent ``Tokenizer``. Input texts must already include any dummy prefix."""
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizers()))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            SPACE_MARK, "never", split=False
        )
        user_defined_tokens = [
            piece.text for piece in self.pieces if piece.kind == Kind.USER_DEFINED
        ]
        tokenizer.add_tokens(
            [AddedToken(text, normalized=True) for text in user_defined_tokens]
        )
        return tokenizer

    def surfaces(self, opening: bool) -> list[bytes]:
        """Return each piece's decoded bytes, as the first token if ``opening``, else mid-text."""
        strip_prefix = (
            SPACE_MARK
            if opening and (self.dummy_prefix or self.squeezes_spaces)
            else ""
        )
        special_surfaces = {Kind.CONTROL: b"", Kind.UNKNOWN: self.unknown_surface}
        return [
            (
                bytes.fromhex(text.removeprefix("<0x").removesuffix(">"))
                if kind == Kind.BYTE
                else special_surfaces.get(
                    kind,
                    text.removeprefix(strip_prefix).replace(SPACE_MARK, " ").encode(),
                )
            )
            for text, _, kind in self.pieces
        ]

    @property
    def unknown_id(self) -> int:
        """The id of the unknown token, used for out-of-vocabulary characters."""
        return [piece.kind for piece in self.pieces].index(Kind.UNKNOWN)

    def _normalizers(self) -> Iterator[normalizers.Normalizer]:
        if self.character_map:
            yield normalizers.Precompiled(self.character_map)
        if self.squeezes_spaces:
            leading_pattern = "" if self.dummy_prefix else r"\A +|"
            yield normalizers.Replace(
                Regex(rf"{leading_pattern}[ {SPACE_MARK}]+\z|(?<= ) +"), ""
            )

    def _unigram(self) -> models.Model:
        # The tokenizers library would match reserved pieces in the input. Prefix them with a space,
        # which never occurs in pre-tokenized text. Byte pieces must keep their names, so score them
        # below any other segmentation of those names instead.
        min_score = min(
            piece.score for piece in self.pieces if piece.kind == Kind.NORMAL
        )
        vocab = []
        for text, score, kind in self.pieces:
            if kind == Kind.BYTE:
                score = len(text) * min_score - 1
            elif kind not in (Kind.NORMAL, Kind.USER_DEFINED):
                text = f" {text}"
            vocab.append((text, score))
        return models.Unigram(vocab, self.unknown_id, self.byte_fallback)

    def _bpe(self) -> models.Model:
        # SentencePiece merges the adjacent pair that forms the highest-scoring piece, leftmost on
        # ties. Ranking tied merges by longest left part has the same effect.
        scores = {
            text: score for text, score, kind in self.pieces if kind == Kind.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self.unknown_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(_iter_protobuf_fields(message))
    (score,) = struct.unpack("<f", fields.get(_PIECE_SCORE, bytes(4)))
    return Piece(
        str(fields[_PIECE_TEXT], "utf-8"), score, fields.get(_PIECE_KIND, Kind.NORMAL)
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in (_VARINT, _DELIMITED):
            value, offset = _read_varint(message, offset)
        else:
            value = _FIXED_BYTES[wire_type]
        if wire_type != _VARINT:
            value, offset = message[offset : offset + value], offset + value
        if offset > len(message):
            raise ValueError("The message is cut short.")
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
