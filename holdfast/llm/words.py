"""Vectorized tokenization and word hashing over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values = (values ^ (values >> 27)) * _SECOND_MULTIPLIER
    return values ^ (values >> 31)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets of the text boundaries."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def is_between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_one_of(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a mask of the bytes in a small set of ASCII characters."""
    return np.logical_or.reduce([data == byte for byte in characters.encode()])


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | is_between(data, "\t", "\r")


@dataclass(frozen=True)
class Spans:
    """Ordered byte ranges within a batch, with the number of ranges per text."""

    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each span belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


@dataclass(frozen=True)
class TextBuffer:
    """A batch of texts in one byte array, each newline-terminated so no word spans two texts."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Build a buffer from non-null texts."""
        return cls(
            *utf8_bytes(pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n"))
        )

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum per-byte flags or integers for each text."""
        return np.add.reduceat(per_byte, self.offsets[:-1], dtype=np.int64)

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of bytes selected by ``mask``, which must exclude newlines."""
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        return self._spans(np.ascontiguousarray(edges[::2]), edges[1::2])

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(~is_space(self.data))

    def lines(self) -> Spans:
        """Return the spans of non-empty lines, excluding their newlines."""
        return self.runs(self.data != ord("\n"))

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(
            starts, ends - starts, np.diff(np.searchsorted(starts, self.offsets))
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each span, in eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_chunks(spans.starts, spans.lengths)
        long_spans = np.flatnonzero(spans.lengths > 8)
        tail_counts = (spans.lengths[long_spans] - 1) >> 3
        tail_starts = np.cumsum(tail_counts) - tail_counts
        span_indices = np.repeat(long_spans, tail_counts)
        byte_offsets = 8 * (
            np.arange(1, len(span_indices) + 1) - np.repeat(tail_starts, tail_counts)
        )
        tail_hashes = hash_chunks(
            spans.starts[span_indices] + byte_offsets,
            spans.lengths[span_indices] - byte_offsets,
        )
        hashes[long_spans] += np.add.reduceat(tail_hashes, tail_starts)
        return hashes


def window_hashes(
    hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash a sliding window of ``width`` words from each word, truncated at the end of its text.

    ``word_counts`` holds the number of words per text. Also returns a mask of the full windows.
    """
    remaining_words = np.repeat(np.cumsum(word_counts), word_counts) - np.arange(
        len(hashes)
    )
    windows = hashes.copy()
    for offset in range(1, width):
        windows *= GOLDEN_GAMMA
        windows[:-offset] += hashes[offset:] * (remaining_words[:-offset] > offset)
    return windows, remaining_words >= width
