"""Text segmentation at safe token boundaries, so each distinct segment is encoded only once.

A *segment* starts at a space or line feed that follows a non-whitespace character, or at a full
stop or comma that follows an ASCII letter. With common tokenizers, a text's tokens are the
concatenation of its segments' tokens. Texts of any length can therefore be encoded in evenly sized
batches, and since most segments are frequent words, few of them need a tokenizer call.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.batches import slice_arrow_array
from holdfast.llm.words import is_between, is_one_of, utf8_bytes

SEGMENT_BATCH_BYTES = 4 * 1024 * 1024
MEMO_BYTES = 6 * 1024 * 1024
# Tokenizer output takes on the order of a hundred bytes of memory per byte of text.
_TOKENIZER_BATCH_BYTES = 64 * 1024

# Non-ASCII whitespace, plus the SentencePiece space marker.
_UNICODE_SPACES = [
    *filter(str.isspace, map(chr, range(0x80, 0x3001))),
    "\u180e",
    "\u2581",
]
_UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in _UNICODE_SPACES
]


def split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null texts, returning the segments in order and each text's offset into them."""
    data, offsets = utf8_bytes(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_one_of(next_bytes, " \n") & (prev_bytes > ord(" "))
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    suffixes = data[multibyte_ends - 1].astype(np.int32) << 8 | data[multibyte_ends]
    is_boundary[multibyte_ends[np.isin(suffixes, _UNICODE_SPACE_SUFFIXES)] + 1] = False
    is_boundary[1:-1] |= is_one_of(next_bytes, ".,") & is_between(
        prev_bytes | 0x20, "a", "z"
    )
    is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.string(), len(boundaries) - 1, buffers
    ), boundaries.searchsorted(offsets)


class SegmentEncoder:
    """Applies ``encode_fn`` to text segments and caches the most frequently used results.

    ``encode_fn`` returns one Arrow value per string. If ``may_cut`` is false, each text is a single
    segment. When the encoder is broadcast, its cache lives as long as the Python worker. The cache
    holds up to ``cache_bytes`` of segments, and a lookup uses about 20 times that much memory.
    """

    def __init__(
        self,
        encode_fn: Callable[[list[str]], pa.Array],
        may_cut: bool,
        cache_bytes: int | None = None,
    ):
        self._encode = encode_fn
        self._may_cut = may_cut
        self._memo_bytes = cache_bytes or MEMO_BYTES
        self._known = pa.array([], pa.string())
        self._results = encode_fn([])
        self._uses = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the encoded segments and each text's offset into them."""
        if self._may_cut:
            segments, offsets = split_into_segments(texts)
        else:
            segments, offsets = texts.cast(pa.string()), np.arange(len(texts) + 1)
        chunks = slice_arrow_array(segments, SEGMENT_BATCH_BYTES)
        results = [self._look_up(segments[chunk]) for chunk in chunks]
        return pa.concat_arrays([self._results[:0], *results]), offsets

    def _look_up(self, segments: pa.Array) -> pa.Array:
        # Dictionary indices follow first appearance, so cached segments keep their indices.
        n_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, segments]).dictionary_encode()
        uncached = dict_array.dictionary[n_cached:]
        indices = dict_array.indices[n_cached:]
        chunks = slice_arrow_array(uncached, _TOKENIZER_BATCH_BYTES)
        encoded = [
            self._encode(uncached[chunk].to_numpy(False).tolist()) for chunk in chunks
        ]

        self._known, self._results = dict_array.dictionary, pa.concat_arrays(
            [self._results, *encoded]
        )
        self._uses = np.pad(self._uses, (0, len(uncached)))
        self._uses += np.bincount(indices, minlength=len(self._uses))
        results = self._results.take(indices)
        self._forget_rare_entries()
        return results

    def _forget_rare_entries(self) -> None:
        sizes = pc.binary_length(self._known).to_numpy()
        if sizes.sum() > self._memo_bytes:
            by_frequency = np.argsort(-self._uses, kind="stable")
            keep_indices = by_frequency[
                np.cumsum(sizes[by_frequency]) <= self._memo_bytes * 3 // 4
            ]
            self._known, self._results = self._known.take(
                keep_indices
            ), self._results.take(keep_indices)
            self._uses = self._uses[keep_indices] - self._uses[keep_indices] // 4
