"""Token counting and encoding with a ``tokenizer.json`` file from the tokenizers library."""

import os
from collections.abc import Callable
from functools import partial
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from holdfast.errors import DataError, MissingInputError
from holdfast.llm.batches import (
    arrow_safe_text,
    broadcast_object,
    segment_sums,
    with_batch_columns,
)
from holdfast.llm.segments import (
    SEGMENT_BATCH_BYTES,
    SegmentEncoder,
    split_into_segments,
)

ID_LIST_TYPE = pa.list_(pa.int32())
_MAX_FILE_BYTES = 128 * 1024 * 1024
# One sample of each character class that a tokenizer may treat differently at a segment boundary.
_PROBE_SYMBOLS = (
    "The",
    "1",
    ".",
    ",",
    "'s",
    " ",
    "  ",
    "\n",
    "\r",
    "é",
    "\u0301",
    "\xa0",
    "語",
)


def read_tokenizer_file(name_or_path: str) -> bytes:
    """Read a tokenizer file small enough to broadcast, by path or by name in ``TOKENIZER_DIR``."""
    path = (
        Path(name_or_path)
        if Path(name_or_path).is_file()
        else Path(os.environ.get("TOKENIZER_DIR", ""), name_or_path)
    )
    if not path.is_file():
        raise MissingInputError(f"Cannot find the tokenizer at {path}.")
    if path.stat().st_size > _MAX_FILE_BYTES:
        raise DataError(f"{path} is too large to be a tokenizer.")
    return path.read_bytes()


def load_tokenizer(name_or_path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, overriding its saved settings."""
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(name_or_path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def build_probe_texts() -> list[str]:
    """Build short texts with every character class on both sides of every boundary type."""
    return ["", *map("".join, product(_PROBE_SYMBOLS, repeat=3))]


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str], threads: int
) -> list[Encoding]:
    # By default, the library would start one thread per host core in every task.
    os.environ["TOKENIZERS_PARALLELISM"] = str(threads > 1).lower()
    if threads > 1:
        os.environ["RAYON_NUM_THREADS"] = str(threads)
    return tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def encode_ids(tokenizer: Tokenizer, texts: list[str], threads: int = 1) -> pa.Array:
    """Return each text's token ids, without adding special tokens."""
    return pa.array(
        [encoding.ids for encoding in _encode_texts(tokenizer, texts, threads)],
        ID_LIST_TYPE,
    )


def encode_lengths(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    """Return the number of ids that :func:`encode_ids` would produce for each text."""
    return pa.array(map(len, _encode_texts(tokenizer, texts, 1)), pa.int32())


def concat_segment_ids(segment_ids: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate per-segment id lists into one list per text."""
    return pa.ListArray.from_arrays(
        segment_ids.offsets.take(offsets), segment_ids.values
    )


def supports_segmentation(tokenizer: Tokenizer) -> bool:
    """Check whether segmentation preserves the ids of the probe texts and added tokens."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    texts = build_probe_texts() + [
        f"a{sep}{token}{sep}b" for token in added_tokens for sep in ("", " ", " \n")
    ]
    segments, offsets = split_into_segments(pa.array(texts))
    segmented_ids = concat_segment_ids(
        encode_ids(tokenizer, segments.to_pylist()), offsets
    )
    return segmented_ids.equals(encode_ids(tokenizer, texts))


def build_segment_encoder(
    tokenizer: Tokenizer, encode_fn: Callable[..., pa.Array]
) -> SegmentEncoder:
    """Build an encoder that segments texts if the tokenizer supports it, or encodes them whole."""
    return SegmentEncoder(
        partial(encode_fn, tokenizer), supports_segmentation(tokenizer)
    )


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, without a shuffle.

    No special tokens are added, but any that appear in a text are counted as the library encodes
    them. Only lengths are cached and returned to Spark. Null or empty texts have 0 tokens, and very
    long texts are encoded in chunks. Rows are counted independently, regardless of id or
    duplicates. An existing ``n_tokens`` column is overwritten and all others are preserved. Empty
    input returns an empty result.
    """
    encoder = build_segment_encoder(load_tokenizer(tokenizer_file), encode_lengths)
    encoder_bc = broadcast_object(docs.sparkSession, encoder)

    def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
        lengths, offsets = encoder_bc.value(texts)
        return [segment_sums(lengths.to_numpy(), offsets)]

    return with_batch_columns(
        docs,
        count_batch_tokens,
        [arrow_safe_text()],
        "n_tokens long",
        SEGMENT_BATCH_BYTES,
    )
