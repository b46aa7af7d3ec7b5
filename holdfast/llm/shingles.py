"""Word shingle sets, represented as sorted arrays of 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from holdfast.llm.batches import arrow_safe_text, sizes_to_offsets, with_batch_columns
from holdfast.llm.words import TextBuffer, mix64, window_hashes


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle ``width`` in words, and the minimum Jaccard similarity (``percent``) for a match."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and a similarity from 1 to 100."
            )

    def links(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold, given each pair's intersection size and sum of set sizes."""
        return 100 * overlap >= self.percent * (size_sum - overlap)

    def sql_unshared(self, size_expr: str) -> str:
        """Return SQL for the maximum number of a set's shingles that a matching set can lack."""
        return f"({size_expr} * {100 - self.percent} div 100)"


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    buffer = TextBuffer.of(pc.ascii_lower(texts))
    words = buffer.words()
    ngram_hashes, _ = window_hashes(buffer.hashes(words), words.counts, width)
    shingles = mix64(ngram_hashes).view(np.int64)
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    sets = []
    for start, size in zip(sizes_to_offsets(words.counts).tolist(), sizes.tolist()):
        sorted_hashes = np.sort(shingles[start : start + size])
        is_duplicate = sorted_hashes[1:] == sorted_hashes[:-1]
        sets.append(
            sorted_hashes[np.append(True, ~is_duplicate)]
            if is_duplicate.any()
            else sorted_hashes
        )
    return sets


def with_shingles(docs: DataFrame, width: int, prefix_percent: int = 100) -> DataFrame:
    """Add each shingle set's size ``n``, 128-bit ``digest`` and ``shingles`` array.

    The array is truncated to the smallest ``prefix_percent`` percent of the hashes, plus one.
    """

    def shingle_batch(texts: pa.Array) -> list:
        sets = compute_shingle_sets(texts, width)
        prefixes = [
            shingles[: len(shingles) * prefix_percent // 100 + 1] for shingles in sets
        ]
        return [list(map(len, sets)), list(map(xxhash.xxh3_128_digest, sets)), prefixes]

    schema = "n long, digest binary, shingles array<long>"
    return with_batch_columns(docs, shingle_batch, [arrow_safe_text()], schema)
