"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1, stored as bits. A trigram vector binds
(multiplies) its letter vectors, each rotated by its position. A text profile bundles (sums) the
text's trigram vectors, and a language prototype bundles those of all texts in that language.
Trigrams are weighted by the rounded square root of their count, so frequent trigrams do not
dominate and all sums are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.execution import collect_bounded
from holdfast.llm.batches import arrow_safe_text, slice_arrow_array, with_batch_columns
from holdfast.llm.words import GOLDEN_GAMMA, mix64

UNDETERMINED = "und"
DIMENSIONS = 1024

# The prototypes are broadcast. This limit fits every living language at the default dimensions.
_MAX_MODEL_PARAMETERS = 16 * 1024 * 1024
_CODE_POINT_BITS = 21
_TEXTS_PER_PRODUCT = 48
_TRIGRAMS_PER_PRODUCT = 256
_TRAINING_BATCH_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels and one L2-normalized prototype vector per language."""

    languages: list[str]
    prototypes: np.ndarray


def fit_language_profiles(
    docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` from the full text of all its documents.

    Rows with no language or no letters are ignored, and duplicate rows each count. ``dimensions``
    must be a multiple of 64; higher values help with very short texts.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("The dimensions must be a positive multiple of 64.")

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_langs = batch["lang"].dictionary_encode()
            order = np.argsort(batch["trigram"])
            sparse_counts = (
                np.asarray(c)[order]
                for c in (batch["trigram"], encoded_langs.indices, batch["uses"])
            )
            sums = _sum_trigram_vectors(
                *sparse_counts, len(encoded_langs.dictionary), dimensions, np.float64
            )
            yield pa.record_batch(
                {"lang": encoded_langs.dictionary, "sums": pa.array(list(sums))}
            )

    labelled = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), arrow_safe_text()
    )
    counts = labelled.mapInArrow(
        _count_trigrams_by_language, "lang string, trigram long, uses long"
    )
    counts = counts.groupBy("lang", "trigram").agg(F.sum("uses").alias("uses"))
    partial_sums = counts.mapInArrow(
        compute_partial_sums, "lang string, sums array<double>"
    )
    values = partial_sums.selectExpr("lang", "posexplode(sums) AS (place, value)")
    totals = values.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    vector = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    rows = collect_bounded(
        totals.groupBy("lang").agg(vector),
        _MAX_MODEL_PARAMETERS // dimensions,
        "languages",
    )
    vectors_by_language = dict(sorted(rows))
    prototypes = np.array(list(vectors_by_language.values())).reshape(-1, dimensions)
    return LanguageProfiles(list(vectors_by_language), _l2_normalize(prototypes))


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add each text's nearest language as ``lang_pred`` and its cosine similarity as ``score``.

    Scores range from 0 to 1, and ties go to the first language in sort order. Null texts and texts
    without letters get ``und`` with score 0, as do all texts if the model has no languages. Each
    row is scored independently on its full text, regardless of id, length or duplicates. Existing
    columns with the output names are replaced, and all others pass through. Empty input returns an
    empty result.
    """
    if not profiles.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        (profiles.languages, profiles.prototypes)
    )

    def predict_batch(texts: pa.Array) -> list:
        languages, prototypes = broadcast_profiles.value
        vectors = compute_text_profiles(texts, prototypes.shape[1])
        similarities = np.einsum("td,ld->tl", _l2_normalize(vectors), prototypes)
        predictions = pa.array(languages).take(similarities.argmax(axis=1))
        has_letter = vectors.any(axis=1)
        return [
            pc.if_else(has_letter, predictions, UNDETERMINED),
            similarities.max(axis=1).clip(0, 1),
        ]

    return with_batch_columns(
        docs, predict_batch, [arrow_safe_text()], "lang_pred string, score double"
    )


def compute_text_profiles(texts: pa.Array, dimensions: int) -> np.ndarray:
    """Return each text's weighted sum of trigram vectors, or zeros if it has no letters."""
    profiles = []
    for start in range(0, len(texts), _TEXTS_PER_PRODUCT):
        chunk = texts[start : start + _TEXTS_PER_PRODUCT]
        sparse_counts = _count_trigrams(chunk, np.arange(len(chunk)))
        profiles.append(
            _sum_trigram_vectors(*sparse_counts, len(chunk), dimensions, np.float32)
        )
    return np.concatenate(profiles)


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a bit-packed random vector for each letter, in any script. A set bit means -1."""
    seeds = mix64(code_points.astype(np.uint64) + GOLDEN_GAMMA)
    offsets = np.arange(dimensions // 64, dtype=np.uint64) * GOLDEN_GAMMA
    return mix64(seeds[:, None] + offsets).astype("<u8").view(np.uint8)


def _trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Bind each trigram's rotated letter vectors with XOR, which multiplies their signs."""
    vectors = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for position in range(3):
        code_points = (trigrams >> position * _CODE_POINT_BITS) % 2**_CODE_POINT_BITS
        letters, inverse = np.unique(code_points, return_inverse=True)
        vectors ^= np.roll(letter_vectors(letters, dimensions), position, axis=1)[
            inverse
        ]
    return vectors


def _sum_trigram_vectors(
    trigrams: np.ndarray,
    group_ids: np.ndarray,
    counts: np.ndarray,
    num_groups: int,
    dimensions: int,
    dtype: type,
) -> np.ndarray:
    """Sum the weighted trigram vectors per group. All three arrays must be sorted by trigram."""
    is_run_start = np.diff(trigrams, prepend=-1) != 0
    col_indices = np.cumsum(is_run_start) - 1
    run_offsets = np.flatnonzero(np.append(is_run_start, True))
    vectors = _trigram_vectors(trigrams[is_run_start], dimensions)
    weights = np.rint(np.sqrt(counts))
    negative_sums = np.zeros((num_groups, dimensions))
    for start in range(0, len(vectors), _TRIGRAMS_PER_PRODUCT):
        bits = np.unpackbits(vectors[start : start + _TRIGRAMS_PER_PRODUCT], axis=1)
        entries = slice(run_offsets[start], run_offsets[start + len(bits)])
        weight_matrix = np.zeros((num_groups, len(bits)), dtype)
        weight_matrix[group_ids[entries], col_indices[entries] - start] = weights[
            entries
        ]
        negative_sums += weight_matrix @ bits.astype(dtype)
    return np.bincount(group_ids, weights, num_groups)[:, None] - 2 * negative_sums


def _count_trigrams(texts: pa.Array, group_ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count trigrams per group, returning parallel arrays of trigrams, group ids and counts.

    ``group_ids`` gives each text's group. Letters are lowercased, and each run of other characters
    collapses to a single separator with code point 0.
    """
    padded = "  ".join(["", *texts.to_pylist(), ""])
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.intp)
    lookup = np.bincount(code_points)
    unique_points = np.flatnonzero(lookup)
    normalized = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, unique_points)
    ]
    alphabet, lookup[unique_points] = np.unique(normalized, return_inverse=True)
    letters = lookup[code_points]

    # Consecutive separators remain only between texts, marking the boundary trigrams to discard.
    text_starts = np.cumsum(np.append(1, pc.utf8_length(texts).to_numpy() + 2))
    keep_mask = letters > 0
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[text_starts] = True
    lengths = np.add.reduceat(keep_mask, text_starts, dtype=np.int64)
    letters = letters[keep_mask]
    trigram_groups = np.repeat(np.append(group_ids, 0), lengths)[1:-1]
    first = letters[:-2]
    middle = letters[1:-1]
    last = letters[2:]
    is_within_text = (middle > 0) | ((first > 0) & (last > 0))

    shape = (*[len(alphabet)] * 3, group_ids.max() + 1)
    flat_indices = ((first * shape[1] + middle) * shape[2] + last) * shape[
        3
    ] + trigram_groups
    flat_indices, counts = np.unique(flat_indices[is_within_text], return_counts=True)
    first, middle, last, groups = np.unravel_index(flat_indices, shape)
    bigrams = alphabet[first] << _CODE_POINT_BITS | alphabet[middle]
    return bigrams << _CODE_POINT_BITS | alphabet[last], groups, counts


def _count_trigrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_arrow_array(batch["text"], _TRAINING_BATCH_BYTES):
            encoded_langs = batch["lang"][row_slice].dictionary_encode()
            trigrams, lang_ids, counts = _count_trigrams(
                batch["text"][row_slice], encoded_langs.indices.to_numpy()
            )
            languages = encoded_langs.dictionary.take(lang_ids)
            yield pa.record_batch(
                {"lang": languages, "trigram": trigrams, "uses": counts}
            )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
