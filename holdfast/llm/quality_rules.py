"""Quality filtering by a likelihood ratio of hashed n-grams (based on Xie et al., 2023).

One multinomial is fitted to trusted documents and one to the full raw corpus. A text's score is
its length-normalised log-likelihood ratio under the two: near 0 for text that resembles the
trusted documents, and strongly negative for text found only in the raw corpus. The scores of two
trigram types are summed. Byte trigrams detect symbols, all-caps text and unusual spelling in any
language. Word-shape trigrams, where a shape is a word's length class and whether it repeats the
previous word, detect keyword lists and keyword stuffing.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    arrow_safe_text,
    slice_arrow_array,
    map_batches,
    sizes_to_offsets,
    with_batch_columns,
)
from holdfast.llm.corpus import sample_by_id
from holdfast.llm.words import (
    GOLDEN_GAMMA,
    Spans,
    TextBuffer,
    is_one_of,
    is_space,
    window_hashes,
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
# Minimum score required to keep a text, in nats per trigram.
MIN_SCORE = -0.6
# Cap the trusted sample because its ids are broadcast.
MAX_TRUSTED = 200_000

_BUCKET_BITS = 18
_NUM_TRIGRAM_TYPES = 2
_LENGTH_CLASSES = 5
# Smooth the trusted multinomial with the raw one, using a prior of this many raw documents and a
# minimum mixture weight. This avoids zero probabilities and over-filtering on a small sample.
_PRIOR_DOCUMENTS = 10
_MIN_RAW_SHARE = 0.01

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def fit_log_ratios(
    docs: DataFrame, trusted_df: DataFrame, max_trusted: int = MAX_TRUSTED
) -> np.ndarray:
    """Compute trusted-to-raw log probability ratios per trigram type and bucket, in one pass.

    The raw multinomial is fitted to the full text of every document. The trusted one uses the
    documents whose ``doc_id`` is in ``trusted_df``, or a deterministic sample of ``max_trusted``
    of those ids. With no trusted text, all log ratios are 0 and only the base rules reject rows.
    """
    trusted_ids = sample_by_id(
        trusted_df.select("doc_id").dropna().distinct(), max_trusted
    )
    flagged_df = docs.select("doc_id", arrow_safe_text()).join(
        F.broadcast(trusted_ids.withColumn("trusted", F.lit(True))), "doc_id", "left"
    )
    partial_counts = map_batches(
        flagged_df, _count_trigrams, "cell long, raw long, trusted long"
    )
    totals = partial_counts.groupBy("cell").sum("raw", "trusted").toArrow()
    cells, *sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros((2, (_NUM_TRIGRAM_TYPES << _BUCKET_BITS) + 1))
    counts[:, cells] = sums
    (raw_counts, trusted_counts), n_trusted_docs = (
        counts[:, :-1].reshape(2, _NUM_TRIGRAM_TYPES, -1),
        counts[1, -1],
    )

    scale = trusted_counts.sum(axis=1, keepdims=True) / np.maximum(
        raw_counts.sum(axis=1, keepdims=True), 1
    )
    raw_weight = max(
        _PRIOR_DOCUMENTS / (_PRIOR_DOCUMENTS + n_trusted_docs), _MIN_RAW_SHARE
    )
    return np.log(
        (1 - raw_weight) * (trusted_counts + 1) / (raw_counts * scale + 1) + raw_weight
    )


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add count columns, ``quality_score``, ``base_failed`` and ``kept``, without a shuffle.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in an 8-gram that occurs more than once). A text fails the base rules if it has fewer than 20
    words or over 30% repeated words. It is kept if it passes and scores at least ``min_score``.

    Null or empty texts get counts and a score of 0, and fail. Rows are scored independently and in
    full, regardless of id, length or duplicates. Existing columns with the output names are
    overwritten and all others are preserved. Empty input returns an empty result.
    """
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(
        log_ratios.astype(np.float32)
    )

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        buffer = TextBuffer.of(texts)
        words = buffer.words()
        word_hashes = buffer.hashes(words)
        scores = np.zeros(len(texts))
        for ratios, (buckets, sizes) in zip(
            log_ratios_bc.value, _iter_trigram_buckets(buffer, words, word_hashes)
        ):
            starts = sizes_to_offsets(sizes)[:-1]
            has_trigrams = sizes > 0
            sums = np.add.reduceat(
                ratios.take(buckets), starts[has_trigrams], dtype=np.float64
            )
            scores[has_trigrams] += sums / sizes[has_trigrams]
        return [*_compute_base_counts(buffer, words, word_hashes), scores]

    scored_df = with_batch_columns(
        docs,
        score_batch,
        [arrow_safe_text()],
        f"{_COUNTS_SCHEMA}, quality_score double",
    )
    fails_base_rules = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    passes_filter = ~fails_base_rules & (F.col("quality_score") >= min_score)
    return scored_df.withColumns(
        {"base_failed": fails_base_rules, "kept": passes_filter}
    )


def _iter_trigram_buckets(
    buffer: TextBuffer, words: Spans, word_hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield trigram hash buckets and per-text trigram counts, for bytes and then word shapes."""
    is_repeat = (word_hashes == np.roll(word_hashes, 1)) & (
        np.diff(words.text_numbers(), prepend=-1) == 0
    )
    shapes = (
        np.minimum(words.lengths // 3, _LENGTH_CLASSES - 1)
        + _LENGTH_CLASSES * is_repeat
    )
    for symbols, sizes in (buffer.data, np.diff(buffer.offsets)), (
        shapes,
        words.counts,
    ):
        padded = np.pad(symbols.astype(np.uint32), (0, 2))
        packed = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
        is_within_text = np.ones(len(packed), bool)
        ends = np.cumsum(sizes)
        is_within_text[ends[sizes > 0] - 1] = is_within_text[ends[sizes > 1] - 2] = (
            False
        )
        buckets = packed[is_within_text] * np.uint32(GOLDEN_GAMMA >> 32) >> (
            32 - _BUCKET_BITS
        )
        yield buckets, np.maximum(sizes - 2, 0)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a task's raw and trusted trigrams by type and bucket; the last cell counts documents."""
    counts = np.zeros(((_NUM_TRIGRAM_TYPES << _BUCKET_BITS) + 1, 2), np.int64)
    counts_by_type = counts[:-1].reshape(_NUM_TRIGRAM_TYPES, -1)
    for batch in batches:
        for chunk in slice_arrow_array(batch["text"]):
            buffer = TextBuffer.of(batch["text"][chunk])
            is_trusted = batch["trusted"][chunk].is_valid().to_numpy(False)
            words = buffer.words()
            counts[-1] += np.bincount(is_trusted, minlength=2)
            trigrams = _iter_trigram_buckets(buffer, words, buffer.hashes(words))
            for bucket_counts, (buckets, sizes) in zip(counts_by_type, trigrams):
                np.add.at(bucket_counts, buckets << 1 | np.repeat(is_trusted, sizes), 1)
    nonzero_cells = np.flatnonzero(counts.any(axis=1))
    untrusted, trusted = counts[nonzero_cells].T
    yield pa.record_batch(
        {"cell": nonzero_cells, "raw": untrusted + trusted, "trusted": trusted}
    )


def _compute_base_counts(
    buffer: TextBuffer, words: Spans, word_hashes: np.ndarray
) -> list[np.ndarray]:
    is_word_byte = ~is_space(buffer.data)
    is_char_start = buffer.data & 0xC0 != 0x80
    return [
        words.counts,
        buffer.totals(is_word_byte & is_char_start),
        buffer.totals(is_one_of(buffer.data, SYMBOLS)),
        _count_duplicate_lines(buffer, words),
        _count_repeated_words(words, word_hashes),
    ]


def _find_duplicate_hash_pairs(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking equal hashes within a text: n - 1 pairs for n occurrences."""
    keys = hashes + text_indices.view(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicate_positions], order[duplicate_positions + 1]


def _count_duplicate_lines(buffer: TextBuffer, words: Spans) -> np.ndarray:
    lines = buffer.lines()
    has_word = (
        np.diff(words.starts.searchsorted(lines.starts), append=len(words.starts)) > 0
    )
    text_indices = lines.text_numbers()[has_word]
    _, duplicate_indices = _find_duplicate_hash_pairs(
        buffer.hashes(lines)[has_word], text_indices
    )
    return np.bincount(text_indices[duplicate_indices], minlength=len(lines.counts))


def _count_repeated_words(words: Spans, word_hashes: np.ndarray) -> np.ndarray:
    ngram_hashes, is_full_window = window_hashes(
        word_hashes, words.counts, REPEAT_WINDOW
    )
    starts = np.flatnonzero(is_full_window)
    text_indices = words.text_numbers()
    repeat_starts = starts[
        np.concatenate(
            _find_duplicate_hash_pairs(ngram_hashes[starts], text_indices[starts])
        )
    ]
    is_repeated = np.zeros(len(word_hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return np.bincount(text_indices[is_repeated], minlength=len(words.counts))
