"""Test quality counts against brute force, and likelihood ratios on synthetic low-quality text."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from holdfast.execution import create_small_dataframe
from holdfast.llm import quality_rules
from holdfast.llm.quality_rules import score_quality, fit_log_ratios
from holdfast.llm.words import TextBuffer
from tests.llm.builders import (
    WORD_PATTERN,
    documents,
    odd_rows,
    prose,
    table,
    edge_case_texts,
)

LOW_QUALITY_TRANSFORMS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(f"{word}$$$" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:20] for _ in range(4)),
]


def counts_by_brute_force(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(
    edge_case_texts
    | strategies.lists(strategies.text("aa  \nb", min_size=60), min_size=1)
)
def test_base_counts_match_brute_force(texts):
    batch = TextBuffer.of(pa.array(texts * 2))
    actual = quality_rules._compute_base_counts(
        batch, batch.words(), batch.hashes(batch.words())
    )
    assert list(zip(*actual, strict=True)) == list(
        map(counts_by_brute_force, texts * 2)
    )


@pytest.fixture(scope="module")
def corpus(spark):
    low_quality_texts = [
        transform(prose(n).split())
        for transform in LOW_QUALITY_TRANSFORMS
        for n in range(500, 510)
    ]
    return documents(spark, [*map(prose, range(300)), *low_quality_texts])


@pytest.fixture(scope="module")
def trusted(spark):
    return create_small_dataframe(
        spark, zip([*range(150), 0, 0, None, -1]), "doc_id long"
    )


@pytest.fixture(scope="module")
def log_ratios(corpus, trusted):
    return fit_log_ratios(corpus, trusted)


def test_rejects_low_quality_text_and_keeps_unlabeled_prose(corpus, log_ratios):
    actual = score_quality(corpus, log_ratios).collect()
    assert not any(row.base_failed for row in actual)
    assert {row.doc_id for row in actual if row.kept} == set(range(300))


def test_log_ratios_are_independent_of_partitioning(corpus, trusted, log_ratios):
    assert np.array_equal(fit_log_ratios(corpus.coalesce(1), trusted), log_ratios)


def test_score_is_normalized_per_trigram_and_independent_of_batch(spark, log_ratios):
    texts = [prose(1), "$", prose(1), " ".join([prose(1)] * 20)]
    scored_df = score_quality(documents(spark, texts).coalesce(1), log_ratios).orderBy(
        "doc_id"
    )
    original_score, _, duplicate_score, long_text_score = (
        row.quality_score for row in scored_df.collect()
    )
    assert original_score == duplicate_score == pytest.approx(long_text_score, abs=0.03)


def test_base_rules_handle_edge_case_rows_and_threshold_boundaries(spark, trusted):
    passage = " ".join("abcdefghi")
    boundary_texts = [
        prose(0, 19),
        prose(0, 20),
        *(f"{passage} {prose(0, n)} {passage}" for n in (41, 42)),
    ]
    docs_df = table(
        spark,
        odd_rows() + [(n, text, "", "") for n, text in enumerate(boundary_texts, 100)],
    )
    actual = score_quality(docs_df, fit_log_ratios(docs_df, trusted.limit(0))).collect()
    assert len(actual) == len(odd_rows()) + 4
    for row in actual:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == counts_by_brute_force(row.text or "")
        assert (row.quality_score, row.kept) == (0, not row.base_failed)
    failed_ids = {row.doc_id for row in actual if row.base_failed}
    assert failed_ids == {None, -8, 1, 2, 3, 5, 6, 100, 102}
