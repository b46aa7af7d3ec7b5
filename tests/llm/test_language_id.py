"""Test hyperdimensional profiles against a reference implementation and on unseen texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings

from holdfast.llm.language_id import (
    identify_languages,
    fit_language_profiles,
    letter_vectors,
    compute_text_profiles,
)
from tests.llm.builders import documents, odd_rows, prose, table, edge_case_texts

SYLLABLES = {
    "en": "th er on an re ing ed ly ou st",
    "de": "en er ch sch ung ei ge keit ü st",
    "ru": "ст но то на ен ов ни ра ия ко",
    "ja": "の に は を た が で て と 語",
}


def make_multilingual_rows(seeds, words):
    return [
        (seed, prose(seed, words, SYLLABLES[lang]), lang, "web")
        for lang in SYLLABLES
        for seed in seeds
    ]


def reference_profile(text, dimensions):
    def rotated_vector(letter, shift):
        bits = np.unpackbits(letter_vectors(np.array([ord(letter)]), dimensions))
        return np.roll(1 - 2 * bits.astype(int), 8 * shift)

    words = "".join(char.lower()[0] if char.isalpha() else " " for char in text).split()
    letters = "\0".join(["", *words, ""])
    profile = np.zeros(dimensions)
    for (a, b, c), count in Counter(zip(letters, letters[1:], letters[2:])).items():
        profile += (
            round(math.sqrt(count))
            * rotated_vector(a, 2)
            * rotated_vector(b, 1)
            * rotated_vector(c, 0)
        )
    return profile


@settings(deadline=None, database=None, max_examples=40)
@given(edge_case_texts)
def test_profiles_match_reference_implementation(texts):
    expected = [reference_profile(text, 128) for text in texts]
    assert np.array_equal(compute_text_profiles(pa.array(texts), 128), expected)


def test_profile_is_independent_of_batch():
    texts = [prose(seed, 300, SYLLABLES["de"]) for seed in range(60)]
    *_, last_profile = compute_text_profiles(pa.array(texts), 64)
    assert np.array_equal(last_profile, reference_profile(texts[-1], 64))


@pytest.fixture(scope="module")
def training(spark):
    return table(spark, make_multilingual_rows(range(20), words=60) + odd_rows())


@pytest.fixture(scope="module")
def profiles(training):
    return fit_language_profiles(training)


def test_identifies_short_unseen_texts_across_scripts(spark, profiles):
    rows = make_multilingual_rows(range(50, 100), words=8)
    predictions = identify_languages(table(spark, rows), profiles).collect()
    assert np.mean([row.lang_pred == row.lang for row in predictions]) >= 0.98


def test_long_text_is_not_truncated(spark, profiles):
    text = f"{prose(0, 2000)} {prose(0, 150_000, SYLLABLES['ru'])}"
    assert (
        identify_languages(documents(spark, [text]), profiles).first().lang_pred == "ru"
    )


def test_edge_case_rows_are_undetermined_iff_text_has_no_letters(spark, profiles):
    predictions = identify_languages(table(spark, odd_rows()), profiles).collect()
    assert len(predictions) == len(odd_rows())
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter


def test_prototypes_are_independent_of_partitioning(training, profiles):
    assert np.array_equal(
        fit_language_profiles(training.coalesce(1)).prototypes, profiles.prototypes
    )


@pytest.mark.parametrize(
    ("languages", "expected"), [([None], "und"), (["b", "a"], "a")]
)
def test_handles_null_labels_and_tied_scores(spark, languages, expected):
    df = table(spark, [(1, "the same", lang, "web") for lang in languages])
    assert (
        identify_languages(df, fit_language_profiles(df)).first().lang_pred == expected
    )
