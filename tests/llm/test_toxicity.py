"""Test toxicity features against hand-computed values, and holdout accuracy on synthetic insults."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from holdfast.execution import create_small_dataframe
from holdfast.llm.toxicity import fit_toxicity_model, score_toxicity
from holdfast.llm.toxicity_features import (
    FEATURES,
    NUM_FOLDS,
    NormalizedWords,
    extract_dense_features,
)
from tests.llm.builders import documents, odd_rows, prose, table

LABELS_SCHEMA = "doc_id long, toxic int"
SYNTHETIC_TOXIC_WORDS = ["grumbix", "grumbax", "vizzock", "quaggle"]


def comment(number):
    """Generate a comment. Every fifth one contains toxic words absent from any static lexicon."""
    rng = random.Random(number)
    words = prose(number, 40).split()
    for _ in range(3 * (number % 5 == 0)):
        words.insert(rng.randrange(40), rng.choice(SYNTHETIC_TOXIC_WORDS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = table(
        spark, [(n, comment(n), "en", "web") for n in range(100, 400)] + odd_rows()
    )
    labels = [(n, int(n % 5 == 0)) for n in range(100, 400)]
    labels += [(1, 0), (2, None), (3, 7), (7, 0), (7, 0), (None, 1), (999, 1)]
    return fit_toxicity_model(
        docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA), tree_count=5
    )


def test_normalizes_case_punctuation_and_obfuscation():
    words = NormalizedWords.of(
        pa.array(["IDIOT! «1d10t» idiot$$$ *idiot* ¿id!ot…", "", "101 * 5"])
    )
    assert len(set(words.terms()[0])) == 1
    assert (words.spans.counts.tolist(), words.disguises.tolist()) == (
        [5, 0, 0],
        [3, 0, 0],
    )


def test_features_match_hand_computed_values(model):
    texts = ["YOU are a m0ron!! It is far from this fool", "you", "vizzock grumbuz", ""]
    rows = extract_dense_features(pa.array(texts), np.full(4, NUM_FOLDS), model.lexicon)
    insult, pronoun_only, learned_terms, empty = (
        dict(zip(FEATURES, row, strict=True)) for row in rows
    )
    assert {name: value for name, value in insult.items() if value} == pytest.approx(
        {
            "log_words": math.log(11),
            "insult_density": 0.2,
            "second_person_rate": 0.1,
            "second_person_proximity": 0.1,
            "capital_rate": 4 / 43,
            "exclamation_rate": 2 / 43,
            "punctuation_rate": 2 / 43,
            "obfuscation_rate": 0.1,
        }
    )
    assert (
        pronoun_only["second_person_proximity"]
        == learned_terms["second_person_proximity"]
        == 0
    )
    assert 0.3 < learned_terms["word_density"] < 0.5 < learned_terms["stem_density"]
    assert not any(empty.values())


def test_classifies_unseen_texts_accurately(spark, model):
    predictions = score_toxicity(
        documents(spark, map(comment, range(1000, 1200))), model
    ).collect()
    assert (
        np.mean([row.predicted == (row.doc_id % 5 == 0) for row in predictions]) >= 0.98
    )
    assert np.mean([row.score for row in predictions]) == pytest.approx(0.2, abs=0.03)


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    predictions = score_toxicity(table(spark, odd_rows()), model).collect()
    assert len(predictions) == len(odd_rows())
    assert all(0 <= row.score < 0.7 and row.predicted == 0 for row in predictions)
    assert {(row.features, row.label, row.document) for row in predictions} == {
        ("theirs",) * 3
    }
    assert score_toxicity(table(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_empty_or_single_class_labels_produce_constant_score(spark, labels, score):
    docs_df = documents(spark, ["one", "two"])
    constant_model = fit_toxicity_model(
        docs_df, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    scored_df = score_toxicity(docs_df, constant_model).select("score", "predicted")
    assert scored_df.collect() == [(score, score)] * 2


def test_model_fits_with_two_examples(spark):
    docs_df = documents(spark, ["fine", "you idiot"])
    labels_df = create_small_dataframe(spark, [(0, 0), (1, 1)], LABELS_SCHEMA)
    scored_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels_df, tree_count=1)
    )
    assert [row.predicted for row in scored_df.orderBy("doc_id").collect()] == [0, 1]
