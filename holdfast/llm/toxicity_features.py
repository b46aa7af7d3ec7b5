"""Dense feature extraction and lexicon fitting for toxicity classification."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from string import punctuation
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import slice_arrow_array
from holdfast.llm.words import GOLDEN_GAMMA, Spans, TextBuffer, is_between, is_one_of

FEATURES = (
    "log_words",
    "word_density",
    "word_weight",
    "strongest_word",
    "stem_density",
    "stem_weight",
    "strongest_stem",
    "insult_density",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
)
NUM_FOLDS = 4
# The lexicon is broadcast, so it is capped to the terms found in the most toxic examples.
MAX_TERMS = 100_000

# Common English, German, French and Spanish insults, independent of the training data.
INSULTS = """
    asshole bastard dumb fool idiot imbecile jerk loser moron scum stupid
    arschloch dummkopf trottel abruti connard crétin estúpido gilipollas idiota
""".split()
# Second-person pronouns and possessives in the same languages.
SECOND_PERSON = """
    you your yours yourself du dich dir dein deine euch
    tu toi ton vous votre tú tus usted ustedes vosotros
""".split()
# Leetspeak digits and symbols, and the letters they map to.
_DISGUISES = "013457@$!*"
_DISGUISED = "oieastasiu"

_PROXIMITY_WINDOW_WORDS = 4
_STEM_BYTES = (4, 6)
# A term must meet both a minimum toxic example count and a minimum toxic share to be learned.
_MIN_EXAMPLES = 3
_MIN_TOXIC_SHARE = 0.75
# Smoothing: a term found in this many toxic examples and no others has a weight of 0.5.
_HALF_WEIGHT_EXAMPLES = 10
_COUNTING_BATCH_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class NormalizedWords:
    """The words of a batch, lowercased, stripped of punctuation and deobfuscated."""

    batch: TextBuffer
    spans: Spans
    disguises: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Normalize and tokenize non-null texts."""
        lowered = TextBuffer.of(pc.utf8_lower(texts))
        data = lowered.data.copy()
        is_letter = is_between(data, "a", "z") | (data >= 0x80)
        # These are the UTF-8 lead bytes of two-byte and three-byte punctuation marks and symbols.
        for lead_byte, size in (0xC2, 2), (0xE2, 3):
            is_letter[np.flatnonzero(data == lead_byte)[:, None] + np.arange(size)] = (
                False
            )

        symbols = lowered.runs(is_one_of(data, _DISGUISES))
        has_valid_start = is_letter[symbols.starts - 1] | (
            data[symbols.starts] != ord("*")
        )
        is_obfuscated = (
            has_valid_start
            & is_letter[symbols.starts + symbols.lengths]
            & (symbols.lengths <= 2)
        )
        starts = symbols.starts[is_obfuscated]
        lengths = symbols.lengths[is_obfuscated]
        positions = np.union1d(starts, starts + lengths - 1)
        translation_table = bytes.maketrans(_DISGUISES.encode(), _DISGUISED.encode())
        data[positions] = np.frombuffer(translation_table, np.uint8)[data[positions]]
        is_letter[positions] = True

        batch = replace(lowered, data=data)
        return cls(
            batch, batch.runs(is_letter), np.diff(starts.searchsorted(batch.offsets))
        )

    def terms(self) -> list[np.ndarray]:
        """Return an array of whole-word hashes, followed by one hash array per stem length."""
        stem_lengths = (np.minimum(self.spans.lengths, size) for size in _STEM_BYTES)
        forms = [
            self.spans,
            *(replace(self.spans, lengths=lengths) for lengths in stem_lengths),
        ]
        return [
            (self.batch.hashes(form) + index).view(np.int64)
            for index, form in enumerate(forms)
        ]


@dataclass(frozen=True)
class Lexicon:
    """Learned terms with weights from 0 to 1, and the hashes of the two fixed word lists.

    Column ``k`` of ``weights`` is fitted with fold ``k`` held out; the last column uses all folds.
    """

    terms: np.ndarray
    weights: np.ndarray
    insults: np.ndarray
    second_person: np.ndarray


def fit_lexicon(examples: DataFrame) -> Lexicon:
    """Learn the words and stems that indicate toxicity from ``text``, ``fold`` and ``label``."""
    counts = examples.mapInArrow(
        _count_terms, "term long, fold long, toxic long, texts long"
    )

    def build_weight_sql(held_out_fold: int) -> str:
        toxic_count, text_count = (
            f"sum(if(fold = {held_out_fold}, 0, {name}))" for name in ("toxic", "texts")
        )
        meets_thresholds = f"{toxic_count} >= greatest({_MIN_EXAMPLES}, {_MIN_TOXIC_SHARE} * ({text_count} + 1))"
        return f"if({meets_thresholds}, {toxic_count} / ({text_count} + {_HALF_WEIGHT_EXAMPLES}), 0)"

    weights = F.expr(
        f"array({', '.join(map(build_weight_sql, range(NUM_FOLDS + 1)))}) AS weights"
    )
    weighted_terms = (
        counts.groupBy("term").agg(weights).filter("array_max(weights) > 0")
    )
    top_terms = (
        weighted_terms.orderBy(F.array_max("weights").desc(), "term")
        .limit(MAX_TERMS)
        .collect()
    )
    return Lexicon(
        np.array([row.term for row in top_terms], np.int64),
        np.array([row.weights for row in top_terms]).reshape(-1, NUM_FOLDS + 1),
        *(
            NormalizedWords.of(pa.array(words)).terms()[0]
            for words in (INSULTS, SECOND_PERSON)
        ),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch total and toxic document frequencies by term and fold."""
    for batch in batches:
        for batch_slice in slice_arrow_array(batch["text"], _COUNTING_BATCH_BYTES):
            words = NormalizedWords.of(batch["text"][batch_slice])
            terms = np.concatenate(words.terms())
            text_indices = np.resize(words.spans.text_numbers(), len(terms))
            pair_hashes = (
                terms.view(np.uint64) + text_indices.view(np.uint64) * GOLDEN_GAMMA
            )
            order = np.argsort(pair_hashes)
            unique_indices = np.delete(
                order, np.flatnonzero(np.diff(pair_hashes[order]) == 0)
            )
            occurrences = (
                batch[batch_slice]
                .select(["fold", "label"])
                .take(text_indices[unique_indices])
            )
            table = pa.table(
                occurrences.append_column("term", pa.array(terms[unique_indices]))
            )
            counts = table.group_by(["term", "fold"], use_threads=False).aggregate(
                [("label", "sum"), ("label", "count")]
            )
            column_mapping = {"label_sum": "toxic", "label_count": "texts"}
            yield from counts.rename_columns(column_mapping).to_batches()


def extract_dense_features(
    texts: pa.Array, folds: np.ndarray, lexicon: Lexicon
) -> np.ndarray:
    """Return one row of :data:`FEATURES` per text, using out-of-fold lexicon weights."""
    words = NormalizedWords.of(texts)
    raw = TextBuffer.of(texts)
    text_indices, (word_hashes, *stem_hashes) = (
        words.spans.text_numbers(),
        words.terms(),
    )
    word_count = np.maximum(words.spans.counts, 1)
    byte_count = np.diff(raw.offsets)

    def lookup_weights(terms: np.ndarray) -> np.ndarray:
        positions, lexicon_indices = _lookup_terms(terms, lexicon.terms)
        weights = np.zeros(len(terms))
        weights[positions] = lexicon.weights[
            lexicon_indices, folds[text_indices[positions]]
        ]
        return weights

    def compute_rate(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices[positions], minlength=len(texts)) / word_count

    features = {"log_words": np.log1p(words.spans.counts)}
    term_weights = {
        "word": lookup_weights(word_hashes),
        "stem": np.maximum(*map(lookup_weights, stem_hashes)),
    }
    for kind, weights in term_weights.items():
        hits = np.flatnonzero(weights)
        max_weights = np.zeros(len(texts))
        np.maximum.at(max_weights, text_indices[hits], weights[hits])
        total = np.bincount(text_indices[hits], weights[hits], len(texts))
        features[f"{kind}_density"], features[f"{kind}_weight"] = (
            total / word_count,
            total,
        )
        features[f"strongest_{kind}"] = max_weights

    (insults, _), (pronouns, _) = _lookup_terms(
        word_hashes, lexicon.insults
    ), _lookup_terms(word_hashes, lexicon.second_person)
    windows = (
        pronouns[:, None]
        + np.arange(-_PROXIMITY_WINDOW_WORDS, _PROXIMITY_WINDOW_WORDS + 1)
    ).clip(0, len(word_hashes) - 1)
    near_pronoun = windows[text_indices[windows] == text_indices[pronouns, None]]
    offensive = np.union1d(insults, np.flatnonzero(term_weights["word"]))
    is_punctuation = is_one_of(np.arange(256), punctuation)
    features |= {
        "insult_density": compute_rate(insults),
        "second_person_rate": compute_rate(pronouns),
        "second_person_proximity": compute_rate(
            np.intersect1d(offensive, near_pronoun)
        ),
        "capital_rate": raw.totals(is_between(raw.data, "A", "Z")) / byte_count,
        "exclamation_rate": raw.totals(is_one_of(raw.data, "!?")) / byte_count,
        "punctuation_rate": raw.totals(is_punctuation.take(raw.data)) / byte_count,
        "obfuscation_rate": words.disguises / word_count,
    }
    return np.column_stack([features[name] for name in FEATURES])


def _lookup_terms(
    terms: np.ndarray, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matching terms in ``terms`` and in ``vocabulary``."""
    indices = pc.index_in(terms, pa.array(vocabulary))
    return np.flatnonzero(indices.is_valid()), indices.drop_null().to_numpy()
