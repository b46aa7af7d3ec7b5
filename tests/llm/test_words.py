"""Test batching, word splitting and hashing against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings

from holdfast.llm.batches import slices_by_size
from holdfast.llm.segments import SegmentEncoder, split_into_segments
from holdfast.llm.words import TextBuffer
from tests.llm.builders import WORD_PATTERN, edge_case_texts


def test_batching_respects_size_limit_and_isolates_oversized_items():
    sizes = np.array([4, 4, 4, 0, 50, 1, 9, 1])
    batches = [sizes[batch_slice].tolist() for batch_slice in slices_by_size(sizes, 10)]
    assert batches == [[4, 4], [4, 0], [50], [1, 9], [1]]


@settings(deadline=None, database=None)
@given(edge_case_texts)
def test_word_hashes_match_iff_words_are_equal(texts):
    texts = ["skipped", *texts, "abcdefghABCDEFGH ABCDEFGHabcdefgh abcdefgh abcdefgh\0"]
    batch = TextBuffer.of(pa.array(texts)[1:])
    spans = batch.words()
    expected = [WORD_PATTERN.findall(text) for text in texts[1:]]
    assert spans.counts.tolist() == list(map(len, expected))
    words = sum(expected, [])
    hashes = batch.hashes(spans).tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_splits_text_before_spaces_newlines_and_punctuation():
    segments, offsets = split_into_segments(
        pa.array(["Yes, it  is.\n3.5\xa0 é x", "", " "])
    )
    assert "|".join(segments.to_pylist()) == "Yes|,| it|  is|.|\n3.5\xa0 é| x| "
    assert offsets.tolist() == [0, 7, 7, 8]


def test_segment_encoder_uses_bounded_cache(monkeypatch):
    monkeypatch.setattr("holdfast.llm.segments.MEMO_BYTES", 40)
    cache_misses = []

    def encode_lengths(texts):
        cache_misses.extend(texts)
        return pa.array(map(len, texts), pa.int32())

    encoder = SegmentEncoder(encode_lengths, may_cut=True)
    for number in [*range(1000, 1050), 1025]:
        results, _ = encoder(pa.array([f"a the the {number}"]))
        assert results.to_pylist() == [1, 4, 4, 5]
    assert (cache_misses.count(" the"), cache_misses.count(" 1025")) == (1, 2)
