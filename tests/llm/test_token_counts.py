"""Test token counts against full-text encoding with the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from tokenizers import pre_tokenizers

from holdfast.errors import MissingInputError
from holdfast.llm import tokenizing
from holdfast.llm.tokenizing import (
    count_tokens,
    encode_ids,
    concat_segment_ids,
    load_tokenizer,
)
from tests.llm.builders import documents, odd_rows, table, edge_case_texts

WORD_PIECES = "word_bpe_49k.json"
BYTE_PIECES = "byte_bpe_50k.json"


@pytest.fixture(scope="module", params=[WORD_PIECES, BYTE_PIECES])
def tokenizer_and_encoder(request):
    tokenizer = load_tokenizer(request.param)
    assert tokenizing.supports_segmentation(tokenizer)
    return tokenizer, tokenizing.build_segment_encoder(tokenizer, encode_ids)


@settings(deadline=None, database=None, max_examples=300)
@given(texts=edge_case_texts)
def test_segmented_encoding_matches_full_text_encoding(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert concat_segment_ids(*encoder(pa.array(texts))).to_pylist() == expected


def test_counts_all_tokens_in_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr("holdfast.llm.segments.SEGMENT_BATCH_BYTES", 100_000)
    tokenizer = load_tokenizer(WORD_PIECES)
    actual = count_tokens(table(spark, odd_rows()), WORD_PIECES).collect()
    assert len(actual) == len(odd_rows())
    for row in actual:
        assert row.n_tokens == len(
            tokenizer.encode(row.text or "", add_special_tokens=False)
        )
        assert row["a.b"] == row.ids == "theirs"


def test_falls_back_to_full_text_when_segmentation_is_unsupported(spark, tmp_path):
    tokenizer = load_tokenizer(BYTE_PIECES)
    text = "One.\nTwo,\nthree"
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    expected = len(tokenizer.encode(text))
    assert not tokenizing.supports_segmentation(tokenizer)
    tokenizer.enable_truncation(2)
    tokenizer.save(path := str(tmp_path / "prefixing.json"))
    assert count_tokens(documents(spark, [text]), path).first().n_tokens == expected


def test_invalid_utf8_counts_as_replacement_character(spark):
    df = spark.sql(
        "SELECT explode(array(string(X'61FF'), string(X'61EFBFBD'))) AS text"
    )
    invalid_row, replacement_row = (
        count_tokens(df, BYTE_PIECES).select("n_tokens").collect()
    )
    assert invalid_row == replacement_row


def test_missing_tokenizer_raises_missing_input_error():
    with pytest.raises(MissingInputError, match="tokenizer"):
        load_tokenizer("nowhere.json")
