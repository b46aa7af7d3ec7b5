"""Tests for the token file binary format, document ordering and lossless round trips."""

import io
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from pyspark import TaskContext

from holdfast.errors import DataError, MissingInputError
from holdfast.llm import token_files, token_format
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.tokenizing import load_tokenizer
from holdfast.session import temporary_settings
from tests.llm.builders import (
    documents,
    to_sorted_tuples,
    odd_rows,
    make_duplicate_documents,
    prose,
    table,
)

TOKENIZER, END = "byte_bpe_50k.json", 2


def test_control_byte_encodes_lengths_of_four_values():
    control, data = token_format.pack_uint32(np.array([1, 256, 65_536, 2**32 - 1, 255]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tobytes().hex(" ") == "01 00 01 00 00 01 ff ff ff ff ff 00 00 00"


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.integers(0, 2**32 - 1)))
def test_uint32_pack_unpack_round_trip(values):
    packed = token_format.pack_uint32(np.array(values, np.uint32))
    assert token_format.unpack_uint32(*packed, len(values)).tolist() == values


def test_detects_truncated_or_corrupted_block():
    buffer = io.BytesIO()
    index = np.array([(9, False, 3)], token_format.INDEX_ENTRY_DTYPE)
    token_format.write_block(buffer, index, np.arange(3))
    block = buffer.getvalue()
    for corrupted_block in (block[:5], block[:-1], block[:-1] + b"x", b"x" + block[1:]):
        with pytest.raises(DataError, match="token file"):
            list(token_format.read_blocks(io.BytesIO(corrupted_block)))


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    rows = odd_rows() + [(100 - n, prose(n, 30), "en", "web") for n in range(60)]
    output_dir = tmp_path / "with space"
    tokenizer = load_tokenizer(TOKENIZER)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(table(spark, rows), str(output_dir), TOKENIZER, END)
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, END]) for doc_id, text, *_ in rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.ids) for row in actual
    ) == to_sorted_tuples(expected)
    doc_ids = sorted(doc_id for doc_id, *_ in rows if doc_id is not None)
    assert [row.doc_id for row in actual] == [*doc_ids, None, None, None]
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]

    token_counts = Counter(token for _, ids in expected for token in ids)
    ids_by_rank = np.fromfile(output_dir / "ids_by_rank.bin", "<u4").tolist()
    assert ids_by_rank == sorted(
        range(tokenizer.get_vocab_size()), key=lambda token: -token_counts[token]
    )
    file_sizes = [path.stat().st_size for path in output_dir.glob("*.tokens")]
    assert len(file_sizes) > 3
    assert sum(file_sizes) < 1.6 * token_counts.total()


def test_duplicate_rows_are_distributed_across_files(spark, output):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_duplicate_documents(spark, 2400, partitions=24), output, TOKENIZER, END
        )
    ids = [*load_tokenizer(TOKENIZER).encode(prose("repeated")).ids, END]
    actual = read_token_files(spark, output).orderBy("start").collect()
    assert list(map(tuple, actual)) == [(7, n * len(ids), ids) for n in range(2400)]
    manifest_df = spark.read.parquet(f"{output}/manifest.parquet")
    assert manifest_df.selectExpr("max(n_documents)").first()[0] <= 800


def test_ignores_files_from_failed_task_attempts(spark, output, monkeypatch):
    def write_then_fail_first_attempt(*args, original_write=token_files._write_files):
        yield from original_write(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    monkeypatch.setattr(token_files, "_write_files", write_then_fail_first_attempt)
    write_token_files(documents(spark, ["a", None]), output, TOKENIZER, END)
    assert len(list(Path(output).glob("*.tokens"))) == 2
    actual = read_token_files(spark, output, as_bytes=True).orderBy("start").collect()
    assert {row.start: row.ids.hex() for row in actual} == {
        0: "4000000002000000",
        2: "02000000",
    }


def test_invalid_arguments_raise_descriptive_errors(spark, output):
    with pytest.raises(DataError, match="end id"):
        write_token_files(documents(spark, ["a"]), output, TOKENIZER, -1)
    with pytest.raises(MissingInputError, match="token files"):
        read_token_files(spark, output)
