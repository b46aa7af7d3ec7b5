"""Tests for the corpus pipeline's stage outputs and resume behavior."""

from collections import Counter
from itertools import product

import pytest

import corpus_pipeline
from holdfast.execution import create_small_dataframe
from holdfast.llm.corpus import read_documents
from holdfast.llm.jobs import PIECE_MODEL
from holdfast.llm.pieces import decode_pieces
from tests.comparing import run_concurrently
from tests.llm.builders import (
    replace_random_words,
    to_sorted_tuples,
    odd_rows,
    prose,
    table,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write clean texts (IDs 0-99), then a low-quality, a short, a duplicate and a near-duplicate text."""
    texts = [*map(prose, range(100)), prose(100).replace(" ", "$$$ "), "too short"]
    texts += [prose(1).replace(" ", "  "), replace_random_words(prose(2), 0, 1)]
    rows = [
        (n, text, "en", "large" if n % 4 else "small") for n, text in enumerate(texts)
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = create_small_dataframe(
        spark, [(n, 1) for n in range(60)], "doc_id long, quality int"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_pipeline_chains_stages_and_resumes_after_interruption(
    spark, data_dir, output, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            corpus_pipeline, "STAGES", (STAGES | {"mix_sources": interrupt}).items()
        )
        corpus_pipeline.run_pipeline(spark, data_dir, output)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", (STAGES | {"exact_dedup": interrupt}).items()
    )
    encoded_df = corpus_pipeline.run_pipeline(spark, data_dir, output)

    *filtered_dfs, mixed_df = (
        read_documents(spark, f"{output}/{name}") for name in list(STAGES)[:-1]
    )
    dropped_ids = [
        set(range(104)) - {row.doc_id for row in df.collect()} for df in filtered_dfs
    ]
    assert dropped_ids == [{100, 101}, {100, 101, 1}, {100, 101, 1, 103}]
    assert mixed_df.columns == read_documents(spark, data_dir).columns
    assert Counter(row.source for row in mixed_df.collect()) == {
        "large": 33,
        "small": 67,
    }
    decoded_df = decode_pieces(encoded_df, PIECE_MODEL).select("doc_id", "text")
    assert to_sorted_tuples(decoded_df.collect()) == to_sorted_tuples(
        mixed_df.select("doc_id", "text").collect()
    )


def test_rerun_recomputes_stages_only_when_input_changes(
    spark, tmp_path, output, monkeypatch
):
    def append_row(table_name, doc_id):
        df = create_small_dataframe(spark, [(doc_id,)], "doc_id long")
        df.write.parquet(f"{tmp_path}/{table_name}.parquet", mode="append")

    def run():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run_pipeline(spark, input_dir, output).collect()
        )

    def passthrough_stage(_, docs_df, data_dir):
        calls.append(data_dir)
        return docs_df

    input_dir, calls = str(tmp_path), []
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", passthrough_stage), ("second", passthrough_stage)],
    )
    append_row("documents", 1)
    append_row("labels", 1)
    assert (run(), run(), len(calls)) == ([1], [1], 2)
    append_row("documents", 2)
    assert (run(), len(calls)) == ([1, 2], 4)
    append_row("labels", 2)
    assert (run(), len(calls)) == ([1, 2], 6)


@pytest.fixture(scope="module")
def outcomes(spark, data_dir):
    def run_stage(session, case):
        name, is_empty = case
        docs_df = table(session, [] if is_empty else odd_rows())
        result_df = STAGES[name](session, docs_df, data_dir)
        assert name == "sentencepiece" or result_df.dtypes == docs_df.dtypes
        return Counter(row.doc_id for row in result_df.collect())

    return run_concurrently(spark, run_stage, product(STAGES, [False, True]))


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(outcomes, name):
    assert not outcomes[name, True].result()


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", [4, 7, 7, 7, None, None]),
        ("exact_dedup", [3, 4, 5, 6, 7, 7, -8, None]),
        ("jaccard_join", [1, 2, 3, 4, 5, 6, 7, 7, -8, None, None]),
        ("mix_sources", [4, None, *[1, 2, 3, 5, 6, 7, 7, 7, -8, None, None] * 3]),
        ("sentencepiece", [row[0] for row in odd_rows()]),
    ],
)
def test_stage_handles_edge_case_rows(outcomes, name, expected):
    assert outcomes[name, False].result() == Counter(expected)
