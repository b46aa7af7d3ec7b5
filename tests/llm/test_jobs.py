"""Tests for the corpus jobs on sample and empty tables."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast import cli
from holdfast.catalog import get_module_jobs
from holdfast.llm import jobs
from holdfast.llm.tokenizing import load_tokenizer
from holdfast.sql_definitions import build_job_sql
from tests.builders import DataFolder, read_stored_rows
from tests.comparing import (
    assert_same_rows,
    collect_records,
    run_concurrently,
    run_duckdb_query,
)

JOBS = list(get_module_jobs(jobs).values())


def make_data_folder(root, sample_dir, transform=lambda name, table: table):
    data = DataFolder(root / "data")
    for name in ("documents", "labels", "pages"):
        data.add_arrow(
            name, transform(name, pq.read_table(Path(sample_dir) / f"{name}.parquet"))
        )
    data.add_arrow(
        "url_rules", pa.table({"host": ["com"], "path": ["/de/"], "verdict": ["block"]})
    )
    return data.path


def run_jobs(spark, data_dir, selected_jobs=JOBS):
    def run_job(session, job):
        df = job(session, data_dir)
        return collect_records(df.orderBy(df.columns[0]))

    futures = run_concurrently(spark, run_job, selected_jobs)
    return lambda job: futures[job].result()


@pytest.fixture(scope="module")
def result(spark, sample_dir, tmp_path_factory):
    return run_jobs(
        spark, make_data_folder(tmp_path_factory.mktemp("sample"), sample_dir)
    )


@pytest.fixture(scope="module")
def docs(sample_dir):
    return sorted(
        read_stored_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )


@pytest.fixture(scope="module")
def labels(sample_dir):
    return {row["doc_id"]: row for row in read_stored_rows(sample_dir, "labels")}


def column(rows, name):
    return [row[name] for row in rows]


def encode_documents(docs, tokenizer_name):
    return load_tokenizer(tokenizer_name).encode_batch(
        column(docs, "text"), add_special_tokens=False
    )


def hash_bucket(doc_id, num_buckets):
    return zlib.crc32(str(doc_id).encode()) % num_buckets


@pytest.mark.parametrize("job", [jobs.exact_copies, jobs.near_duplicates])
def test_deduplication_jobs_match_sql_definitions(result, sample_dir, job):
    expected = run_duckdb_query(build_job_sql(job), sample_dir, ["documents"])
    assert not all(column(expected, "kept"))
    assert_same_rows(result(job), expected)


def test_token_counts_match_tokenizers_library(result, docs):
    actual = result(jobs.token_counts)
    lengths = list(map(len, encode_documents(docs, "word_bpe_49k.json")))
    assert column(actual, "n_tokens") == lengths
    assert column(actual, "over_limit") == [length > 2048 for length in lengths]
    assert column(actual, "n_bytes") == [len(row["text"].encode()) for row in docs]


def test_token_file_ids_match_tokenizers_library(result, docs):
    ids = [
        np.array([*encoding.ids, 2], "<u4")
        for encoding in encode_documents(docs, "byte_bpe_50k.json")
    ]
    offsets = accumulate(map(len, ids), initial=0)
    expected = zip(column(docs, "doc_id"), offsets, map(len, ids), map(zlib.crc32, ids))
    assert [tuple(row.values()) for row in result(jobs.token_files)] == list(expected)


def test_all_documents_pass_parity_and_round_trip_checks(result, docs):
    actual = [(row["parity"], row["round_trip"]) for row in result(jobs.piece_ids)]
    assert actual == [(True, True)] * len(docs)


def test_language_id_accuracy_on_holdout_set(result, docs):
    predictions = result(jobs.document_languages)
    assert column(predictions, "held_out") == [
        hash_bucket(row["doc_id"], 5) == 0 for row in docs
    ]
    correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(predictions, docs)
        if row["held_out"]
    ]
    assert np.mean(correct) >= 0.98


def test_toxicity_accuracy_on_holdout_set(result, labels):
    predictions = [
        row for row in result(jobs.toxicity_scores) if row["doc_id"] in labels
    ]
    assert column(predictions, "held_out") == [
        hash_bucket(row["doc_id"], 3) == 1 for row in predictions
    ]
    correct = [
        row["predicted"] == labels[row["doc_id"]]["toxic"]
        for row in predictions
        if row["held_out"]
    ]
    assert np.mean(correct) >= 0.95


def test_holdout_labels_do_not_leak_into_training(spark, result, sample_dir, tmp_path):
    def corrupt_holdout_labels(name, table):
        rows = table.to_pylist()
        for row in rows:
            if name == "documents" and hash_bucket(row["doc_id"], 5) == 0:
                row["lang"] = "wrong"
            if name == "labels" and hash_bucket(row["doc_id"], 3) == 1:
                row["toxic"] = 1 - row["toxic"]
        return pa.Table.from_pylist(rows[::-1], table.schema)

    training_jobs = [jobs.document_languages, jobs.toxicity_scores]
    corrupted_result = run_jobs(
        spark,
        make_data_folder(tmp_path, sample_dir, corrupt_holdout_labels),
        training_jobs,
    )
    for job in training_jobs:
        assert_same_rows(corrupted_result(job), result(job))


def test_quality_verdicts_match_labels(result, labels):
    passed_base_rules = [
        row for row in result(jobs.quality_verdicts) if not row["base_failed"]
    ]
    correct = [
        r["kept"] == labels[r["doc_id"]]["quality"]
        for r in passed_base_rules
        if r["doc_id"] in labels
    ]
    assert np.mean(correct) >= 0.99


def test_source_mix_preserves_corpus_size(result):
    actual = result(jobs.source_mix)
    assert sum(column(actual, "taken")) == pytest.approx(
        sum(column(actual, "size")), rel=0.02
    )


def test_url_verdicts_apply_stored_rules(result):
    for row in result(jobs.url_verdicts):
        matches_rule = row["host"].endswith(".com") and row["path"].startswith("/de/")
        assert (row["rule"], row["verdict"]) == (
            ("com/de/", "block") if matches_rule else (None, "allow")
        )


def test_empty_tables_produce_empty_results(spark, sample_dir, tmp_path):
    empty_result = run_jobs(
        spark,
        make_data_folder(tmp_path, sample_dir, lambda _, table: table.slice(0, 0)),
    )
    assert [empty_result(job) for job in JOBS] == [[]] * 10


def test_jobs_are_exposed_as_cli_commands():
    argv = ["near_duplicates", "corpus", "--similarity", '{"percent": 90}']
    options = cli.build_parser(JOBS).parse_args(argv)
    assert (options.job, options.similarity.percent) == (jobs.near_duplicates, 90)
