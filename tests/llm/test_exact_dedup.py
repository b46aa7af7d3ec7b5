"""Tests for exact deduplication and its extendible hash directory against Python references."""

import hashlib
import random
from collections import defaultdict

import pytest

from holdfast.execution import create_small_dataframe
from holdfast.llm import exact_dedup
from holdfast.llm.corpus import filter_kept_documents
from holdfast.llm.exact_dedup import build_directory, find_exact_duplicates
from tests.llm.builders import (
    WORD_PATTERN,
    to_sorted_tuples,
    odd_rows,
    make_duplicate_documents,
    prose,
    get_python_operators,
    table,
)


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(WORD_PATTERN.findall(text or ""))].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    for normalized_text, members in groups.items():
        members.sort(key=lambda member: (*member[:2], member[2] or 0))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        for rank, (*_, doc_id) in enumerate(members):
            yield doc_id, members[0][2], len(members), rank == 0, digest


@pytest.fixture(scope="module")
def rows():
    """Build a skewed corpus in which a third of the rows are whitespace variants of one text."""
    texts = [prose("hot").replace(" ", " " * (1 + n % 3)) for n in range(150)]
    texts += [prose(n % 250, 20) for n in range(300)] + ["é é", "éé ", "é\xa0é", "É é"]
    return odd_rows() + [(1000 - n, text, "en", "web") for n, text in enumerate(texts)]


@pytest.mark.parametrize(
    "key_bits", [exact_dedup.KEY_BITS, 4], ids=["usual", "colliding"]
)
def test_duplicate_groups_match_reference(spark, rows, output, monkeypatch, key_bits):
    monkeypatch.setattr(exact_dedup, "KEY_BITS", key_bits)
    monkeypatch.setattr(exact_dedup, "MOST_PAGE_BYTES", 30_000)
    actual = find_exact_duplicates(table(spark, rows), output)
    assert to_sorted_tuples(actual.drop("doc_key").collect()) == to_sorted_tuples(
        reference_exact_dedup(rows)
    )
    assert not get_python_operators(actual)

    pages = spark.read.parquet(f"{output}/pages")
    assert pages.groupBy("page").count().selectExpr("max(count)").first()[0] < 100
    assert (pages.selectExpr("max(link)").first()[0] > 1) == (key_bits == 4)


def test_keeps_one_row_per_duplicate_group(spark, rows):
    docs = table(spark, rows)
    deduped_docs = filter_kept_documents(docs, find_exact_duplicates(docs))
    expected = [
        (doc_id,) for doc_id, _, _, is_kept, _ in reference_exact_dedup(rows) if is_kept
    ]
    assert to_sorted_tuples(
        deduped_docs.select("doc_id").collect()
    ) == to_sorted_tuples(expected)
    assert deduped_docs.columns == docs.columns


def test_identical_rows_are_split_across_pages_and_deduplicated(spark, output):
    result = find_exact_duplicates(
        make_duplicate_documents(spark, 2400, partitions=24), output
    )
    counts = result.groupBy("keep_id", "group_size", "kept").count().collect()
    assert to_sorted_tuples(counts) == [(7, 2400, False, 2399), (7, 2400, True, 1)]
    pages = spark.read.parquet(f"{output}/pages")
    assert pages.groupBy("page").count().selectExpr("max(count)").first()[0] <= 800


def reference_local_depths(keys, capacity):
    """Return each non-empty slot's local depth after sequential extendible hash insertion."""
    directory = [(0, [])]
    for key in keys:
        directory[key * len(directory) >> 63][1].append(key)
        while len((bucket := directory[key * len(directory) >> 63])[1]) > capacity:
            depth = bucket[0] + 1
            if 2**depth > len(directory):
                directory = [entry for entry in directory for _ in range(2)]
            halves = [
                (depth, [k for k in bucket[1] if k >> 63 - depth & 1 == b])
                for b in (0, 1)
            ]
            for slot, entry in enumerate(directory):
                if entry is bucket:
                    directory[slot] = halves[slot * 2**depth // len(directory) % 2]
    return {
        slot: depth
        for slot, (depth, bucket_keys) in enumerate(directory)
        if bucket_keys
    }


def test_directory_matches_sequential_insertion(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "MOST_PAGE_BYTES", 8)
    rng = random.Random(4)
    keys = [rng.getrandbits(rng.choice([61, 63])) for _ in range(200)]
    entries = create_small_dataframe(
        spark, [(key, 1) for key in keys], "key long, bytes long"
    )
    actual = build_directory(entries).collect()
    assert {row.slot: row.local_depth for row in actual} == reference_local_depths(
        keys, 8
    )
    assert len({row.local_depth for row in actual}) > 2
    buckets = {(row.local_depth, row.prefix) for row in actual}
    assert {(row.first_page, row.pages) for row in actual} == {
        (n, 1) for n in range(len(buckets))
    }
