"""Test source mixing against a reference using iterative budget redistribution and a global sort."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from holdfast.llm import mixing
from holdfast.llm.mixing import apply_mix_plan, plan_mix
from holdfast.policy import SEED
from tests.llm.builders import (
    WORD_PATTERN,
    to_sorted_tuples,
    odd_rows,
    make_duplicate_documents,
    prose,
    get_python_operators,
    table,
)


def reference_mixing_targets(sizes, weights):
    targets, uncapped = {}, set(sizes)
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[s] for s in uncapped
        )
        over_cap = {
            source for source in uncapped if scale * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped -= over_cap


def group_by_source(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    return rows_by_source


@pytest.fixture(scope="module")
def corpus(spark):
    counts = {"Z": 400, "a": 60, "a2": 5, "b": 90, "é": 45, None: 150}
    sources = Counter(counts).elements()
    return table(
        spark, [(n, prose(n, 5 + n % 40), "en", s) for n, s in enumerate(sources)]
    )


@pytest.fixture(scope="module")
def plan(corpus):
    plan_df = plan_mix(corpus, [1, 2, 3])
    assert not get_python_operators(plan_df)
    return plan_df.collect()


def test_budget_is_redistributed_until_no_source_exceeds_cap(plan):
    rows_by_source = group_by_source(plan)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    expected = reference_mixing_targets(
        sizes, {"Z": 1, "a": 2, "a2": 3, "b": 1, "é": 2, None: 3}
    )
    assert {source for source in sizes if expected[source] == 3 * sizes[source]} == {
        "a",
        "a2",
        "é",
    }
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert [row.target for row in rows] == pytest.approx(
            [expected[source]] * len(rows)
        )
        assert abs(sum(row.taken for row in rows) - expected[source]) <= 44 / 2


def test_allocates_full_epochs_then_lowest_sampling_keys(corpus, plan):
    sampling_keys = dict(
        mixing._with_sampling_keys(corpus, None, None, SEED)
        .select("doc_key", "key")
        .collect()
    )
    for rows in group_by_source(plan).values():
        epochs, remaining_budget = divmod(rows[0].target, rows[0].source_size)
        for row in sorted(rows, key=lambda row: sampling_keys[row.doc_key]):
            assert row.copies == epochs + (row.size / 2 < remaining_budget) <= 3
            assert row.taken == row.copies * row.size
            remaining_budget -= row.size


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "'' AS text", "string(id % 2) AS source"
    )
    quality = F.expr("array(1D, 4D, double('nan'), -1D)[doc_id div 2 % 4]")
    plan_df = plan_mix(
        docs_df, {"1": 5}, size=F.lit(1), quality=quality, budget_share=0.0125
    )
    sample_counts = Counter(
        (row.source, row.doc_id // 2 % 4)
        for row in plan_df.filter("taken = 1").collect()
    )
    assert (set(sample_counts), sample_counts.total()) == ({("1", 0), ("1", 1)}, 500)
    assert sample_counts["1", 1] / 500 == pytest.approx(0.8, abs=0.06)


def test_edge_case_rows_are_replicated_according_to_plan(spark):
    rows = odd_rows() + [(9, "one row, many times", "en", "web")] * 30
    docs_df = table(spark, rows)
    plan_df = plan_mix(docs_df, {"web": 1, "books": 700, None: 1}, budget_share=1.3)
    plan_rows = plan_df.collect()
    sizes = [
        (doc_id, len(WORD_PATTERN.findall(text or "")), source)
        for doc_id, text, _, source in rows
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.size, row.source) for row in plan_rows
    ) == to_sorted_tuples(sizes)

    expected = Counter()
    for row in plan_rows:
        expected[row.doc_id, row.size, row.source] += row.copies
    mixed_df = apply_mix_plan(docs_df, plan_df)
    actual = [
        (r.doc_id, len(WORD_PATTERN.findall(r.text or "")), r.source)
        for r in mixed_df.collect()
    ]
    assert (Counter(actual), mixed_df.columns) == (expected, docs_df.columns)
    assert (expected[5, 1, ""], expected[None, 80, None]) == (0, 3)


def test_duplicate_rows_do_not_cause_partition_skew(spark, monkeypatch):
    def get_max_partition_size(df):
        return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]

    monkeypatch.setattr("holdfast.llm.corpus.COPIES_PER_RUN", 50)
    docs_df = make_duplicate_documents(spark, 2400, partitions=3).withColumn(
        "source", F.lit("web")
    )
    plan_df = plan_mix(docs_df, [1], budget_share=1.25)
    assert Counter(row.copies for row in plan_df.collect()) == {1: 1800, 2: 600}
    assert get_max_partition_size(plan_df) <= 400

    mixed_df = apply_mix_plan(docs_df, plan_df)
    assert Counter(mixed_df.collect()) == {(7, prose("repeated"), "web"): 3000}
    assert get_max_partition_size(mixed_df) <= 500
