"""Tests for replicating rows and applying per-document copy counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.execution import create_small_dataframe, stage
from holdfast.llm import corpus
from holdfast.llm.corpus import document_key, apply_copy_counts, replicate_rows
from holdfast.operators import joins
from holdfast.session import temporary_settings
from tests.llm.builders import prose, table

ROWS = [*((n, prose(n, 9), "en", "web") for n in range(12)), (None, None, None, None)]


def test_copy_numbers_are_contiguous_across_runs(spark, monkeypatch):
    monkeypatch.setattr(corpus, "COPIES_PER_RUN", 3)
    counts = [0, 1, 3, 4, 10]
    df = create_small_dataframe(spark, zip(counts), "times long")
    actual = sorted(replicate_rows(df, "times", most=10).collect())
    assert actual == [(count, copy_no) for count in counts for copy_no in range(count)]


@pytest.mark.parametrize(
    ("room", "shuffles"), [(joins.BROADCAST_BYTES, False), (0, True)]
)
def test_shuffles_only_if_copy_counts_exceed_broadcast_limit(
    spark, monkeypatch, room, shuffles
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", room)
    docs = stage(table(spark, ROWS))
    copies = F.expr("coalesce(doc_id % 3, 2) AS copies")
    copy_counts = docs.select(document_key().alias("doc_key"), copies)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = apply_copy_counts(docs, copy_counts, document_key())
        plan = result._jdf.queryExecution().executedPlan().toString()
        actual = Counter(row[:4] for row in result.collect())
    assert ("Exchange hashpartitioning" in plan, result.columns) == (
        shuffles,
        docs.columns,
    )
    assert actual == Counter({row: 2 if row[0] is None else row[0] % 3 for row in ROWS})
