"""Tests for the size of Arrow batches sent to Python workers."""

import pyarrow as pa
import pytest

from holdfast.llm.batches import map_batches

MEGABYTE = 1024 * 1024


@pytest.mark.parametrize(("chosen", "most_rows"), [(None, 8), (2 * MEGABYTE, 2)])
def test_batch_size_uses_small_default_unless_configured(spark, chosen, most_rows):
    def count_rows(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)]})

    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)
    texts = session.range(20, numPartitions=1).selectExpr(
        f"repeat('x', {MEGABYTE}) AS text"
    )
    batch_sizes = [
        row.rows for row in map_batches(texts, count_rows, "rows long").collect()
    ]
    assert (sum(batch_sizes), max(batch_sizes)) == (20, most_rows)
