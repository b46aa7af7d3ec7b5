"""Exact deduplication by extendible hashing (Fagin et al., 1979), using only Spark built-ins.

A text's *body* is the text with whitespace removed, and its *key* is a hash of the body. A *bucket*
holds the range of keys that share a bit prefix. A bucket over capacity splits on its next bit, and
the *directory*, which maps key prefixes to buckets, doubles whenever a bucket's local depth exceeds
the global depth. Splitting cannot separate duplicates of one text, so at the maximum depth such a
bucket gets overflow *pages* instead.

Each page is processed by one task, which sorts its entries by key, chains distinct bodies that
share a key, and compares their bytes, so a hash collision never merges different texts. Groups are
then merged across the pages of an overflowing bucket by comparing one body per group.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast import files
from holdfast.execution import (
    materialize,
    get_checkpoint_dir,
    with_columns_evaluated_once,
)
from holdfast.llm.corpus import WHITESPACE_CHARS, document_key, text_or_empty
from holdfast.operators.ordering import with_running_aggregates
from holdfast.session import get_shuffle_partitions
from holdfast.sources.sinks import write_table

KEY_BITS = 63
# Page size targets one page per shuffle partition, clamped to these bounds.
MIN_PAGE_BYTES = 64 * 1024
MOST_PAGE_BYTES = 256 * 1024 * 1024

# Caps the broadcast directory at about a million narrow rows.
_MAX_DEPTH = 20
# Beyond the depth needed for uniformly distributed keys, only duplicates can overflow a bucket.
_DEPTH_HEADROOM = 4
_ENTRY_OVERHEAD_BYTES = 64


def find_exact_duplicates(docs: DataFrame, index_dir: str | None = None) -> DataFrame:
    """Group documents whose texts are identical, ignoring ASCII whitespace.

    Each group keeps the text with the most code points, breaking ties by smallest id.
    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` (of the text without whitespace) and ``doc_key``. The index is written as
    ``directory`` and ``pages`` in the new directory ``index_dir``, which defaults to a temporary
    directory under the checkpoint directory.

    Null, empty and blank texts compare equal, and long texts are compared in full. Null ids sort
    last. Exactly one row per group is kept, even among identical rows. Other columns are ignored.
    Empty input produces an empty result.
    """
    spark = docs.sparkSession
    index_dir = index_dir or files.create_temp_dir(spark, get_checkpoint_dir(spark))
    entries = _build_index_entries(docs)
    directory = write_table(build_directory(entries), f"{index_dir}/directory")
    pages = write_table(
        _deduplicate_within_pages(entries, directory), f"{index_dir}/pages"
    )

    output_cols = [
        "doc_key.doc_id",
        "keep_id",
        "group_size",
        "kept",
        "text_sha256",
        "doc_key",
    ]
    merged = _merge_overflow_pages(pages.filter("overflows"))
    return (
        pages.filter("NOT overflows")
        .select(output_cols)
        .union(merged.select(output_cols))
    )


def _build_index_entries(docs: DataFrame) -> DataFrame:
    texts = docs.select(document_key().alias("doc_key"), text_or_empty().alias("text"))
    body = F.regexp_replace("text", f"[{WHITESPACE_CHARS}]+", "").cast("binary")
    return with_columns_evaluated_once(
        texts, body=body, n_chars=F.length("text")
    ).select(
        F.shiftrightunsigned(F.xxhash64("body"), 64 - KEY_BITS).alias("key"),
        (F.octet_length("body") + _ENTRY_OVERHEAD_BYTES).alias("bytes"),
        "body",
        "n_chars",
        "doc_key",
    )


def build_directory(entries: DataFrame) -> DataFrame:
    """Build the hash directory from each entry's ``key`` and ``bytes``: one row per used ``slot``.

    Each slot holds its bucket's ``local_depth``, ``prefix``, ``first_page`` and number of
    ``pages``. The final splits are independent of insertion order, so sizes at all depths are
    aggregated at once: a bucket exists wherever its parent exceeds capacity.
    """
    cell_depth = min(_MAX_DEPTH, KEY_BITS)
    cell = F.shiftright("key", KEY_BITS - cell_depth).alias("cell")
    cell_sizes = materialize(entries.groupBy(cell).agg(F.sum("bytes").alias("bytes")))
    total_bytes = cell_sizes.agg(F.sum("bytes")).first()[0] or 0
    bytes_per_partition = math.ceil(
        total_bytes / get_shuffle_partitions(entries.sparkSession)
    )
    capacity = min(max(bytes_per_partition, MIN_PAGE_BYTES), MOST_PAGE_BYTES)
    max_depth = min(
        (total_bytes // capacity).bit_length() + _DEPTH_HEADROOM, cell_depth
    )

    cells_by_depth = cell_sizes.withColumn(
        "local_depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth)))
    )
    prefix = F.expr(f"shiftright(cell, {cell_depth} - local_depth) AS prefix")
    prefix_sizes = cells_by_depth.groupBy("local_depth", prefix).agg(
        F.sum("bytes").alias("bytes")
    )
    sibling_window = Window.partitionBy("local_depth", F.shiftright("prefix", 1))
    buckets = (
        prefix_sizes.withColumn("parent_bytes", F.sum("bytes").over(sibling_window))
        .filter(f"local_depth = 0 OR parent_bytes > {capacity}")
        .filter(f"local_depth = {max_depth} OR bytes <= {capacity}")
        .selectExpr(
            "local_depth",
            "prefix",
            f"shiftleft(prefix, {max_depth} - local_depth) AS range_start",
            f"ceil(bytes / {capacity}) AS pages",
        )
    )
    buckets = with_running_aggregates(buckets, [], ["range_start"], ["pages"])

    global_depth = buckets.agg(F.max("local_depth")).first()[0] or 0
    depth_diff = f"{global_depth} - local_depth"
    slots = f"sequence(shiftleft(prefix, {depth_diff}), shiftleft(prefix + 1, {depth_diff}) - 1)"
    return buckets.selectExpr(
        f"explode({slots}) AS slot",
        f"{global_depth} AS global_depth",
        "local_depth",
        "prefix",
        "coalesce(pages_before, 0) AS first_page",
        "pages",
    )


def _deduplicate_within_pages(entries: DataFrame, directory: DataFrame) -> DataFrame:
    """Repartition entries by page and resolve duplicate groups within each page.

    Page assignment is salted with the source partition id, so even identical rows are spread out.
    """
    depth, page_count = directory.selectExpr(
        "max(global_depth)", "max(first_page + pages)"
    ).first()
    entries_with_slot = entries.withColumn(
        "slot", F.shiftright("key", KEY_BITS - (depth or 0))
    )
    routed = entries_with_slot.join(
        F.broadcast(directory.select("slot", "first_page", "pages")), "slot"
    )
    routed = routed.selectExpr(
        "int(first_page + pmod(xxhash64(doc_key, spark_partition_id()), pages)) AS page",
        "pages > 1 AS overflows",
        "key",
        "body",
        "n_chars",
        "doc_key",
    )
    partitioned = routed.repartitionById(page_count or 1, "page")
    resolved = partitioned.withColumns(
        _dedup_result_columns(Window.partitionBy("key", "page", "body"), F.lit(1))
    )
    collision_window = Window.partitionBy("key", "page").orderBy("body")
    chained = resolved.withColumn("link", F.dense_rank().over(collision_window))
    representative_body = F.when(F.col("overflows") & F.col("kept"), F.col("body"))
    return chained.withColumns(
        {"text_sha256": F.sha2("body", 256), "body": representative_body}
    )


def _dedup_result_columns(group_window: WindowSpec, rows: Column) -> dict[str, Column]:
    """Return a duplicate group's result columns; each member represents ``rows`` documents."""
    rank_window = group_window.orderBy(F.desc("n_chars"), "doc_key", "page")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "keep_id": F.first("doc_key.doc_id").over(full_window),
        "group_size": F.sum(rows).over(full_window),
        "kept": F.row_number().over(rank_window) == 1,
    }


def _merge_overflow_pages(overflow: DataFrame) -> DataFrame:
    """Merge duplicate groups that span a bucket's pages by comparing each page's kept entries."""
    join_keys = ["page", "key", "link"]
    result_cols = _dedup_result_columns(
        Window.partitionBy("key", "body"), F.col("group_size")
    )
    representatives = (
        overflow.filter("kept")
        .withColumns(result_cols)
        .select(*join_keys, *result_cols)
    )
    members = overflow.select(
        *join_keys, "doc_key", "text_sha256", F.col("kept").alias("is_head")
    )
    return members.join(representatives, join_keys).withColumn(
        "kept", F.col("kept") & F.col("is_head")
    )
