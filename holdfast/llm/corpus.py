"""Helpers for reading corpus tables and joining per-document decisions back to their rows."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.execution import stage
from holdfast.functions.draws import seeded_uniform
from holdfast.operators.joins import broadcast_if_small
from holdfast.policy import SEED
from holdfast.session import get_shuffle_partitions
from holdfast.sources.tables import resolve_table_path, repartition_small_table

# Word separators, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Maximum number of copies of a row generated in a single chunk.
COPIES_PER_RUN = 10_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table with all of its stored columns."""
    path = resolve_table_path(spark, data_dir, "documents")
    return repartition_small_table(spark.read.parquet(path), path)


def fingerprint_tables(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a digest that changes when a file in the named tables is added, removed or rewritten.

    Only paths, sizes and modification times are hashed, so no file contents are read.
    """
    paths = [resolve_table_path(spark, data_dir, name) for name in names]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_key(*content_cols: str) -> Column:
    """Build a key that distinguishes documents even when their ids are null or duplicated.

    It holds the id and a hash of the text and any ``content_cols``, and sorts by id, nulls last.
    """
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty(), F.isnull("text"), *content_cols).alias("content"),
    )


def apply_copy_counts(docs: DataFrame, decisions: DataFrame, key: Column) -> DataFrame:
    """Drop or replicate rows according to each row's ``doc_key`` and ``copies`` in ``decisions``.

    Only keys whose copy count is not 1 are joined, so no text is shuffled as long as they can be
    broadcast. Rows that share a key are deduplicated before any shuffle.
    """
    agg_exprs = F.count("*").alias("rows"), F.sum("copies").alias("copies")
    key_counts = stage(decisions.groupBy("doc_key").agg(*agg_exprs))
    max_rows, max_copies = (
        key_counts.selectExpr("max(rows)", "max(copies)").fillna(0).first()
    )

    keyed_docs = docs.select(key.alias("doc_key"), F.struct("*").alias("row"))
    if max_rows > 1:
        sort_key = F.col("row").withField("text", F.lit("")).cast("string")
        row_number = F.row_number().over(
            Window.partitionBy("doc_key").orderBy(sort_key)
        )
        keyed_docs = keyed_docs.withColumn("place", row_number).filter("place = 1")
    copy_overrides = broadcast_if_small(key_counts.filter("copies != 1").drop("rows"))
    docs_with_counts = keyed_docs.join(copy_overrides, "doc_key", "left").fillna(
        1, "copies"
    )
    return replicate_rows(docs_with_counts, "copies", max_copies).select("row.*")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as ``kept`` in their deduplication results."""
    copies = F.col("kept").cast("int").alias("copies")
    return apply_copy_counts(docs, decisions.select("doc_key", copies), document_key())


def replicate_rows(rows: DataFrame, count_col: str, most: int) -> DataFrame:
    """Replicate each row by its value in ``count_col``, for which ``most`` is an upper bound.

    ``copy_no`` numbers a row's copies from 0. Chunks after the first are spread across tasks.
    """
    offsets = F.expr(
        f"explode(if({count_col} > 0, sequence(0, {count_col} - 1, {COPIES_PER_RUN}), NULL))"
    )
    chunks = rows.withColumn("run_start", offsets)
    if most > COPIES_PER_RUN:
        extra_chunks = chunks.filter("run_start > 0").repartition(
            get_shuffle_partitions(rows.sparkSession)
        )
        chunks = chunks.filter("run_start = 0").union(extra_chunks)
    copy_numbers = (
        f"sequence(run_start, least(run_start + {COPIES_PER_RUN}, {count_col}) - 1)"
    )
    return chunks.withColumn("copy_no", F.explode(F.expr(copy_numbers))).drop(
        "run_start"
    )


def unpack_struct(rows: DataFrame, struct_col: str, **extra_cols: Column) -> DataFrame:
    """Expand ``struct_col``, which wraps the caller's columns to avoid name collisions.

    ``extra_cols`` are appended, or replace columns of the same name.
    """
    struct = F.col(struct_col)
    for name, value in extra_cols.items():
        struct = struct.withField(name, value)
    return rows.select(struct.alias(struct_col)).select(f"{struct_col}.*")


def sample_by_id(rows: DataFrame, size: int) -> DataFrame:
    """Deterministically sample the ``size`` rows with the lowest random keys. Ids must be unique.

    Rows with keys well above the cutoff are filtered first, so only about ``size`` rows are sorted.
    """
    random_key = seeded_uniform(SEED, "sample", "doc_id")
    num_candidates = size + 8 * math.sqrt(size) + 64
    return (
        rows.filter(random_key < num_candidates / max(rows.count(), 1))
        .orderBy(random_key, "doc_id")
        .limit(size)
    )
