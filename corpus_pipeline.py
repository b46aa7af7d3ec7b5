"""Corpus pipeline: quality filtering, exact and near deduplication, mixing and tokenization.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input schema.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import files
from holdfast.llm import jobs
from holdfast.llm.corpus import (
    filter_kept_documents,
    read_documents,
    fingerprint_tables,
)
from holdfast.llm.exact_dedup import find_exact_duplicates
from holdfast.llm.jaccard_join import find_near_duplicate_groups
from holdfast.llm.mixing import apply_mix_plan, plan_mix
from holdfast.llm.pieces import encode_pieces
from holdfast.llm.quality_rules import score_quality, fit_log_ratios
from holdfast.sources.tables import get_table_path
from holdfast.sources.versions import Versions, resolve_output_location

logger = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are dissimilar to the trusted set.

    Null and empty texts are dropped. Rows are scored independently, so duplicate rows get the
    same result.
    """
    log_ratios = fit_log_ratios(docs, jobs.read_trusted_ids(spark, data_dir))
    scored_df = score_quality(
        docs.select(F.struct("*").alias("document"), "text"), log_ratios
    )
    return scored_df.filter("kept").select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id.

    Null and empty texts count as duplicates of each other, as do repeated rows.
    """
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping the lowest id per group.

    Null and empty texts are never grouped, so every occurrence is retained.
    """
    return filter_kept_documents(docs, find_near_duplicate_groups(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    Upsampled documents appear as multiple rows with the same id. Null is treated as a separate
    source, and sources with no words are dropped.
    """
    return apply_mix_plan(docs, plan_mix(docs, jobs.SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and validate them. Null or empty text yields no ids."""
    return jobs.summarize_encoded_documents(encode_pieces(docs, jobs.PIECE_MODEL))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is published as Parquet under ``output`` (default: the shared directory) and read
    back by the next. A rerun with the same ``output`` resumes after the last completed stage, or
    starts over if the ``documents`` or ``labels`` files have changed.
    """
    root = resolve_output_location(spark, output, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    input_marker = f"_INPUT_{fingerprint_tables(spark, sf_dir, 'documents', 'labels')}"
    for name, apply_stage in STAGES:
        store = Versions(spark, f"{root}/{name}")
        if (stage_dir := store.folder()) and files.exists(
            spark, f"{stage_dir}/{input_marker}"
        ):
            logger.info("Reusing the published stage %s", name)
        else:
            with store.publish() as stage_dir:
                apply_stage(spark, docs, sf_dir).write.parquet(
                    get_table_path(stage_dir, "documents")
                )
                files.write_text(spark, f"{stage_dir}/{input_marker}", "")
        docs = read_documents(spark, stage_dir)
    return docs
