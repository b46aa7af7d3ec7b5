"""Corpus jobs. Each reads tables from a data directory and returns one row per input row.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``. ``labels`` has ``quality`` and
``toxic``, each 0 or 1, for a subset of ids. ``pages`` has ``page_id`` and ``url``. Tokenizers are
specified by path, or by file name within ``TOKENIZER_DIR``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import files
from holdfast.llm import language_id, mixing, quality_rules, toxicity
from holdfast.llm.corpus import read_documents, text_or_empty
from holdfast.llm.exact_dedup import find_exact_duplicates
from holdfast.llm.jaccard_join import find_near_duplicate_groups
from holdfast.llm.pieces import encode_pieces
from holdfast.llm.shingles import SimilarityConfig
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.tokenizing import count_tokens
from holdfast.llm.url_filter import apply_url_rules
from holdfast.policy import SEED
from holdfast.sources.tables import read_table_with_inferred_schema, get_table_path
from holdfast.sources.versions import publish_job_output

PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
URL_VERDICT_COLUMNS = ("page_id", "host", "path", "rule", "verdict", "listed")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "word_bpe_49k.json",
    limit: int = 2048,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    return count_tokens(read_documents(spark, data_dir), tokenizer).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def document_languages(
    spark: SparkSession, data_dir: str, dimensions: int = language_id.DIMENSIONS
) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    profiles = language_id.fit_language_profiles(docs.filter(~held_out), dimensions)
    predictions = language_id.identify_languages(docs, profiles)
    return predictions.select(
        "doc_id", _flag(held_out, "held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the ``url_rules`` and optional ``blocked_urls`` tables."""
    pages, rules = (
        read_table_with_inferred_schema(spark, data_dir, name)
        for name in ("pages", "url_rules")
    )
    has_blocklist = files.exists(spark, get_table_path(data_dir, "blocked_urls"))
    blocklist = (
        read_table_with_inferred_schema(spark, data_dir, "blocked_urls")
        if has_blocklist
        else None
    )
    return apply_url_rules(pages.select("page_id", "url"), rules, blocklist).select(
        *URL_VERDICT_COLUMNS
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    docs = read_documents(spark, data_dir)
    limits = {"budget_share": budget_share, "max_epochs": max_epochs}
    return mixing.plan_mix(docs, weights, seed=seed, **limits).drop("doc_key")


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    threshold: float = toxicity.THRESHOLD,
    max_examples: int = toxicity.MAX_EXAMPLES,
) -> DataFrame:
    """Score each document for toxicity, holding out one of three label folds from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    train_labels = read_table_with_inferred_schema(spark, data_dir, "labels").filter(
        ~held_out
    )
    model = toxicity.fit_toxicity_model(docs, train_labels, max_examples)
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model, threshold)
    return scored.select("doc_id", _flag(held_out, "held_out"), "score", "predicted")


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    return find_near_duplicate_groups(read_documents(spark, data_dir), similarity).drop(
        "doc_key"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str = "byte_bpe_50k.json",
    end_id: int = 2,
) -> DataFrame:
    """Publish the corpus as binary token files, and return each document's offset and checksum."""
    with publish_job_output(spark, output, "token_files") as output_dir:
        write_token_files(
            read_documents(spark, data_dir), output_dir, tokenizer, end_id
        )
    stored_tokens = read_token_files(spark, output_dir, as_bytes=True)
    return stored_tokens.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, min_score: float = quality_rules.MIN_SCORE
) -> DataFrame:
    """Keep or reject each document using base rules and similarity to high-quality documents."""
    docs = read_documents(spark, data_dir)
    log_ratios = quality_rules.fit_log_ratios(docs, read_trusted_ids(spark, data_dir))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = quality_rules.score_quality(docs, log_ratios, min_score)
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality_score")


def exact_copies(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and identify the one to keep."""
    return find_exact_duplicates(read_documents(spark, data_dir), index_dir).drop(
        "doc_key"
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model: str = PIECE_MODEL, threads: int = 2
) -> DataFrame:
    """Encode each document with a SentencePiece model, checking parity and the round trip."""
    return summarize_encoded_documents(
        encode_pieces(read_documents(spark, data_dir), model, threads)
    )


def summarize_encoded_documents(encoded: DataFrame) -> DataFrame:
    """Return each encoded document's token count, token ids and check results, without its text."""
    n_tokens = F.array_size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "parity", "round_trip")


def read_trusted_ids(spark: SparkSession, labels_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return (
        read_table_with_inferred_schema(spark, labels_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the id's CRC32 modulo ``of`` equals ``fold``. Returns null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == fold


def _flag(condition: Column, name: str) -> Column:
    return F.coalesce(condition, F.lit(False)).alias(name)
