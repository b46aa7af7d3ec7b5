"""Reader and writer for a corpus stored as compact binary token files.

A folder contains the ``.tokens`` files (see :mod:`holdfast.llm.token_format`), ``ids_by_rank.bin``,
which maps each frequency rank to a uint32 token id, and ``manifest.parquet``, which lists each file
with the corpus offset of its first token. Each task attempt writes uniquely named files, and only
the attempt that Spark commits is recorded in the manifest, so a lost executor leaves at worst an
orphan file. Tasks access the folder through pyarrow filesystems.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdfast import files
from holdfast.errors import DataError
from holdfast.execution import staging
from holdfast.llm.batches import (
    arrow_safe_text,
    broadcast_object,
    slice_arrow_array,
    sizes_to_offsets,
    with_batch_columns,
)
from holdfast.llm.segments import SEGMENT_BATCH_BYTES
from holdfast.llm.token_format import INDEX_ENTRY_DTYPE, read_blocks, write_block
from holdfast.llm.tokenizing import (
    encode_ids,
    concat_segment_ids,
    load_tokenizer,
    build_segment_encoder,
)
from holdfast.llm.words import utf8_bytes
from holdfast.operators.ordering import with_running_aggregates
from holdfast.session import get_shuffle_partitions

_RANKS_FILE = "ids_by_rank.bin"
_MANIFEST_FILE = "manifest.parquet"

Batches = Iterator[pa.RecordBatch]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, eos_id: int
) -> None:
    """Encode each full text, append ``eos_id``, and write the tokens to a new ``folder``.

    Documents are sorted by ``doc_id``, nulls last, with ties broken by text hash. Every row is
    written, including duplicates. A null or empty text produces only ``eos_id``, and a very long
    text gets its own block. Other columns are ignored. Empty input produces an empty manifest.
    Texts are shuffled once and encoded once; frequency ranks are computed over the whole corpus.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_file)
    if not 0 <= eos_id <= tokenizer.get_vocab_size():
        raise DataError(
            "The end id must be in the vocabulary, or the first id after it."
        )
    vocab_size = max(*tokenizer.get_vocab().values(), eos_id) + 1
    id_type = np.min_scalar_type(vocab_size - 1)
    folder = files.qualify_path(spark, folder)

    with staging(spark) as stage:
        encoded_df = stage(_encode_in_order(docs, tokenizer, eos_id, id_type))
        ids_by_rank = _rank_ids_by_frequency(encoded_df, vocab_size, id_type)
        filesystem, root = _resolve_filesystem(folder)
        filesystem.create_dir(root)
        files.write_bytes(spark, f"{folder}/{_RANKS_FILE}", ids_by_rank.tobytes())

        write_partition = partial(
            _write_files, folder, np.argsort(ids_by_rank).astype("<u4"), id_type
        )
        schema = "position long, file string, n_documents long, n_tokens long"
        file_stats_df = stage(encoded_df.mapInArrow(write_partition, schema))
        file_offsets_df = with_running_aggregates(
            file_stats_df, [], ["position"], ["n_tokens"]
        )
        start_expr = "coalesce(n_tokens_before, 0) AS start"
        manifest = file_offsets_df.selectExpr(
            "file", start_expr, "n_documents", "n_tokens"
        )
        manifest.write.parquet(f"{folder}/{_MANIFEST_FILE}")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, token ``ids`` and ``start`` (token offset in the corpus).

    If ``as_bytes`` is true, ``ids`` is a binary value of little-endian uint32s instead of an array.
    """
    folder = files.qualify_path(spark, folder)
    manifest = spark.read.parquet(
        files.require_path(spark, f"{folder}/{_MANIFEST_FILE}", "token files")
    )
    schema = f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
    read_partition = partial(_read_files, folder, as_bytes)
    return manifest.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, schema
    )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(folder, safe=":/@"))


def _as_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _encode_in_order(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, id_type: np.dtype
) -> DataFrame:
    """Encode documents to raw ids, with an increasing ``position`` that is contiguous per task."""
    encoder_bc = broadcast_object(
        docs.sparkSession, build_segment_encoder(tokenizer, encode_ids)
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        id_lists = concat_segment_ids(*encoder_bc.value(texts))
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy().astype(id_type), offsets[1:], eos_id)
        return [_as_binary(ids, offsets + np.arange(len(offsets)))]

    # Include the source partition id so that range partitioning can split identical rows.
    sort_keys = F.asc_nulls_last("doc_id"), "text_hash", "origin"
    texts_df = docs.select(F.col("doc_id").cast("long"), arrow_safe_text())
    texts_df = texts_df.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    texts_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encoded_df = with_batch_columns(
        texts_df, encode_batch, [F.col("text")], "ids binary", SEGMENT_BATCH_BYTES
    )
    return encoded_df.select(
        F.monotonically_increasing_id().alias("position"), "doc_id", "ids"
    )


def _rank_ids_by_frequency(
    encoded_df: DataFrame, vocab_size: int, id_type: np.dtype
) -> np.ndarray:
    """Return all vocabulary ids by descending frequency, with ties broken by ascending id."""

    def count_ids(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in slice_arrow_array(batch["ids"]):
                data, _ = utf8_bytes(batch["ids"][chunk])
                counts += np.bincount(data.view(id_type), minlength=vocab_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = encoded_df.select("ids").mapInArrow(
        count_ids, "id long, uses long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["uses"].to_numpy()
    return np.argsort(-counts, kind="stable").astype("<u4")


def _iter_blocks(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a task's rows into blocks, yielding each with the start of its contiguous run."""
    run_start = next_position = None
    for batch in batches:
        positions = batch["position"].to_numpy()
        gap_indices = np.flatnonzero(np.diff(positions) != 1) + 1
        for start, stop in pairwise([0, *gap_indices, len(batch)]):
            if positions[start] != next_position:
                run_start = positions[start]
            next_position = positions[stop - 1] + 1
            rows = batch[start:stop]
            for chunk in slice_arrow_array(rows["ids"]):
                yield run_start, rows[chunk]


def _write_files(
    folder: str, rank_of: np.ndarray, id_type: np.dtype, batches: Batches
) -> Batches:
    filesystem, root = _resolve_filesystem(folder)
    for position, blocks in groupby(_iter_blocks(batches), itemgetter(0)):
        filename = f"{position:019d}-{uuid.uuid4().hex[:8]}.tokens"
        n_docs = 0
        n_tokens = 0
        with filesystem.open_output_stream(f"{root}/{filename}") as file:
            for _, block in blocks:
                data, offsets = utf8_bytes(block["ids"])
                index = np.empty(len(block), INDEX_ENTRY_DTYPE)
                index["doc_id"] = block["doc_id"].fill_null(0)
                index["lacks_id"] = block["doc_id"].is_null()
                index["n_tokens"] = np.diff(offsets) // id_type.itemsize
                ranks = rank_of.take(data.view(id_type))
                write_block(file, index, ranks)
                n_docs, n_tokens = n_docs + len(index), n_tokens + len(ranks)
        entry = {
            "position": position,
            "file": filename,
            "n_documents": n_docs,
            "n_tokens": n_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])


def _read_files(folder: str, as_bytes: bool, batches: Batches) -> Batches:
    filesystem, root = _resolve_filesystem(folder)
    with filesystem.open_input_stream(f"{root}/{_RANKS_FILE}") as file:
        ids_by_rank = np.frombuffer(file.read(), "<u4")
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        start = entry["start"]
        with filesystem.open_input_stream(f"{root}/{entry['file']}") as file:
            for index, ranks in read_blocks(file):
                ids, offsets = ids_by_rank.take(ranks), sizes_to_offsets(
                    index["n_tokens"]
                )
                if as_bytes:
                    ids_column = _as_binary(ids, offsets)
                else:
                    ids_column = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
                doc_ids = pa.array(
                    index["doc_id"].copy(), mask=index["lacks_id"].copy()
                )
                starts = start + offsets[:-1]
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": starts, "ids": ids_column}
                )
                start += len(ids)
        if start != entry["start"] + entry["n_tokens"]:
            raise DataError(
                f"{entry['file']} does not hold the tokens that its manifest lists."
            )
