"""Utilities for small files and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

from holdfast.errors import MissingInputError

_COPY_BUFFER_BYTES = 1024 * 1024


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists; otherwise raise a ``MissingInputError`` naming ``what``."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find {what} at {path}.")
    return path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path`` so other applications can resolve it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names in ``folder`` that match a glob, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a unique directory under ``parent`` that is deleted when the application exits."""
    temp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique directory under ``parent`` that is deleted when the context exits."""
    temp_dir = create_temp_dir(spark, parent)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document to a new file."""
    write_text(spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n")


def concatenate_files(
    spark: SparkSession, path: str, head: str, parts: Iterable[str], tail: str
) -> None:
    """Stream the files in ``parts`` into a new file, between the ``head`` and ``tail`` strings."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    copy_bytes = getattr(spark._jvm, "org.apache.hadoop.io.IOUtils").copyBytes
    with closing(fs.create(hadoop_path, False)) as target:
        target.write(head.encode())
        for part_fs, part_path in (_resolve_hadoop_path(spark, part) for part in parts):
            with closing(part_fs.open(part_path)) as source:
                copy_bytes(source, target, _COPY_BUFFER_BYTES)
        target.write(tail.encode())
