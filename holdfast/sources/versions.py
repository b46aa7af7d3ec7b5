"""Versioned output locations with atomic publishing.

A job writes to a new version folder and adds a commit marker last. Readers use the highest
published version, so a rerun supersedes the previous output, an interrupted job leaves it
readable, and nothing is ever overwritten or deleted.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from holdfast import files
from holdfast.execution import get_checkpoint_dir

_VERSION_PREFIX = "version="
_BATCH_PREFIX = "batch="
_ZERO_PAD_WIDTH = 10
_COMMIT_MARKER = "_PUBLISHED"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Versions:
    """Versioned storage for one output location. Assumes a single writer at a time."""

    spark: SparkSession
    root: str

    def newest_first(self) -> Iterator[tuple[int, str]]:
        """Yield the number and folder of each published version, newest first."""
        for name in reversed(
            files.list_names(self.spark, self.root, f"{_VERSION_PREFIX}*")
        ):
            if files.exists(self.spark, f"{self.root}/{name}/{_COMMIT_MARKER}"):
                yield int(
                    name.removeprefix(_VERSION_PREFIX)[:_ZERO_PAD_WIDTH]
                ), f"{self.root}/{name}"

    def folder(self) -> str | None:
        """Return the folder of the latest published version, if any."""
        return next((folder for _, folder in self.newest_first()), None)

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new version folder to write to, and publish it if the block succeeds."""
        version_no = next((latest_no + 1 for latest_no, _ in self.newest_first()), 0)
        folder = f"{self.root}/{_VERSION_PREFIX}{version_no:0{_ZERO_PAD_WIDTH}d}-{uuid.uuid4().hex[:8]}"
        yield folder
        files.write_text(self.spark, f"{folder}/{_COMMIT_MARKER}", "")
        logger.info("Published %s", folder)


@dataclass(frozen=True)
class BatchStore:
    """Versioned storage for the micro-batch output of a streaming query.

    Each batch is versioned separately, so it can be looked up by number without listing the
    others, and a replayed batch supersedes its earlier attempt.
    """

    spark: SparkSession
    root: str

    def __getitem__(self, batch_no: int) -> Versions:
        return Versions(
            self.spark, f"{self.root}/{_BATCH_PREFIX}{batch_no:0{_ZERO_PAD_WIDTH}d}"
        )

    def newest(self) -> int | None:
        """Return the number of the latest published batch, if any."""
        names = reversed(files.list_names(self.spark, self.root, f"{_BATCH_PREFIX}*"))
        batch_numbers = (int(name.removeprefix(_BATCH_PREFIX)) for name in names)
        return next(
            (batch_no for batch_no in batch_numbers if self[batch_no].folder()), None
        )


def resolve_current_folder(spark: SparkSession, location: str) -> str:
    """Return the latest published version folder, or ``location`` itself if there is none."""
    return Versions(spark, location).folder() or location


def resolve_output_location(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if set, otherwise a unique path in the shared checkpoint directory."""
    return output or f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"


def publish_job_output(
    spark: SparkSession, output: str | None, job_name: str
) -> AbstractContextManager[str]:
    """Return a context manager that yields a job's next version folder, published on success."""
    return Versions(spark, resolve_output_location(spark, output, job_name)).publish()
