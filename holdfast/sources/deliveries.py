"""Read delivered CSV files, detect new or changed files, and load them incrementally."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import files
from holdfast.execution import map_concurrently, materialize, create_small_dataframe
from holdfast.operators.extracts import REJECTION_COLUMNS, parse_lines
from holdfast.operators.joins import join_dimension
from holdfast.operators.ordering import last_per_key, numbered
from holdfast.schema import CUSTOMER_COLUMNS
from holdfast.sources.tables import SCHEMAS, read_table
from holdfast.sources.versions import Versions

_STORED_LINES_SCHEMA = f"""
    file_name string, line_no bigint, {SCHEMAS["subscribers"]}, reason string, line_text string,
    load_no bigint, verdict string, extract_date date"""

# The leading underscore makes Spark skip the ledger when reading the parent folder.
_LEDGER_DIR = "_ledger"
_FILE_FINGERPRINT_COLUMNS = ["file_name", "line_count", "digest"]
_LEDGER_SCHEMA = "file_name string, line_count bigint, digest decimal(38, 0)"


def read_deliveries(
    spark: SparkSession,
    data_dir: str,
    csv_folder: str | None,
    since: date | None = None,
) -> DataFrame:
    """Read delivered lines from ``csv_folder`` if given, otherwise from ``extract_lines``.

    If ``since`` is set, data lines of earlier extracts are pruned at read time.
    """
    if csv_folder is not None:
        return read_csv_folder(spark, csv_folder, since)
    lines = read_table(spark, data_dir, "extract_lines")
    return (
        lines.filter(f"extract_date >= DATE '{since}' OR line_no = 1")
        if since
        else lines
    )


def list_extract_months(
    spark: SparkSession, data_dir: str, csv_folder: str | None
) -> list[date]:
    """Return the first day of each extract month, newest first, without reading line contents."""
    if csv_folder is None:
        dates = read_table(spark, data_dir, "extract_lines").select("extract_date")
    else:
        dates = _load_csv_files(spark, csv_folder, "binaryFile").select(
            _parse_date_from_path()
        )
    months = (
        dates.select(F.trunc("extract_date", "month")).dropna().distinct().collect()
    )
    return sorted((month for (month,) in months), reverse=True)


def read_csv_folder(
    spark: SparkSession, folder: str, since: date | None = None
) -> DataFrame:
    """Read the lines of all ``*.csv`` files under a folder with the ``extract_lines`` schema.

    The extract date is the last ``YYYY-MM-DD`` in the file path; lines without one are
    quarantined. The delivery time is the file's modification time. Large files are read in
    parallel splits, and line numbers are assigned afterwards.
    """
    text_df = _load_csv_files(spark, folder, "text")
    lines = (
        text_df.filter(_parse_date_from_path() >= since) if since else text_df
    ).select(
        F.expr("_metadata.file_path AS file_name"),
        _parse_date_from_path(),
        F.expr("_metadata.file_modification_time AS delivered_at"),
        F.expr("_metadata.file_block_start AS split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    return numbered(lines, ["file_name"], ["split_start", "read_order"]).selectExpr(
        "position AS line_id",
        "file_name",
        "extract_date",
        "delivered_at",
        "position AS line_no",
        "line_text",
    )


def _load_csv_files(spark: SparkSession, folder: str, file_format: str) -> DataFrame:
    path = files.require_path(spark, folder, "the folder of CSV extracts")
    return spark.read.load(
        path, file_format, pathGlobFilter="*.csv", recursiveFileLookup=True
    )


def _parse_date_from_path() -> Column:
    date_string = F.regexp_extract("_metadata.file_path", r".*(\d{4}-\d{2}-\d{2})", 1)
    return date_string.try_cast("date").alias("extract_date")


class News(NamedTuple):
    """Delivered ``lines``, the ``ledger`` of ingested files, and the ``new_files`` to ingest.

    Files are fingerprinted by name, line count and content digest, so an appended or corrected
    file reappears in ``new_files``, which also holds each file's earliest ``delivered_at``.
    """

    lines: DataFrame
    ledger: DataFrame
    new_files: DataFrame

    @classmethod
    def since(cls, folder: str | None, lines: DataFrame) -> "News":
        """Detect new or changed files against a published ledger, in one pass without parsing."""
        spark = lines.sparkSession
        ledger = create_small_dataframe(spark, [], _LEDGER_SCHEMA)
        if folder:
            ledger = spark.read.schema(_LEDGER_SCHEMA).parquet(
                f"{folder}/{_LEDGER_DIR}/files"
            )
        line_hash = F.xxhash64("line_no", "extract_date", "line_text").cast(
            "decimal(38, 0)"
        )
        fingerprints = lines.groupBy("file_name").agg(
            F.count("*").alias("line_count"),
            F.sum(line_hash).alias("digest"),
            F.min("delivered_at").alias("delivered_at"),
        )
        return cls(
            lines,
            ledger,
            materialize(fingerprints.join(ledger, _FILE_FINGERPRINT_COLUMNS, "anti")),
        )

    def new_lines(self, *file_columns: Column) -> DataFrame:
        """Return the lines of new files, plus any ``file_columns`` evaluated on ``new_files``."""
        file_metadata = self.new_files.select("file_name", "line_count", *file_columns)
        joined_df = join_dimension(
            self.lines, file_metadata, "file_name", spread_by="line_no"
        )
        return joined_df.filter("line_count IS NOT NULL").drop("line_count")

    def record(self, folder: str, condition: Column | str = "true") -> None:
        """Upsert the new files matching ``condition`` into the ledger and write it to a folder."""
        ingested = self.new_files.filter(condition).select(_FILE_FINGERPRINT_COLUMNS)
        unchanged = self.ledger.join(ingested, "file_name", "anti")
        unchanged.unionByName(ingested).write.parquet(f"{folder}/{_LEDGER_DIR}/files")


@dataclass(frozen=True)
class ExtractStore:
    """Store of ingested lines, partitioned by ``verdict`` and ``extract_date``.

    Each load is published atomically as one version. Changed files are reloaded, and readers
    see only the latest load of each file.
    """

    versions: Versions

    def load(self, lines: DataFrame) -> None:
        """Ingest new and changed files."""
        last_load_no, last_folder = next(self.versions.newest_first(), (None, None))
        if last_folder is None:
            if not lines.isEmpty():
                self._publish(
                    lines, 0, lambda folder: News.since(None, lines).record(folder)
                )
            return
        changes = News.since(last_folder, lines)

        def write_ledger(folder: str) -> None:
            changed_files = changes.new_files.join(changes.ledger, "file_name", "semi")
            changed_files = changed_files.select("file_name", F.lit(last_load_no + 1))
            reloaded_files = self._reloaded(last_folder).union(changed_files)
            latest_loads = last_per_key(reloaded_files, ["file_name"], ["newest_load"])
            latest_loads.write.parquet(f"{folder}/{_LEDGER_DIR}/reloaded")
            changes.record(folder)

        if not changes.new_files.isEmpty():
            self._publish(changes.new_lines(), last_load_no + 1, write_ledger)

    def customers(self) -> DataFrame:
        """Return the typed customer records of all valid lines."""
        valid_df = self._stored().filter("verdict = 'sound'")
        return valid_df.select(
            "file_name", "line_no", "extract_date", *CUSTOMER_COLUMNS
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return (
            self._stored().filter("verdict = 'quarantined'").select(*REJECTION_COLUMNS)
        )

    def _publish(
        self, lines: DataFrame, load_no: int, write_ledger: Callable[[str], None]
    ) -> None:
        """Write a load and its ledger concurrently, and publish them as one version."""

        def write_lines(folder: str) -> None:
            retained_text = F.expr("if(verdict = 'sound', NULL, line_text)")
            columns = {
                "line_text": retained_text,
                "load_no": F.lit(load_no).cast("bigint"),
            }
            writer = parse_lines(lines).withColumns(columns).write.mode("append")
            writer.partitionBy("verdict", "extract_date").parquet(folder)

        with self.versions.publish() as folder:
            map_concurrently(
                self.versions.spark,
                lambda write: write(folder),
                [write_lines, write_ledger],
            )

    def _reloaded(self, folder: str) -> DataFrame:
        """Return the files loaded more than once as of a version, with their ``newest_load``."""
        spark = self.versions.spark
        path = f"{folder}/{_LEDGER_DIR}/reloaded"
        paths = [path] if files.exists(spark, path) else []
        return spark.read.schema("file_name string, newest_load bigint").parquet(*paths)

    def _stored(self) -> DataFrame:
        spark = self.versions.spark
        folders = [folder for _, folder in self.versions.newest_first()]
        if not folders:
            return create_small_dataframe(spark, [], _STORED_LINES_SCHEMA)
        df = (
            spark.read.schema(_STORED_LINES_SCHEMA)
            .option("basePath", self.versions.root)
            .parquet(*folders)
        )
        if len(folders) == 1:
            return df
        joined_df = join_dimension(
            df, self._reloaded(folders[0]), "file_name", spread_by="line_no"
        )
        return joined_df.filter("newest_load IS NULL OR load_no = newest_load")
