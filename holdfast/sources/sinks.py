"""Table and file writers. The output path must not already exist."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from holdfast import files
from holdfast.execution import get_checkpoint_dir

# Use RFC 4180 quoting and preserve whitespace so that any string round-trips.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, so downstream steps do not recompute it."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a folder of CSV files with headers, one per task."""
    rows.write.options(**CSV_OPTIONS).partitionBy(*partition_by).csv(path, header=True)


def write_report(summary: DataFrame, path: str, *order_by: Column | str) -> None:
    """Write a summary as one sorted CSV file. Its size must not grow with the input data."""
    write_csv(summary.repartition(1).sortWithinPartitions(*order_by), path)


def write_ordered_text_file(
    lines: DataFrame, order_by: Sequence[str], path: str, head: str, tail: str
) -> None:
    """Write the ``line`` column as a single sorted text file of any size.

    Executors sort the data and write part files, which then only need to be concatenated.
    """
    spark = lines.sparkSession
    with files.scratch_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        parts_dir = f"{temp_dir}/parts"
        lines.orderBy(*order_by).select("line").write.text(parts_dir)
        part_names = sorted(files.list_names(spark, parts_dir, "part-*"), key=len)
        files.concatenate_files(
            spark, path, head, (f"{parts_dir}/{name}" for name in part_names), tail
        )
