"""Ingestion jobs for customer extracts delivered by billing offices.

These jobs read the ``extract_lines`` table, or the CSV files directly if ``csv_folder`` is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import staging
from holdfast.functions.times import utc_month
from holdfast.operators.extracts import (
    REJECTION_COLUMNS,
    audit_files,
    validate_data_lines,
    get_latest_lines,
    parse_lines,
)
from holdfast.schema import CUSTOMER_COLUMNS
from holdfast.sources.deliveries import ExtractStore, News, read_deliveries
from holdfast.sources.sinks import write_table
from holdfast.sources.tables import SCHEMAS, get_table_path
from holdfast.sources.versions import Versions, resolve_output_location

_MERGED_SCHEMA = f"""
    {SCHEMAS["subscribers"]}, extract_date date, delivered_at timestamp, line_id bigint,
    file_name string"""


def ingest_extracts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Load delivered files into a typed table, quarantining invalid files and lines with a reason.

    Files already loaded into ``output`` are skipped, so the job can be rerun or resumed at any
    time. An appended or modified file replaces its previously loaded lines. Returns all valid
    lines loaded so far.
    """
    store = ExtractStore(
        Versions(spark, resolve_output_location(spark, output, "extracts"))
    )
    store.load(read_deliveries(spark, data_dir, csv_folder))
    return store.customers()


def merge_extracts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv_folder: str | None = None,
) -> DataFrame:
    """Upsert extracts one delivery month at a time, keeping the latest row per customer.

    Only new or changed files are parsed; if there are none, nothing is written. Each merge
    publishes the full table under ``output/customers``, with quarantined lines in ``set_aside``.
    Scoring and training use that location as their data directory. The latest extract takes
    precedence regardless of arrival order, so merges are idempotent and order-independent.
    """
    store = Versions(
        spark, f"{resolve_output_location(spark, output, 'customers')}/customers"
    )
    existing_paths = [
        get_table_path(folder, "subscribers") for folder in [store.folder()] if folder
    ]
    customers = spark.read.schema(_MERGED_SCHEMA).parquet(*existing_paths)
    changes = News.since(store.folder(), read_deliveries(spark, data_dir, csv_folder))
    if not changes.new_files.isEmpty():
        customers = _merge_by_month(store, customers, changes)
    return customers.select(*CUSTOMER_COLUMNS, "extract_date", "file_name")


def _merge_by_month(store: Versions, customers: DataFrame, changes: News) -> DataFrame:
    delivery_month = utc_month("delivered_at")
    with staging(store.spark) as stage:
        new_lines = changes.new_lines(delivery_month.alias("month"))
        parsed_lines = stage(validate_data_lines(new_lines), partition_by=["month"])
        for (month,) in sorted(
            changes.new_files.select(delivery_month).distinct().collect()
        ):
            month_lines = parsed_lines.filter(F.col("month") == month)
            merged_df = get_latest_lines(
                month_lines.filter("reason IS NULL"), earlier=customers
            )
            rejected_lines = month_lines.filter("reason IS NOT NULL").select(
                *REJECTION_COLUMNS
            )
            with store.publish() as folder:
                customers = write_table(
                    merged_df, get_table_path(folder, "subscribers")
                )
                rejected_lines.write.parquet(f"{folder}/set_aside")
                changes.record(folder, delivery_month <= month)
    return customers


def read_quarantined_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the quarantined lines from all versions of a customer table or risk history."""
    paths = (
        f"{folder}/set_aside" for _, folder in Versions(spark, location).newest_first()
    )
    schema = "file_name string, line_no bigint, reason string, line_text string"
    return spark.read.schema(schema).parquet(*paths)


def rejected_extract_lines(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """List rejected lines with their reasons so billing offices can correct and resend them."""
    rejected_lines = parse_lines(read_deliveries(spark, data_dir, csv_folder)).filter(
        "reason IS NOT NULL"
    )
    return rejected_lines.select(*REJECTION_COLUMNS)


def extract_file_audit(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    """Audit each delivered file's header, valid and invalid line counts, and checksum."""
    return audit_files(read_deliveries(spark, data_dir, csv_folder))
