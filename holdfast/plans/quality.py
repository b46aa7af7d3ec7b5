"""Customer table cleaning, and data quality reports for customers and incoming requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators import cleaning, quality
from holdfast.operators.requests import validate_request_bodies
from holdfast.sources.sinks import write_table
from holdfast.sources.tables import read_table_with_inferred_schema, read_table
from holdfast.sources.versions import publish_job_output


def clean_subscribers(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Publish the cleaned customer table and quarantine rows that violate a domain rule.

    Rows without a usable ``total_charges`` value are dropped. With ``strict``, any violation
    fails the job.
    """
    raw_df = read_table_with_inferred_schema(spark, data_dir, "subscribers")
    cleaning.require_non_empty(
        cleaning.require_columns(raw_df, cleaning.CLEANING_REQUIRED_COLUMNS),
        "subscribers",
    )
    if strict:
        quality.validate_domain_rules(raw_df)
    with publish_job_output(spark, output, "clean_subscribers") as folder:
        cleaning.get_quarantined_customers(raw_df).write.parquet(f"{folder}/quarantine")
        return write_table(cleaning.clean_customers(raw_df), f"{folder}/clean")


def quarantined_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers that cleaning would quarantine, with all of their rule violations."""
    return cleaning.get_quarantined_customers(
        read_table(spark, data_dir, "subscribers")
    )


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid values per column; fail if the columns do not match the schema."""
    return quality.count_schema_violations(
        read_table_with_inferred_schema(spark, data_dir, "subscribers")
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each domain rule among customers with usable ``total_charges``."""
    return quality.count_domain_violations(read_table(spark, data_dir, "subscribers"))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the rows removed by cleaning, and count duplicate rows and IDs."""
    return quality.summarize_cleaning(read_table(spark, data_dir, "subscribers"))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the customer columns by missing value count."""
    return quality.profile_missing_values(read_table(spark, data_dir, "subscribers"))


def target_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class distribution of the churn label for complete customer records."""
    raw_df = read_table(spark, data_dir, "subscribers")
    return quality.describe_target(cleaning.filter_complete_customers(raw_df))


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content fingerprint of the customer table, independent of its physical layout."""
    return quality.fingerprint(read_table(spark, data_dir, "subscribers"))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields of each prediction request that violate the strict request schema."""
    validated_df = validate_request_bodies(
        read_table(spark, data_dir, "scoring_requests")
    )
    return validated_df.select("request_no", F.inline("problems"))
