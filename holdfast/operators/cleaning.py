"""Validation and cleaning of raw customer data for analysis and training."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.execution import with_columns_evaluated_once
from holdfast.functions.nested import matching_condition_names
from holdfast.functions.numbers import finite_or_null, parse_number
from holdfast.functions.rules import violates_any_rule, domain_rules
from holdfast.schema import CUSTOMER_COLUMNS, CONTINUOUS_FEATURES

CLEANING_REQUIRED_COLUMNS = (*CONTINUOUS_FEATURES, "churn")


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``DataError`` listing any missing required columns."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise DataError(f"The table lacks required columns: {', '.join(missing_cols)}.")
    return df


def require_non_empty(df: DataFrame, dataset_name: str) -> DataFrame:
    """Return ``df``, or raise a ``DataError`` naming ``dataset_name`` if it is empty."""
    if df.isEmpty():
        raise DataError(f"There are no rows in {dataset_name}.")
    return df


def cast_customer_charges(raw_df: DataFrame) -> DataFrame:
    """Return all rows with both charge columns as doubles, null where missing or non-numeric."""
    parsed = with_columns_evaluated_once(
        raw_df, total_charges=parse_number(F.expr("string(total_charges)"))
    )
    return parsed.withColumn(
        "monthly_charges", finite_or_null(F.col("monthly_charges"))
    )


def is_complete() -> Column:
    """Check that all 21 customer columns of a typed row are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in CUSTOMER_COLUMNS))


def filter_billed_customers(raw_df: DataFrame) -> DataFrame:
    """Return typed rows with numeric ``total_charges``, which excludes customers not yet billed."""
    return cast_customer_charges(raw_df).filter("total_charges IS NOT NULL")


def filter_complete_customers(raw_df: DataFrame) -> DataFrame:
    """Return typed rows with no missing values, regardless of domain rule violations."""
    return cast_customer_charges(raw_df).filter(is_complete())


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Return billed customers that violate no domain rules."""
    return filter_billed_customers(raw_df).filter(
        ~violates_any_rule(domain_rules(raw_df.columns))
    )


def get_quarantined_customers(raw_df: DataFrame) -> DataFrame:
    """Return billed customers that violate a domain rule, listing all violations in ``reasons``."""
    rules = domain_rules(raw_df.columns)
    return (
        filter_billed_customers(raw_df)
        .filter(violates_any_rule(rules))
        .withColumn("reasons", matching_condition_names(rules))
    )


def filter_labelled_customers(raw_df: DataFrame) -> DataFrame:
    """Return clean rows with a non-null churn label. Features may still contain nulls."""
    return clean_customers(require_columns(raw_df, CUSTOMER_COLUMNS)).filter(
        "churn IS NOT NULL"
    )


def filter_clean_complete_customers(raw_df: DataFrame) -> DataFrame:
    """Return clean rows with no missing values."""
    return filter_labelled_customers(raw_df).filter(is_complete())


def churn_flag() -> Column:
    """Return 1 for a churned customer, 0 for any other label, and null for a missing label."""
    return F.expr("int(churn = 'Yes')")
