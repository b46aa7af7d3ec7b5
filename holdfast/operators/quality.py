"""Data quality checks and metrics for raw customer data."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.execution import materialize
from holdfast.functions.draws import sql_row_hash
from holdfast.functions.literals import sql_isin
from holdfast.functions.rules import violates_any_rule, domain_rules, sql_out_of_range
from holdfast.operators.cleaning import (
    filter_billed_customers,
    is_complete,
    cast_customer_charges,
)
from holdfast.schema import (
    ALLOWED_STRING_VALUES,
    CUSTOMER_COLUMNS,
    CUSTOMER_TYPES,
    INTEGER_RANGES,
)

IMBALANCE_THRESHOLD = 0.5


def validate_customer_schema(raw: DataFrame) -> DataFrame:
    """Return ``raw``, or raise ``DataError`` listing missing, unexpected and mistyped columns."""
    actual_types = dict(raw.dtypes)
    errors = [
        f"{name} is absent" for name in CUSTOMER_TYPES if name not in actual_types
    ]
    for name, dtype in actual_types.items():
        if name not in CUSTOMER_TYPES:
            errors.append(f"{name} is not expected")
        elif dtype != CUSTOMER_TYPES[name]:
            errors.append(f"{name} is {dtype} instead of {CUSTOMER_TYPES[name]}")
    if errors:
        raise DataError(
            f"The customer table does not fit its schema: {'; '.join(errors)}."
        )
    return raw


def count_schema_violations(raw: DataFrame) -> DataFrame:
    """Count the values that fail each column's ``not_null`` and ``allowed`` checks in one pass."""
    failure_conditions = {
        **{
            (n, "not_null"): f"{n} IS NULL"
            for n in CUSTOMER_COLUMNS
            if n != "total_charges"
        },
        **{
            (n, "allowed"): f"NOT {sql_isin(n, values)}"
            for n, values in ALLOWED_STRING_VALUES.items()
        },
        **{(n, "allowed"): sql_out_of_range(n) for n in INTEGER_RANGES},
        ("monthly_charges", "allowed"): "monthly_charges < 0",
    }
    counts_sql = ", ".join(
        f"struct('{name}' AS column_name, '{check}' AS check_name, count_if({condition}) AS violations)"
        for (name, check), condition in failure_conditions.items()
    )
    typed = cast_customer_charges(validate_customer_schema(raw))
    checks = typed.selectExpr(f"array({counts_sql}) AS checks").select(
        F.inline("checks")
    )
    return checks.withColumn("passed", F.col("violations") == 0)


def count_domain_violations(raw: DataFrame) -> DataFrame:
    """Count the billed rows that violate each domain rule in one pass."""
    counts_sql = ", ".join(
        f"struct('{name}' AS rule_name, count_if({condition}) AS violations)"
        for name, condition in domain_rules(raw.columns).items()
    )
    totals = filter_billed_customers(raw).selectExpr(
        f"array({counts_sql}) AS rules", "count(*) AS checked"
    )
    return totals.selectExpr("inline(rules)", "checked AS checked_rows")


def validate_domain_rules(raw: DataFrame) -> DataFrame:
    """Return ``raw``, or raise ``DataError`` listing each violated rule and its row count."""
    violated_rules = count_domain_violations(raw).filter("violations > 0").collect()
    if violated_rules:
        details = ", ".join(
            f"{rule.rule_name} ({rule.violations})" for rule in violated_rules
        )
        raise DataError(f"Rows break domain rules: {details}.")
    return raw


def summarize_cleaning(raw: DataFrame) -> DataFrame:
    """Return a one-row summary of the rows dropped by cleaning and of duplicate rows and IDs."""
    is_billed = F.isnotnull("total_charges")
    has_violation = violates_any_rule(domain_rules(raw.columns))
    cleaning_counts = cast_customer_charges(raw).agg(
        F.count("*").alias("rows_before"),
        F.count_if(~is_billed).alias("rows_without_total"),
        F.count_if(is_billed & has_violation).alias("rows_breaking_rules"),
        F.count_if(is_billed & ~has_violation).alias("rows_after"),
        F.count_if(is_complete()).alias("complete_rows"),
    )
    profile_columns = [name for name in raw.columns if name != "customer_id"]
    duplicate_counts = (
        raw.groupBy(*raw.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(*profile_columns)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("distinct_rows"))
        .selectExpr(
            "sum(copies - distinct_rows) AS duplicate_rows",
            "sum(copies - 1) AS duplicate_profiles",
        )
    )
    id_counts = raw.filter("customer_id IS NOT NULL").groupBy("customer_id").count()
    summaries = [
        cleaning_counts,
        duplicate_counts,
        id_counts.selectExpr("count_if(count > 1) AS repeated_ids"),
    ]
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    return unioned.selectExpr(
        *[f"coalesce(sum({name}), 0) AS {name}" for name in unioned.columns]
    )


def profile_missing_values(raw: DataFrame) -> DataFrame:
    """Return the columns that have missing values, ranked by null count."""
    counts_sql = ", ".join(
        f"struct(count({n}) AS filled, '{n}' AS name)" for n in raw.columns
    )
    return (
        cast_customer_charges(raw)
        .selectExpr(
            f"sort_array(array({counts_sql})) AS columns", "count(*) AS all_rows"
        )
        .selectExpr("all_rows", "posexplode(columns) AS (place, entry)")
        .filter("entry.filled < all_rows")
        .selectExpr(
            "entry.name AS column_name",
            "all_rows - entry.filled AS missing_count",
            "100D * (all_rows - entry.filled) / all_rows AS missing_pct",
            "place + 1 AS rank_no",
        )
    )


def describe_target(customers: DataFrame) -> DataFrame:
    """Return each churn class's size, the class balance, and whether a model can be trained."""
    class_counts = materialize(
        customers.groupBy("churn").agg(F.count("*").alias("row_count"))
    )
    overall_stats = class_counts.selectExpr("""struct(
            sum(row_count) AS all_rows,
            min(row_count) / max(row_count) AS balance_ratio,
            count(*) > 1 AND any(churn = 'Yes') AS is_trainable)""")
    return class_counts.withColumn("overall", overall_stats.scalar()).selectExpr(
        "churn",
        "row_count",
        "100D * row_count / overall.all_rows AS share_pct",
        "overall.balance_ratio",
        f"overall.balance_ratio < {IMBALANCE_THRESHOLD} AS is_imbalanced",
        "overall.is_trainable",
    )


def fingerprint(rows: DataFrame) -> DataFrame:
    """Compute a content hash of a table that is independent of row order and file layout.

    Two independent row hashes are each summed without overflow, so duplicates do not cancel out.
    """
    hash_sums = [
        f"sum(CAST({sql_row_hash(rows.columns, seed)} AS decimal(28, 0)))"
        for seed in (1, 2)
    ]
    digest_sql = f"md5(concat_ws(':', count(*), {', '.join(hash_sums)}))"
    version = rows.selectExpr("count(*) AS row_count", f"{digest_sql} AS fingerprint")
    return version.withColumn("short_version", F.substring("fingerprint", 1, 8))
