"""Segment customers by tenure, spend and services, and compare churn rates across groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import materialize
from holdfast.functions.nested import explode_structs, record
from holdfast.functions.numbers import bin_index
from holdfast.operators.cleaning import churn_flag
from holdfast.operators.quantiles import compute_exact_quantiles
from holdfast.operators.reshaping import unpivot_non_null_features
from holdfast.schema import ADD_ON_COLUMNS, CATEGORICAL_FEATURES

# Segment labels for each segmentation, from lowest to highest.
SEGMENTS = {
    "tenure": ("new", "loyal", "premium", "veteran"),
    "monetary": ("economy", "standard", "premium"),
    "service": ("basic", "light", "plus", "full"),
}
SEGMENT_COLUMNS = tuple(f"{segmentation}_segment" for segmentation in SEGMENTS)

# Inclusive upper bounds on tenure (months) and service count; the last segment is unbounded.
_TENURE_LIMITS = (12, 24, 48)
_SERVICE_LIMITS = (0, 2, 4)

_SERVICES = ("multiple_lines", *ADD_ON_COLUMNS)


def with_service_count(customers: DataFrame) -> DataFrame:
    """Add ``service_count``, the number of optional services each customer has."""
    count_sql = " + ".join(f"int({name} <=> 'Yes')" for name in _SERVICES)
    return customers.withColumn("service_count", F.expr(count_sql))


def with_senior_as_text(customers: DataFrame) -> DataFrame:
    """Map ``senior_citizen`` from 0/1 to No/Yes like the other flags; other values become null."""
    text = F.expr("CASE senior_citizen WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END")
    return customers.withColumn("senior_citizen", text)


def with_segments(customers: DataFrame) -> DataFrame:
    """Add ``service_count``, the three segments and ``churn_flag`` to complete customer records.

    Monthly charges are binned by their exact terciles, computed from the input rows.
    """
    spend = customers.selectExpr("monthly_charges AS value")
    terciles = compute_exact_quantiles(
        spend, [], {"lower": 1 / 3, "upper": 2 / 3}
    ).first()
    tenure_segment = _segment("tenure", "tenure", _TENURE_LIMITS)
    return with_service_count(customers).withColumns(
        {
            "tenure_segment": F.when(F.col("tenure") >= 0, tenure_segment),
            "monetary_segment": _segment("monetary", "monthly_charges", terciles),
            "service_segment": _segment("service", "service_count", _SERVICE_LIMITS),
            "churn_flag": churn_flag(),
        }
    )


def _segment(segmentation: str, column: str, bounds: Sequence[float]) -> Column:
    return F.get(
        F.lit(list(SEGMENTS[segmentation])),
        bin_index(column, bounds, upper_closed=True),
    )


def _segment_no(segmentation: str) -> Column:
    names = F.lit(list(SEGMENTS[segmentation]))
    return F.array_position(names, F.col(f"{segmentation}_segment")).cast("int")


def summarize_churn_by_category(customers: DataFrame) -> DataFrame:
    """Compute the customer count and churn rate for each value of each categorical feature."""
    outcomes = with_senior_as_text(customers).withColumns(
        {"churned": F.col("churn") == "Yes", "stayed": F.col("churn") == "No"}
    )
    values = unpivot_non_null_features(
        outcomes, CATEGORICAL_FEATURES, "string", ["churned", "stayed"]
    )
    category_counts = materialize(
        values.groupBy("feature", "value").agg(
            F.count("*").alias("customers"),
            F.count_if("churned").alias("churned"),
            F.count_if("stayed").alias("stayed"),
        )
    )
    feature_totals = category_counts.groupBy("feature").agg(
        F.sum("customers").alias("everyone")
    )
    return category_counts.join(F.broadcast(feature_totals), "feature").selectExpr(
        "feature",
        "value AS category",
        "customers",
        "100D * customers / everyone AS share_pct",
        "100D * churned / customers AS churned_pct",
        "100D * stayed / customers AS stayed_pct",
    )


def summarize_churn_by_segment(segmented_df: DataFrame) -> DataFrame:
    """Compute the customer count and churn rate for each segment of each segmentation."""
    exploded_segments = explode_structs(
        record(
            segmentation=name,
            segment_name=F.col(f"{name}_segment"),
            segment_no=_segment_no(name),
        )
        for name in SEGMENTS
    )
    return (
        segmented_df.groupBy(*SEGMENT_COLUMNS)
        .agg(F.count("*").alias("members"), F.sum("churn_flag").alias("churned"))
        .select(exploded_segments, "members", "churned")
        .filter("segment_name IS NOT NULL")
        .groupBy("segmentation", "segment_name", "segment_no")
        .agg(
            F.sum("members").alias("customers"),
            F.expr("100D * sum(churned) / sum(members) AS churned_pct"),
        )
    )


def pivot_churn_by_tenure_and_spend(segmented_df: DataFrame) -> DataFrame:
    """Compute the churn percentage per tenure segment, with one column per spend segment."""
    churn_rate_cols = [
        F.expr(
            f"100D * avg(churn_flag) FILTER (WHERE monetary_segment = '{spend}') AS {spend}_pct"
        )
        for spend in SEGMENTS["monetary"]
    ]
    pivot_df = (
        segmented_df.filter("tenure >= 0")
        .groupBy("tenure_segment")
        .agg(*churn_rate_cols)
    )
    segment_no = _segment_no("tenure").alias("segment_no")
    return pivot_df.select("tenure_segment", segment_no, *pivot_df.columns[1:])
