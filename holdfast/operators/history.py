"""Track customer history across monthly extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.execution import materialize
from holdfast.operators.cleaning import churn_flag
from holdfast.operators.extracts import get_latest_lines
from holdfast.operators.reshaping import unpivot_non_null_features
from holdfast.schema import CATEGORICAL_FEATURES, CONTINUOUS_FEATURES

IS_NOT_CHURNED = "churn IS DISTINCT FROM 'Yes'"


def build_monthly_snapshots(
    valid_lines: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Return each customer's latest line per month, upserted into any ``existing`` snapshots."""
    monthly_lines = valid_lines.withColumn(
        "month_start", F.trunc("extract_date", "month")
    )
    return get_latest_lines(monthly_lines, ["customer_id", "month_start"], existing)


def get_adjacent_month_value(column: str, by: Sequence[str], offset: int) -> Column:
    """Return the group's ``column`` value for the next (1) or previous (-1) month, or null.

    Each group has one row per month, so the number of months bounds the window partition size.
    """
    window = Window.partitionBy(*by).orderBy("month_start")
    is_adjacent = F.lead("month_start", offset).over(window) == F.add_months(
        "month_start", offset
    )
    return F.when(is_adjacent, F.lead(column, offset).over(window))


def compute_churn_associations(customers: DataFrame) -> DataFrame:
    """Compute each feature's monthly association with churn from validated customer rows.

    ``strength`` ranges from 0 to 1: the absolute Pearson correlation for continuous features and
    Cramer's V for categorical ones. It is null when the feature or the label is constant.
    """
    labelled = customers.withColumn("label", churn_flag())
    correlations_sql = ", ".join(
        f"'{name}', if(min({name}) < max({name}), "
        f"abs(try_divide(covar_pop({name}, label), stddev_pop({name}))), NULL)"
        for name in CONTINUOUS_FEATURES
    )
    monthly_stats = materialize(
        labelled.groupBy("month_start").agg(
            F.count("*").alias("customers"),
            F.avg("label").alias("churn_rate"),
            F.expr(f"map({correlations_sql}) AS measures"),
        )
    )
    month_columns = ["month_start", "customers", "churn_rate"]
    sum_of_squares_sql = "sum(pow(churners - members * churn_rate, 2) / members)"
    categorical = (
        unpivot_non_null_features(
            labelled, CATEGORICAL_FEATURES, "string", ["month_start", "label"]
        )
        .groupBy("month_start", "feature", "value")
        .agg(F.count("*").alias("members"), F.sum("label").alias("churners"))
        .join(F.broadcast(monthly_stats.select(*month_columns)), "month_start")
        .groupBy(*month_columns, "feature")
        .agg(
            F.expr(
                f"if(count(*) > 1, sqrt({sum_of_squares_sql} / sum(members)), NULL) AS explained"
            )
        )
    )
    continuous = monthly_stats.selectExpr(
        *month_columns, "explode(measures) AS (feature, explained)"
    )
    # Both metrics equal the label's explained standard deviation over its total standard deviation.
    strength = F.expr("try_divide(explained, sqrt(churn_rate * (1 - churn_rate)))")
    return categorical.unionByName(continuous).select(
        "month_start",
        "feature",
        "customers",
        "churn_rate",
        F.when(strength > 1, 1.0).otherwise(strength).alias("strength"),
    )
