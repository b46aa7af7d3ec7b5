"""Validate and score customers and requests, and rank customers by churn risk."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import with_columns_evaluated_once
from holdfast.functions.grades import predicts_churn, risk_band
from holdfast.functions.nested import matching_condition_names
from holdfast.functions.numbers import finite_or_null, parse_number
from holdfast.functions.rules import violates_any_rule, domain_rules
from holdfast.operators.baseline import Baseline
from holdfast.operators.ordering import numbered
from holdfast.operators.requests import validate_request_bodies
from holdfast.schema import FEATURES

# The label is not a feature, so its validation rule does not apply to scoring.
_REJECTION_RULES = {
    **{
        f"{n}_missing": f"{n} IS NULL"
        for n in ("senior_citizen", "tenure", "monthly_charges")
    },
    **domain_rules(FEATURES),
}
_ESTIMATED_TOTAL = "if(tenure > 0, monthly_charges * tenure, 0D)"

# Round to this many decimals before ranking so floating-point noise cannot reorder customers.
RANKED_DECIMALS = 6


def _impute_total_charges(raw_df: DataFrame) -> DataFrame:
    """Impute null totals from monthly charges and tenure, and replace non-numeric totals with 0."""
    parsed_total = F.coalesce(parse_number(F.expr("string(total_charges)")), F.lit(0.0))
    total = F.when(F.isnull("total_charges"), F.expr(_ESTIMATED_TOTAL)).otherwise(
        parsed_total
    )
    cleaned_df = raw_df.withColumn(
        "monthly_charges", finite_or_null(F.col("monthly_charges"))
    )
    return with_columns_evaluated_once(cleaned_df, total_charges=total)


def get_rejected_customers(raw_df: DataFrame) -> DataFrame:
    """Return the rows that cannot be scored, with every violated rule listed in ``reasons``."""
    rejected_df = _impute_total_charges(raw_df).filter(
        violates_any_rule(_REJECTION_RULES)
    )
    return rejected_df.withColumn("reasons", matching_condition_names(_REJECTION_RULES))


def score_customers(
    raw_df: DataFrame, probability: Column, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the churn probability, prediction and risk band for every valid row."""
    valid_df = _impute_total_charges(raw_df).filter(
        ~violates_any_rule(_REJECTION_RULES)
    )
    scores = valid_df.select(
        "customer_id",
        *passthrough_cols,
        F.expr("total_charges AS total_used"),
        probability.alias("churn_probability"),
    )
    return scores.withColumns(
        {
            "churn_prediction": predicts_churn("churn_probability"),
            "risk_band": risk_band("churn_probability"),
        }
    )


def score_requests(requests: DataFrame, probability: Column) -> DataFrame:
    """Score batch or streaming requests, setting ``outcome`` to invalid, refused or scored.

    Unscored requests retain their ``request_body`` and list their errors in ``reasons``.
    """
    total = F.expr(
        f"if(size(problems) = 0, coalesce(total_charges, {_ESTIMATED_TOTAL}), NULL)"
    )
    is_invalid = F.expr("size(problems) > 0")
    is_refused = violates_any_rule(_REJECTION_RULES)
    outcome = (
        F.when(is_invalid, "invalid").when(is_refused, "refused").otherwise("scored")
    )
    errors = F.expr(
        "transform(problems, it -> concat(it.field_name, ': ', it.problem))"
    )
    is_scored = F.col("outcome") == "scored"
    return (
        validate_request_bodies(requests)
        .withColumn("total_charges", total)
        .withColumn("outcome", outcome)
        .select(
            "request_no",
            "outcome",
            "customer_id",
            F.col("total_charges").alias("total_used"),
            F.when(is_scored, probability).alias("churn_probability"),
            F.when(is_invalid, errors)
            .when(~is_scored, matching_condition_names(_REJECTION_RULES))
            .alias("reasons"),
            F.when(~is_scored, F.col("request_body")).alias("request_body"),
        )
        .withColumn("churn_prediction", predicts_churn("churn_probability"))
    )


def score_with_drift(
    requests: DataFrame, probability: Column, baseline: Baseline
) -> DataFrame:
    """Score the requests that :func:`score_requests` accepts and add ``drifted_features``.

    Drift is checked before imputation, so an imputed total is never flagged.
    """
    valid_df = validate_request_bodies(requests).filter("size(problems) = 0")
    drift_df = baseline.marked(
        valid_df.withColumn("senior_citizen", F.expr("string(senior_citizen)"))
    )
    model_inputs = {
        "senior_citizen": F.expr("bigint(senior_citizen)"),
        "total_charges": F.expr(f"coalesce(total_charges, {_ESTIMATED_TOTAL})"),
    }
    return (
        drift_df.withColumn("drifted_features", baseline.drifted_features())
        .withColumns(model_inputs)
        .filter(~violates_any_rule(_REJECTION_RULES))
        .select(
            "request_no",
            "received_at",
            "customer_id",
            probability.alias("churn_probability"),
            "drifted_features",
        )
    )


def rank_top_risk_customers(
    customers: DataFrame, probability: Column, percentage: int
) -> DataFrame:
    """Return the top ``percentage`` of distinct customers by churn probability, ranked from 1."""
    scores = (
        customers.select("customer_id", probability.alias("churn_probability"))
        .groupBy("customer_id")
        .agg(F.max("churn_probability").alias("churn_probability"))
        .withColumn(
            "descent", F.expr(f"0 - round(churn_probability, {RANKED_DECIMALS})")
        )
    )
    return (
        numbered(scores, [], ["descent", "customer_id"])
        .filter(f"position <= group_rows * {percentage} div 100")
        .selectExpr("customer_id", "position AS rank_no", "churn_probability")
        .withColumn("risk_band", risk_band("churn_probability"))
    )
