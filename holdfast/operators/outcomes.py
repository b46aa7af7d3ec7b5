"""Enrich model scores with customer attributes and churn labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import salted_left_join

UNKNOWN_SEGMENT = "(unknown)"


def join_customers(
    facts: DataFrame, attributes: DataFrame, spread_by: str
) -> DataFrame:
    """Left-join customer ``attributes``, which must be unique on ``customer_id``, to ``facts``.

    Spark estimates the size of a narrow projection from its share of the compressed files, and
    would broadcast millions of IDs. A sort-merge join gives each task only its own partition and
    can spill to disk.
    """
    return salted_left_join(facts, attributes.hint("merge"), "customer_id", spread_by)


def explode_by_segment(
    scores: DataFrame, customers: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per score and feature, with the customer's value as ``segment_value``.

    Customers are first deduplicated by taking each feature's minimum, so no score is counted twice.
    """
    attributes = customers.groupBy("customer_id").agg(
        *[F.expr(f"min(string({name})) AS {name}") for name in features]
    )
    joined = join_customers(scores, attributes, spread_by="score_id")
    unpivoted = joined.unpivot(
        scores.columns, list(features), "segment_feature", "segment_value"
    )
    return unpivoted.fillna({"segment_value": UNKNOWN_SEGMENT})


def get_customer_labels(customers: DataFrame) -> DataFrame:
    """Return ``true_churn`` per labelled customer: 1 if any of their rows is marked as churned."""
    labelled = customers.filter("churn IN ('Yes', 'No')").groupBy("customer_id")
    return labelled.agg(F.expr("max(int(churn = 'Yes')) AS true_churn"))


def with_churn_label(predictions: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's ``true_churn`` to served predictions."""
    return join_customers(
        predictions, get_customer_labels(customers), spread_by="log_id"
    )
