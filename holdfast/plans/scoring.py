"""Batch scoring and model validation on the customer table.

The model is loaded from ``data_dir`` unless ``model_dir`` points to a saved or promoted model.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import files
from holdfast.errors import HoldfastError, reading
from holdfast.execution import materialize, create_small_dataframe
from holdfast.functions.grades import model_severity, predicts_churn
from holdfast.learning.model import ChurnModel
from holdfast.operators import scoring
from holdfast.operators.cleaning import (
    churn_flag,
    require_columns,
    filter_clean_complete_customers,
)
from holdfast.operators.evaluation import (
    METRIC_COLUMNS,
    METRIC_NAMES,
    compute_binary_metrics,
)
from holdfast.policy import QUALITY_THRESHOLDS, QualityThresholds
from holdfast.schema import FEATURES
from holdfast.sources.models import load_model
from holdfast.sources.sinks import write_table
from holdfast.sources.tables import read_table_with_inferred_schema, read_table
from holdfast.sources.versions import publish_job_output

VALIDATION_EXIT_CODES = {"OK": 0, "WARNING": 1, "CRITICAL": 2, "ERROR": 3}

_VALIDATION_COLUMNS = {
    "dataset_rows": "bigint",
    "scored_rows": "bigint",
    **dict.fromkeys(METRIC_COLUMNS, "double"),
    "severity": "string",
}


def score_subscribers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all customers and publish the scores (partitioned by risk band) and rejected rows."""
    model = load_model(spark, model_dir or data_dir)
    return publish_scores(
        read_table_with_inferred_schema(spark, data_dir, "subscribers"), model, output
    )


def publish_scores(
    raw_df: DataFrame, model: ChurnModel, output: str | None
) -> DataFrame:
    """Score raw customers and publish the scores (partitioned by risk band) and rejected rows."""
    require_columns(raw_df, ("customer_id", *FEATURES))
    with publish_job_output(raw_df.sparkSession, output, "scores") as folder:
        scoring.get_rejected_customers(raw_df).write.parquet(f"{folder}/refused")
        scores = scoring.score_customers(raw_df, model.probability())
        return write_table(scores, f"{folder}/scores", partition_by=["risk_band"])


def retention_targets(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    percentage: int = 10,
) -> DataFrame:
    """Rank active customers by churn risk and return the top ``percentage`` for a campaign."""
    model = load_model(spark, model_dir or data_dir)
    active_customers = filter_clean_complete_customers(
        read_table(spark, data_dir, "subscribers")
    ).filter("churn = 'No'")
    return scoring.rank_top_risk_customers(
        active_customers, model.probability(), percentage
    )


def validate_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    roc_auc_warning: float = QUALITY_THRESHOLDS.roc_auc_warning,
    roc_auc_critical: float = QUALITY_THRESHOLDS.roc_auc_critical,
    f1_warning: float = QUALITY_THRESHOLDS.f1_warning,
    f1_critical: float = QUALITY_THRESHOLDS.f1_critical,
) -> DataFrame:
    """Grade the model on labelled customers as OK, WARNING or CRITICAL, in ``validation.json``.

    If the model or the labels cannot be read, the grade is ERROR and the file says why.
    """
    thresholds = QualityThresholds(
        roc_auc_warning, roc_auc_critical, f1_warning, f1_critical
    )
    try:
        with reading("the labelled customers"):
            result = materialize(
                _evaluate_quality_gates(
                    spark, data_dir, model_dir or data_dir, thresholds
                )
            )
        row = result.first()
        report = {
            "status": row.severity,
            "metrics": {
                name: round(row[column], 4) for column, name in METRIC_NAMES.items()
            },
            "dataset_rows": row.dataset_rows,
            "scored_rows": row.scored_rows,
        }
    except HoldfastError as error:
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in _VALIDATION_COLUMNS.items()
        )
        result = create_small_dataframe(
            spark, [[None] * (len(_VALIDATION_COLUMNS) - 1) + ["ERROR"]], schema
        )
        report = {"status": "ERROR", "error": str(error)}
    with publish_job_output(spark, output, "validation") as folder:
        files.write_json(
            spark, f"{folder}/validation.json", report | {"gates": vars(thresholds)}
        )
    return result


def _evaluate_quality_gates(
    spark: SparkSession, data_dir: str, model_dir: str, thresholds: QualityThresholds
) -> DataFrame:
    probability = load_model(spark, model_dir).probability()
    raw_df = read_table_with_inferred_schema(spark, data_dir, "subscribers")
    scores = filter_clean_complete_customers(raw_df).select(
        churn_flag().alias("true_churn"), probability.alias("proba_churn")
    )
    return compute_binary_metrics(scores, [], predicts_churn(inclusive=True)).select(
        raw_df.agg(F.count("*")).scalar().alias("dataset_rows"),
        F.col("row_count").alias("scored_rows"),
        *METRIC_COLUMNS,
        model_severity(thresholds).alias("severity"),
    )
