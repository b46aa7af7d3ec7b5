"""Threshold expressions that map scores and metrics to predictions and status labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.policy import (
    DECISION_THRESHOLD,
    QUALITY_THRESHOLDS,
    PSI_MODERATE,
    PSI_SIGNIFICANT,
    RISK_BAND_LIMITS,
    RISK_BANDS,
    QualityThresholds,
    validate_band_limits,
)

PSI_DECIMALS = 4


def predicts_churn(
    probability_col: str = "proba_churn", *, inclusive: bool = False
) -> Column:
    """Apply the decision threshold. Serving uses ``>``; validation uses ``>=`` (``inclusive``)."""
    proba = F.col(probability_col)
    return proba >= DECISION_THRESHOLD if inclusive else proba > DECISION_THRESHOLD


def risk_band(
    probability_col: str, limits: Sequence[float] = RISK_BAND_LIMITS
) -> Column:
    """Map a churn probability to the Low, Medium or High risk band."""
    proba = F.col(probability_col)
    (low, medium, high), (medium_min, high_min) = RISK_BANDS, validate_band_limits(
        limits
    )
    return (
        F.when(proba < medium_min, low).when(proba < high_min, medium).otherwise(high)
    )


def model_severity(thresholds: QualityThresholds = QUALITY_THRESHOLDS) -> Column:
    """Return OK, WARNING or CRITICAL based on the ``roc_auc`` and ``f1_score`` columns."""
    auc, f1 = F.col("roc_auc"), F.col("f1_score")
    return (
        F.when(
            (auc < thresholds.roc_auc_critical) | (f1 < thresholds.f1_critical),
            "CRITICAL",
        )
        .when(
            (auc < thresholds.roc_auc_warning) | (f1 < thresholds.f1_warning), "WARNING"
        )
        .otherwise("OK")
    )


def overfitting_level(auc_gap_col: str, loss_gap_col: str) -> Column:
    """Classify overfitting as minimal, mild or suspected from the generalization gaps."""
    auc_gap = F.col(auc_gap_col)
    loss_gap = F.col(loss_gap_col)
    return (
        F.when(auc_gap.isNull() | loss_gap.isNull(), "insufficient")
        .when((auc_gap < 0.01) & (loss_gap < 0.05), "minimal")
        .when((auc_gap > 0.02) | (loss_gap > 0.1), "suspected")
        .otherwise("mild")
    )


def drift_status(psi_col: str = "psi") -> Column:
    """Classify drift as stable, moderate or significant, rounding the PSI to match dashboards."""
    rounded_psi = F.round(psi_col, PSI_DECIMALS)
    return (
        F.when(rounded_psi < PSI_MODERATE, "stable")
        .when(rounded_psi < PSI_SIGNIFICANT, "moderate")
        .otherwise("significant")
    )
