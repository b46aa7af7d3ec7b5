"""Business rules shared across jobs: thresholds, costs and quality gates."""

from collections.abc import Sequence
from dataclasses import dataclass

from holdfast.errors import DataError

SEED = 42
TEST_FRACTION = 0.2
CV_FOLDS = 5

DECISION_THRESHOLD = 0.5
SWEEP_THRESHOLDS = tuple(0.05 + step * 0.05 for step in range(19))

# A probability equal to a band limit falls in the higher band.
RISK_BANDS = ("Low", "Medium", "High")
RISK_BAND_LIMITS = (0.30, 0.60)

DUMMY_STRATEGIES = ("most_frequent", "stratified", "uniform")
SERVED_MODEL = "mlp"

# Population stability index (PSI) thresholds for moderate and significant drift.
PSI_MODERATE = 0.1
PSI_SIGNIFICANT = 0.25

LATENCY_OBJECTIVE_MS = 500.0


@dataclass(frozen=True)
class MisclassificationCosts:
    """Costs of a missed churner and of an unnecessary retention offer."""

    false_negative: int = 500
    false_positive: int = 50


@dataclass(frozen=True)
class QualityThresholds:
    """ROC AUC and F1 thresholds below which a model's status is WARNING or CRITICAL."""

    roc_auc_warning: float = 0.78
    roc_auc_critical: float = 0.72
    f1_warning: float = 0.55
    f1_critical: float = 0.50


MISCLASSIFICATION_COSTS = MisclassificationCosts()
QUALITY_THRESHOLDS = QualityThresholds()


def validate_band_limits(limits: Sequence[float]) -> Sequence[float]:
    """Return the lower bounds of the Medium and High bands, or raise ``DataError`` if invalid."""
    if len(limits) != len(RISK_BAND_LIMITS) or list(limits) != sorted(limits):
        raise DataError(f"Risk bands need two rising limits, not {list(limits)}.")
    return limits
