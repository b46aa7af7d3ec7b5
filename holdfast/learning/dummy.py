"""Dummy classifiers that ignore the features and provide a baseline for real models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.functions.draws import seeded_uniform
from holdfast.functions.nested import explode_structs, record
from holdfast.operators.splitting import Split
from holdfast.policy import DUMMY_STRATEGIES, SEED


@dataclass(frozen=True)
class DummyModel:
    """Predicts the majority class, or samples one uniformly or by the training ``churn_rate``."""

    strategy: str
    churn_rate: float
    seed: int = SEED

    def __post_init__(self):
        if self.strategy not in DUMMY_STRATEGIES:
            raise DataError(
                f"The strategy {self.strategy!r} is not one of {DUMMY_STRATEGIES}."
            )

    @property
    def name(self) -> str:
        return f"dummy_{self.strategy}"

    def prediction(self, key_col: str = "customer_id") -> Column:
        """Return whether churn is predicted. Sampling is deterministic per ``key_col`` value."""
        if self.strategy == "most_frequent":
            return F.lit(self.churn_rate > 0.5)
        churn_proba = self.churn_rate if self.strategy == "stratified" else 0.5
        return seeded_uniform(self.seed, self.strategy, key_col) < churn_proba

    def probability(self, key_col: str = "customer_id") -> Column:
        """Return 0.5 for the uniform strategy, otherwise the prediction as 0 or 1."""
        return (
            F.lit(0.5)
            if self.strategy == "uniform"
            else self.prediction(key_col).cast("double")
        )


def fit_dummy_models(split: Split, seed: int = SEED) -> list[DummyModel]:
    """Fit one baseline model per strategy."""
    churn_rate = split.train_sizes["Yes"] / split.train_rows
    return [DummyModel(strategy, churn_rate, seed) for strategy in DUMMY_STRATEGIES]


def score_dummy_models(models: Sequence[DummyModel], split_df: DataFrame) -> DataFrame:
    """Return each model's ``proba_churn`` and ``churn_prediction`` for every row of a split."""
    predictions = explode_structs(
        record(
            model_name=model.name,
            proba_churn=model.probability("row_no"),
            churn_prediction=model.prediction("row_no"),
        )
        for model in models
    )
    return split_df.select("true_churn", predictions)
