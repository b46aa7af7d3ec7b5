"""Challenger models for the MLP: gradient-boosted trees and an MLP/logistic regression blend."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.execution import run_concurrently
from holdfast.learning.logistic import fit_logistic
from holdfast.learning.model import ChurnModel
from holdfast.learning.neural import (
    Candidate,
    TrainedNetwork,
    sql_validates,
    train_networks,
)
from holdfast.learning.settings import NetworkSettings
from holdfast.operators.encoding import fit_standardizing_encoders
from holdfast.operators.splitting import Split
from holdfast.schema import NUMERIC_FEATURES, STRING_FEATURES
from holdfast.session import get_shuffle_partitions

MODEL_NAMES = ("logistic", "mlp", "boosted", "blend")


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient-boosted trees."""

    trees: int = 25
    max_depth: int = 3
    step_size: float = 0.2
    max_bins: int = 64
    min_leaf_rows: int = 20


@dataclass(frozen=True)
class Challengers:
    """The three fitted models and the MLP's weight in the blend."""

    logistic: ChurnModel
    mlp: ChurnModel
    boosted: GBTClassificationModel
    mlp_weight: float

    def score(self, customers: DataFrame) -> DataFrame:
        """Score validated customers, adding a ``proba_NAME`` column for each of ``MODEL_NAMES``."""
        gbt_scored_df = self.boosted.transform(_with_tree_features(customers))
        scores_df = gbt_scored_df.select(
            *customers.columns,
            self.logistic.probability().alias("proba_logistic"),
            self.mlp.probability().alias("proba_mlp"),
            vector_to_array(F.col("probability"))[1].alias("proba_boosted"),
        )
        weight = self.mlp_weight
        blend = weight * F.col("proba_mlp") + (1 - weight) * F.col("proba_logistic")
        return scores_df.withColumn("proba_blend", blend)


def fit_challengers(
    split: Split, settings: NetworkSettings, tree_settings: TreeSettings
) -> tuple[Challengers, TrainedNetwork]:
    """Fit the models on the training set, holding out validation rows to fit the blend weight."""
    is_validation = sql_validates(settings.validation_share)
    train_df = split.train.filter(f"NOT {is_validation}")
    (encoder,) = fit_standardizing_encoders(train_df)
    logistic, (network,), boosted = run_concurrently(
        train_df.sparkSession,
        lambda: fit_logistic(train_df, encoder),
        lambda: train_networks(
            split.train, split.train_rows, [Candidate(encoder, settings)]
        ),
        lambda: _fit_trees(train_df, tree_settings, settings.seed),
    )
    weight = _fit_blend_weight(
        split.train.filter(is_validation), logistic, network.model
    )
    return Challengers(logistic, network.model, boosted, weight), network


def _with_tree_features(customers: DataFrame) -> DataFrame:
    """Add a ``features`` vector of numeric and hashed categorical features.

    Trees only need to distinguish categories, so hashing works for any cardinality.
    """
    feature_exprs = [*NUMERIC_FEATURES, *(f"hash({name})" for name in STRING_FEATURES)]
    feature_array = F.expr(f"CAST(array({', '.join(feature_exprs)}) AS array<double>)")
    return customers.withColumn("features", array_to_vector(feature_array))


def _fit_trees(
    train_df: DataFrame, settings: TreeSettings, seed: int
) -> GBTClassificationModel:
    # Fixed partitioning and row order make the sampling of split points reproducible.
    partitioned_df = train_df.repartition(
        get_shuffle_partitions(train_df.sparkSession), "row_no"
    )
    return GBTClassifier(
        labelCol="true_churn",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        stepSize=settings.step_size,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=seed,
    ).fit(_with_tree_features(partitioned_df.sortWithinPartitions("row_no")))


def _fit_blend_weight(
    validation_df: DataFrame, logistic: ChurnModel, mlp: ChurnModel
) -> float:
    """Compute the MLP blend weight by least-squares projection, clipped to ``[0, 1]``."""
    scores_df = validation_df.select(
        "true_churn", logistic.probability(), mlp.probability()
    )
    slope = "try_divide(sum((label - one) * (other - one)), sum(pow(other - one, 2)))"
    (weight,) = (
        scores_df.toDF("label", "one", "other").selectExpr(f"round({slope}, 6)").first()
    )
    return min(max(weight or 0.0, 0.0), 1.0)
