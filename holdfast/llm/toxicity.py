"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

Labelled examples are split into folds. Lexicon features are computed out of fold to avoid target
leakage, so the trees see them as they will look on unseen texts. One fold is held out from tree
training and used for calibration.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import staging
from holdfast.llm.batches import arrow_safe_text, broadcast_object, with_batch_columns
from holdfast.llm.corpus import sample_by_id, unpack_struct
from holdfast.llm.toxicity_features import (
    NUM_FOLDS,
    Lexicon,
    extract_dense_features,
    fit_lexicon,
)
from holdfast.policy import SEED

MAX_EXAMPLES = 30_000
THRESHOLD = 0.7

_CALIBRATION_FOLD = 0
_EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Only ``toxic_share`` is set unless training saw both classes."""

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    tree_count: int = 20,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Uses a deterministic random sample of at most ``max_examples`` ids, without truncating texts.
    Other labels and null ids are ignored. Identical texts are deduplicated into one example, which
    is toxic if any duplicate is labelled toxic.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    sampled_labels = sample_by_id(
        labels_by_doc.agg(F.max("toxic").cast("long").alias("label")), max_examples
    )
    texts = docs.select("doc_id", arrow_safe_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    deduplicated = texts.groupBy("text").agg(F.max("label").alias("label"))

    with staging(docs.sparkSession) as stage:
        examples = stage(
            deduplicated.withColumn(
                "fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS))
            )
        )
        counts = (
            examples.groupBy("fold", "label").agg(F.count("*").alias("size")).collect()
        )
        total_count = sum(c.size for c in counts)
        toxic_count = sum(c.size * c.label for c in counts)
        if toxic_count in (0, total_count):
            return ToxicityModel(toxic_count / max(total_count, 1))

        lexicon = fit_lexicon(examples)
        featurized = _with_features(examples, lexicon, F.col("fold"))
        # Repartition and sort deterministically so the trees do not depend on input partitioning.
        featurized = featurized.select(
            "label", "fold", "features", F.xxhash64("text").alias("draw")
        )
        featurized = stage(featurized).repartition(
            total_count // _EXAMPLES_PER_TASK + 1, "draw"
        )
        train_df = calibration_df = featurized.sortWithinPartitions("draw")
        # Hold out the calibration fold only if both it and the remaining data contain both classes.
        if len({(c.fold == _CALIBRATION_FOLD, c.label) for c in counts}) == 4:
            train_df = train_df.filter(F.col("fold") != _CALIBRATION_FOLD)
            calibration_df = calibration_df.filter(F.col("fold") == _CALIBRATION_FOLD)
        return ToxicityModel(
            toxic_count / total_count,
            lexicon,
            *_fit_calibrated_trees(train_df, calibration_df, tree_count),
        )


def _fit_calibrated_trees(
    train_df: DataFrame, calibration_df: DataFrame, tree_count: int
) -> tuple[GBTClassificationModel, IsotonicRegressionModel]:
    trees = GBTClassifier(
        maxIter=tree_count,
        maxDepth=3,
        maxBins=64,
        stepSize=0.3,
        checkpointInterval=-1,
        seed=SEED,
    ).fit(train_df)
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return trees, isotonic.fit(trees.transform(calibration_df))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the toxicity probability) and ``predicted`` columns without a shuffle.

    ``predicted`` is 1 if ``score >= threshold``, else 0. Null text is treated as empty text, whose
    features are all 0. Rows are scored independently, regardless of id and without truncation or
    deduplication. Existing columns with the output names are overwritten; others pass through.
    Empty input produces an empty result.
    """
    packed = docs.select(F.struct("*").alias("document"), "text")
    if model.trees is None:
        scored = packed.withColumn("score", F.lit(model.toxic_share))
    else:
        featurized = _with_features(packed, model.lexicon, F.lit(NUM_FOLDS))
        scored = model.calibration.transform(model.trees.transform(featurized))
    predicted = (F.col("score") >= threshold).cast("int")
    return unpack_struct(scored, "document", score=F.col("score"), predicted=predicted)


def _with_features(df: DataFrame, lexicon: Lexicon, fold: Column) -> DataFrame:
    broadcast_lexicon = broadcast_object(df.sparkSession, lexicon)

    def featurize_batch(texts: pa.Array, folds: pa.Array) -> list:
        return [
            list(
                extract_dense_features(texts, folds.to_numpy(), broadcast_lexicon.value)
            )
        ]

    df = with_batch_columns(
        df, featurize_batch, [arrow_safe_text(), fold], "features array<double>"
    )
    return df.withColumn("features", array_to_vector(F.col("features")))
