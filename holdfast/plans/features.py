"""Feature preparation jobs for training: encoding, scaling, splitting and class balancing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.execution import stage, staging
from holdfast.operators import balancing, splitting
from holdfast.operators.cleaning import (
    churn_flag,
    clean_customers,
    filter_labelled_customers,
    filter_clean_complete_customers,
    cast_customer_charges,
)
from holdfast.operators.encoding import (
    apply_imputing_encoding,
    fit_imputing_encoding,
    fit_one_hot_encoding,
    fit_standardizing_encoders,
)
from holdfast.operators.neighbors import DEFAULT_NEIGHBORS
from holdfast.policy import CV_FOLDS, SEED, TEST_FRACTION
from holdfast.schema import CUSTOMER_COLUMNS, NUMERIC_FEATURES
from holdfast.sources.models import save_encoder, save_inputs
from holdfast.sources.sinks import write_table
from holdfast.sources.tables import read_table_with_inferred_schema, read_table
from holdfast.sources.versions import publish_job_output

_ID_AND_LABEL = ("customer_id", "churn")


def _load_and_split_customers(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float,
    seed: int,
    columns: Sequence[str],
) -> DataFrame:
    labelled_df = filter_labelled_customers(read_table(spark, data_dir, "subscribers"))
    return splitting.assign_stratified_split(
        labelled_df,
        splitting.count_rows_by_class(labelled_df),
        test_fraction,
        seed,
        columns,
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split labelled customers into training and test sets with exact class proportions."""
    return _load_and_split_customers(
        spark, data_dir, test_fraction, seed, _ID_AND_LABEL
    ).drop("row_no")


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = CV_FOLDS, seed: int = SEED
) -> DataFrame:
    """Assign labelled customers to stratified folds, evenly sized overall and within each class."""
    fold_no = F.expr(splitting.sql_fold_number(folds)).alias("fold_no")
    return _load_and_split_customers(spark, data_dir, 0, seed, _ID_AND_LABEL).select(
        *_ID_AND_LABEL, fold_no
    )


def one_hot_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode cleaned customer records using a fitted category vocabulary.

    The published table also includes ``indicators``, a dense 0/1 array. Its order matches
    ``feature_names.json``, where the indicators are listed after the numeric features.
    """
    customers = clean_customers(read_table(spark, data_dir, "subscribers"))
    encoding = fit_one_hot_encoding(customers)
    vocabulary = encoding.vocabulary
    indicators = vocabulary.indicators(lambda index, code: f"codes[{index}] = {code}")
    encoded_df = vocabulary.with_codes(customers).select(
        "customer_id",
        churn_flag().alias("churn_flag"),
        *[F.expr(f"double({name}) AS {name}") for name in NUMERIC_FEATURES],
        F.lit(encoding.indicator_count).alias("indicator_count"),
        vocabulary.names(skip_first=True).alias("active_indicators"),
        indicators.cast("array<tinyint>").alias("indicators"),
    )
    with publish_job_output(spark, output, "one_hot") as folder:
        save_inputs(encoding.inputs(), folder)
        return write_table(encoded_df, f"{folder}/encoded").drop("indicators")


def impute_encode_scale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit imputation, scaling and encoding on labelled customers, and apply them to all rows.

    The encoder is reloaded from ``output`` before use, to match how downstream jobs load it.
    """
    raw_df = read_table(spark, data_dir, "subscribers")
    with publish_job_output(spark, output, "encoder") as folder:
        save_inputs(
            fit_imputing_encoding(filter_labelled_customers(raw_df)).inputs(), folder
        )
    return apply_imputing_encoding(
        cast_customer_charges(raw_df), read_table(spark, folder, "model_inputs")
    )


def prepare_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Publish encoded, standardised vectors by split, fitting the scaler on training rows only."""
    customers = filter_clean_complete_customers(
        read_table_with_inferred_schema(spark, data_dir, "subscribers")
    )
    with staging(spark) as stage_fn, publish_job_output(
        spark, output, "features"
    ) as folder:
        split = splitting.split_for_holdout(customers, test_fraction, seed, stage_fn)
        (encoder,) = fit_standardizing_encoders(split.rows, [splitting.IS_TRAINING_ROW])
        features_df = encoder.with_features(split.rows).selectExpr(
            "customer_id", "true_churn AS churn_flag", "split_name", "features"
        )
        save_encoder(spark, encoder, folder)
        return write_table(
            features_df, f"{folder}/features", partition_by=["split_name"]
        )


def minority_neighbors(
    spark: SparkSession, data_dir: str, neighbors: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Find the nearest neighbors of each minority-class customer."""
    customers = stage(
        _load_and_split_customers(spark, data_dir, 0, SEED, CUSTOMER_COLUMNS)
    )
    return balancing.find_minority_neighbors(
        customers, fit_imputing_encoding(customers), neighbors
    )


def smote_balance(
    spark: SparkSession,
    data_dir: str,
    seed: int = SEED,
    neighbors: int = DEFAULT_NEIGHBORS,
) -> DataFrame:
    """Balance the classes with SMOTE, interpolating between minority-class nearest neighbors."""
    customers = stage(
        _load_and_split_customers(spark, data_dir, 0, seed, CUSTOMER_COLUMNS)
    )
    encoding = fit_imputing_encoding(customers)
    feature_vector = balancing.feature_vector(encoding.vocabulary).alias("features")
    oversampled_df = balancing.oversample(customers, encoding, seed, neighbors)
    return oversampled_df.select(
        "is_synthetic", "churn", "base_id", "neighbor_id", "gap", feature_vector
    )
