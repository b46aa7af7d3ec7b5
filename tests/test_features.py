"""Tests for stratified splits, feature encoding, nearest neighbours and SMOTE oversampling."""

import json
import math
from collections import Counter

import numpy as np
import pytest

from holdfast.errors import DataError
from holdfast.operators import neighbors
from holdfast.operators.splitting import compute_test_sizes, split_for_holdout
from holdfast.plans import features
from holdfast.sources.models import load_encoder
from holdfast.sources.tables import read_table
from tests.builders import DataFolder, make_customer, read_stored_rows
from tests.comparing import assert_matches_sql, get_published_path


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ((5163, 1869), (1033, 374)),
        ((7, 7), (2, 1)),
        ((10, 5), (2, 1)),
        ((0, 1), (0, 1)),
    ],
)
def test_holdout_sizes_use_largest_remainder_method(sizes, expected):
    assert (
        tuple(compute_test_sizes({"No": sizes[0], "Yes": sizes[1]}, 0.2).values())
        == expected
    )


def test_stratified_split_preserves_class_proportions_without_id_bias(
    spark, sample_dir
):
    split_pdf = features.stratified_split(spark, sample_dir).toPandas()
    split_pdf["is_test"] = split_pdf.split_name == "test"
    assert split_pdf.is_test.sum() == math.ceil(len(split_pdf) / 5)
    for _, class_pdf in split_pdf.groupby("churn"):
        assert set(class_pdf.class_rows) == {len(class_pdf)}
        assert set(class_pdf.class_test_rows) == {class_pdf.is_test.sum()}
        assert (
            abs(class_pdf.is_test.sum() - len(class_pdf) * split_pdf.is_test.mean()) < 1
        )
    for quartile in np.array_split(
        split_pdf.sort_values("customer_id").is_test.to_numpy(), 4
    ):
        assert quartile.mean() == pytest.approx(0.2, abs=0.03)


def test_folds_are_balanced_overall_and_per_class(spark, data):
    data.add(
        "subscribers",
        [make_customer(churn=label) for label in ["No"] * 23 + ["Yes"] * 8],
    )
    rows = features.stratified_folds(spark, data.path).collect()
    for labels in (["No"], ["Yes"], ["No", "Yes"]):
        fold_sizes = Counter(row.fold_no for row in rows if row.churn in labels)
        assert set(fold_sizes) == set(range(5))
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


@pytest.mark.parametrize("job", [features.one_hot_encode, features.impute_encode_scale])
def test_encoding_matches_sql_for_edge_case_categories(spark, data, job):
    contracts = [None, "", "missing", "it's `odd`", "Z", "é", "\U0001f600", "￿"]
    rows = [
        make_customer(contract=name, tenure=months)
        for months, name in enumerate(contracts)
    ]
    rows += [
        make_customer(tenure=None, gender=None),
        make_customer(churn=None, gender="Unseen"),
    ]
    assert_matches_sql(spark, job, data.add("subscribers", rows).path)


def test_published_indicators_align_with_feature_names(spark, small_dir, output):
    features.one_hot_encode(spark, small_dir, output)
    published_dir = get_published_path(spark, output)
    feature_names = json.loads((published_dir / "feature_names.json").read_text())
    assert feature_names[:4] == [
        "senior_citizen",
        "tenure",
        "monthly_charges",
        "total_charges",
    ]
    for row in spark.read.parquet(str(published_dir / "encoded")).collect():
        flags = zip(feature_names[4:], row.indicators, strict=True)
        assert [name for name, flag in flags if flag] == row.active_indicators


def test_scaler_is_fitted_on_training_rows_only(spark, small_dir, output):
    prepared_pdf = features.prepare_features(
        spark, small_dir, output, test_fraction=0.3
    ).toPandas()
    x_train = np.stack(prepared_pdf[prepared_pdf.split_name == "train"].features)
    assert len(prepared_pdf) - len(x_train) == math.ceil(len(prepared_pdf) * 3 / 10)
    assert x_train.mean(axis=0) == pytest.approx(0, abs=1e-12)
    assert set(x_train.std(axis=0).round(9)) <= {0, 1}
    assert abs(np.stack(prepared_pdf.features).mean(axis=0)).max() > 0.001
    assert len(load_encoder(spark, output).inputs) == x_train.shape[1]


def test_constant_features_scale_to_zero(spark, data):
    rows = [
        make_customer(churn=label, monthly_charges=0.1) for label in ["No", "Yes"] * 20
    ]
    prepared_df = features.prepare_features(spark, data.add("subscribers", rows).path)
    assert {tuple(row.features) for row in prepared_df.collect()} == {
        (0.0, 0.0, 0.0, 0.0)
    }


@pytest.mark.parametrize(
    ("labels", "message"), [([], "no usable"), (["No"] * 9, "both churn")]
)
def test_prepare_features_requires_both_classes(spark, data, labels, message):
    data.add("subscribers", [make_customer(churn=label) for label in labels])
    with pytest.raises(DataError, match=message):
        features.prepare_features(spark, data.path)


class MinorityClassSamples:
    """Non-synthetic churners from a SMOTE-balanced table, with exact pairwise distances."""

    def __init__(self, balanced):
        churners_pdf = balanced[~balanced.is_synthetic & (balanced.churn == "Yes")]
        self.place = {
            base_id: index for index, base_id in enumerate(churners_pdf.base_id)
        }
        self.points = np.stack(churners_pdf.features)
        self.distances = np.stack(
            [np.linalg.norm(self.points - p, axis=1) for p in self.points]
        )
        np.fill_diagonal(self.distances, np.inf)

    def places(self, ids):
        return ids.map(self.place).to_numpy()

    def share_among_five_nearest(self, query_idx, neighbor_idx):
        fifth_distances = np.sort(self.distances, axis=1)[:, 4]
        return (
            self.distances[query_idx, neighbor_idx] <= fifth_distances[query_idx] + 1e-9
        ).mean()


@pytest.fixture(scope="module")
def uniquely_named(spark, sample_dir, tmp_path_factory):
    data = DataFolder(tmp_path_factory.mktemp("named") / "data")
    rows = read_stored_rows(sample_dir, "subscribers")
    return data.add(
        "subscribers", [row | {"customer_id": str(n)} for n, row in enumerate(rows)]
    )


@pytest.fixture(scope="module")
def balanced(spark, uniquely_named):
    return features.smote_balance(spark, uniquely_named.path).toPandas()


@pytest.mark.parametrize("block_rows", [neighbors.BLOCK_ROWS, 256])
def test_approximate_neighbors_have_high_recall(
    spark, uniquely_named, balanced, monkeypatch, block_rows
):
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", block_rows)
    minority = MinorityClassSamples(balanced)
    knn_pdf = features.minority_neighbors(spark, uniquely_named.path).toPandas()
    knn_pdf = knn_pdf.sort_values(["customer_id", "neighbor_rank"])
    query_idx = minority.places(knn_pdf.customer_id)
    neighbor_idx = minority.places(knn_pdf.neighbor_id)

    assert knn_pdf.neighbor_rank.tolist() == [1, 2, 3, 4, 5] * len(minority.points)
    assert not knn_pdf.duplicated(["customer_id", "neighbor_id"]).any()
    assert (np.diff(knn_pdf.distance.to_numpy().reshape(-1, 5)) >= 0).all()
    assert knn_pdf.distance.to_numpy() == pytest.approx(
        minority.distances[query_idx, neighbor_idx]
    )
    assert minority.share_among_five_nearest(query_idx, neighbor_idx) >= 0.9


def test_smote_interpolates_between_nearest_neighbors(balanced):
    minority = MinorityClassSamples(balanced)
    synthetic_pdf = balanced[balanced.is_synthetic]
    base_idx = minority.places(synthetic_pdf.base_id)
    neighbor_idx = minority.places(synthetic_pdf.neighbor_id)
    start = minority.points[base_idx]
    end = minority.points[neighbor_idx]
    gaps = synthetic_pdf.gap.to_numpy()

    assert balanced.churn.value_counts().nunique() == 1
    assert np.allclose(
        np.stack(synthetic_pdf.features), start + gaps[:, None] * (end - start)
    )
    assert np.quantile(gaps, [0, 0.25, 0.75, 1]) == pytest.approx(
        [0, 0.25, 0.75, 1], abs=0.03
    )
    assert np.ptp(np.bincount(base_idx, minlength=len(minority.points))) <= 1
    assert minority.share_among_five_nearest(base_idx, neighbor_idx) >= 0.9


def test_smote_neighbor_count_is_configurable(spark, uniquely_named):
    synthetic_df = features.smote_balance(
        spark, uniquely_named.path, neighbors=1
    ).where("is_synthetic")
    pairs = synthetic_df.select("base_id", "neighbor_id").collect()
    assert len(dict(pairs)) == len(set(pairs)) < len(pairs)


@pytest.mark.parametrize(
    ("churners", "pairs", "synthetic"), [(0, 0, 0), (1, 0, 0), (3, 6, 4)]
)
def test_handles_small_minority_class_of_duplicate_rows(
    spark, data, churners, pairs, synthetic
):
    data.add(
        "subscribers", [make_customer(churn="Yes")] * churners + [make_customer()] * 7
    )
    neighbor_rows = features.minority_neighbors(spark, data.path).collect()
    assert [row.distance for row in neighbor_rows] == [0.0] * pairs
    assert (
        features.smote_balance(spark, data.path).where("is_synthetic").count()
        == synthetic
    )


def test_single_file_minority_class_is_repartitioned_before_sorting(
    spark, data, monkeypatch
):
    original_numbered = neighbors.numbered
    partition_counts = []

    def record_partition_count(df, *keys):
        partition_counts.append(
            df.selectExpr("spark_partition_id()").distinct().count()
        )
        return original_numbered(df, *keys)

    monkeypatch.setattr(neighbors, "numbered", record_partition_count)
    data.add(
        "subscribers", [make_customer(churn="Yes")] * 200 + [make_customer()] * 300
    )
    assert features.minority_neighbors(spark, data.path).count() == 1000
    assert partition_counts == [8]
