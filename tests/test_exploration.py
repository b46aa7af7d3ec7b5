"""Tests for profiles, segments and correlations on degenerate data, and KDE against brute force."""

import numpy as np
import pytest

from holdfast.operators.cleaning import filter_complete_customers
from holdfast.plans import exploration
from holdfast.sources.tables import read_table
from tests.builders import make_customer
from tests.comparing import (
    assert_all_match_sql,
    assert_same_rows,
    collect_by_key,
    get_published_path,
    collect_records,
    run_concurrently,
)

REPORTS = [
    exploration.describe_numeric,
    exploration.rfm_segments,
    exploration.churn_by_category,
    exploration.churn_by_segment,
    exploration.rfm_heatmap,
    exploration.outlier_profile,
    exploration.distribution_shape,
    exploration.numeric_histogram,
    exploration.correlation_matrix,
    exploration.correlation_findings,
]


def test_reports_match_sql_for_constant_columns_and_segment_boundaries(spark, data):
    rows = [
        make_customer(
            tenure=months, monthly_charges=charge, total_charges="0.1", churn=label
        )
        for months in (-1, 0, 12, 13, 24, 48, 49)
        for charge, label in ((20.0, "No"), (20.0 + months, "Yes"), (50.0, "Pending"))
    ]
    data.add(
        "subscribers",
        [*rows, make_customer(total_charges="0.1", senior_citizen=2, tenure=900)],
    )
    assert_all_match_sql(spark, REPORTS, data.path)


def test_reports_are_empty_or_null_without_complete_customers(spark, data):
    data.add("subscribers", [make_customer(gender=None)])
    jobs = [*REPORTS[1:], exploration.density_by_churn]
    futures = run_concurrently(
        spark, lambda session, job: job(session, data.path).collect(), jobs
    )
    shape_stats = futures.pop(exploration.distribution_shape).result()
    assert {tuple(row)[1:] for row in shape_stats} == {(0, None, None, None)}
    correlations = futures.pop(exploration.correlation_matrix).result()
    assert [row.correlation for row in correlations] == [None] * 10
    assert not any(future.result() for future in futures.values())


def assert_densities_are_close(spark, data_dir, curves):
    customers_pdf = filter_complete_customers(
        read_table(spark, data_dir, "subscribers")
    ).toPandas()
    density_pdf = (
        exploration.density_by_churn(spark, data_dir).toPandas().sort_values("point_no")
    )
    assert len(density_pdf) == curves * 200
    for (feature, label), curve in density_pdf.groupby(["feature", "churn"]):
        values = customers_pdf.loc[customers_pdf.churn == label, feature].to_numpy(
            float
        )
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        grid = np.linspace(
            values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200
        )
        kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
        exact = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        assert curve.grid_value.to_numpy() == pytest.approx(grid)
        assert curve.density.to_numpy() == pytest.approx(exact, abs=0.001 * exact.max())


def test_densities_approximate_exact_kde(spark, sample_dir):
    assert_densities_are_close(spark, sample_dir, curves=6)


def test_densities_approximate_exact_kde_with_extreme_outlier(spark, data):
    charges = [*np.linspace(20, 100, 3000), 1e9]
    data.add(
        "subscribers", [make_customer(monthly_charges=charge) for charge in charges]
    )
    assert_densities_are_close(spark, data.path, curves=1)


def test_published_exploration_report_matches_individual_reports(
    spark, small_dir, output
):
    report_df = exploration.exploration_report(spark, small_dir, output)
    manifest = collect_by_key(report_df, "section", "table_name")
    published_dir = get_published_path(spark, output)
    assert set(manifest) == {
        (path.parent.name, path.name) for path in published_dir.glob("*/*")
    }
    assert all(row.row_count > 0 for row in manifest.values())
    published_df = spark.read.parquet(
        str(published_dir / "segments" / "churn_by_segment")
    )
    assert_same_rows(
        collect_records(published_df),
        collect_records(exploration.churn_by_segment(spark, small_dir)),
    )
