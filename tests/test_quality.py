"""Tests for cleaning, schema validation and fingerprinting of the customer table."""

import math

import pyarrow as pa
import pytest

from holdfast.errors import DataError
from holdfast.operators.cleaning import clean_customers
from holdfast.operators.quality import fingerprint
from holdfast.plans import quality
from tests.builders import (
    CSV_HEADER,
    make_arrow_table,
    make_csv_line,
    make_customer,
    make_df,
)
from tests.comparing import (
    assert_all_match_sql,
    assert_same_rows,
    collect_by_key,
    get_published_path,
    collect_records,
)


@pytest.fixture
def dirty(spark, data):
    duplicate = make_customer(customer_id="twin", monthly_charges=math.nan)
    rows = [
        duplicate,
        duplicate,
        make_customer(
            customer_id=None, tenure=None, churn=None, monthly_charges=-math.inf
        ),
        make_customer(customer_id="first month", tenure=1, total_charges=" 5 "),
        make_customer(customer_id="unbilled", total_charges=" ", partner="Maybe"),
        make_customer(customer_id="ancient", tenure=121, churn="yes"),
        make_customer(customer_id="refund", total_charges="-1"),
        make_customer(customer_id="credit", monthly_charges=-1.0, senior_citizen=2),
    ]
    return data.add("subscribers", rows)


def test_quality_jobs_match_sql_on_dirty_data(spark, dirty):
    jobs = [
        quality.clean_subscribers,
        quality.quarantined_subscribers,
        quality.schema_violations,
        quality.domain_violations,
        quality.cleaning_summary,
        quality.missing_profile,
        quality.target_balance,
    ]
    assert_all_match_sql(spark, jobs, dirty.path)


def test_rows_are_kept_dropped_or_quarantined_with_all_reasons(spark, dirty, output):
    clean_df = quality.clean_subscribers(spark, dirty.path, output)
    clean_ids = sorted(str(row.customer_id) for row in clean_df.collect())
    assert clean_ids == ["None", "first month", "twin", "twin"]
    assert_same_rows(
        collect_records(clean_customers(clean_df)), collect_records(clean_df)
    )

    quarantine_df = spark.read.parquet(
        str(get_published_path(spark, output) / "quarantine")
    )
    assert {
        key: row.reasons
        for key, row in collect_by_key(quarantine_df, "customer_id").items()
    } == {
        "ancient": ["tenure_range", "churn_yes_no"],
        "refund": ["total_negative", "total_below_monthly"],
        "credit": ["monthly_negative"],
    }


def test_strict_cleaning_reports_violation_count_per_rule(spark, dirty):
    with pytest.raises(
        DataError, match=r"tenure_range \(1\), monthly_negative \(1\).*churn_yes"
    ):
        quality.clean_subscribers(spark, dirty.path, strict=True)


def test_cleaning_reports_missing_columns(spark, data):
    table = make_arrow_table("subscribers", [make_customer()]).drop_columns(
        ["tenure", "churn"]
    )
    with pytest.raises(DataError, match="tenure, churn"):
        quality.clean_subscribers(spark, data.add_arrow("subscribers", table).path)


def test_cleaning_requires_only_charges_tenure_and_label(spark, data):
    required_columns = ["tenure", "monthly_charges", "total_charges", "churn"]
    data.add_arrow(
        "subscribers",
        make_arrow_table("subscribers", [make_customer()]).select(required_columns),
    )
    assert quality.clean_subscribers(spark, data.path, strict=True).count() == 1


def test_empty_table_fails_cleaning_but_can_be_summarized(spark, data):
    data.add("subscribers", [])
    with pytest.raises(DataError, match="no rows"):
        quality.clean_subscribers(spark, data.path)
    assert set(quality.cleaning_summary(spark, data.path).first()) == {0}
    assert quality.schema_violations(spark, data.path).filter("passed").count() == 39
    assert len(quality.dataset_fingerprint(spark, data.path).first().fingerprint) == 32


def test_schema_validation_reports_missing_extra_and_mistyped_columns(spark, data):
    table = make_arrow_table("subscribers", [make_customer()]).drop_columns(
        ["gender", "tenure"]
    )
    table = table.append_column("tenure", pa.array(["10"])).append_column(
        "agent", pa.array([1])
    )
    with pytest.raises(
        DataError, match="gender is absent; tenure is string .*; agent is not"
    ):
        quality.schema_violations(spark, data.add_arrow("subscribers", table).path)


def test_fingerprint_ignores_only_row_order_and_partitioning(spark):
    a = make_customer(gender=None, partner="No", dependents=None)
    b = make_customer(tenure=11)

    def hash_rows(*rows, num_partitions=1):
        return (
            fingerprint(make_df(spark, "subscribers", rows).repartition(num_partitions))
            .first()
            .fingerprint
        )

    assert hash_rows(a, b) == hash_rows(b, a, num_partitions=3)
    fingerprints = [
        hash_rows(a, b),
        hash_rows(a),
        hash_rows(a, b, b, b),
        hash_rows(a | {"gender": ""}, b),
        hash_rows(a | {"partner": None, "dependents": "No"}, b),
        hash_rows(a | {"partner": "no"}, b),
        hash_rows(a | {"tenure": 11}, b | {"tenure": 10}),
    ]
    assert len(set(fingerprints)) == len(fingerprints)


def test_subscribers_can_be_read_from_csv_export(spark, data):
    header = CSV_HEADER.title().replace("_", "")
    lines = [
        header,
        make_csv_line(tenure=7),
        make_csv_line(total_charges=" "),
        make_csv_line(tenure="unknown"),
    ]
    (data.root / "subscribers.csv").write_text("\r\n".join(lines))
    clean_df = quality.clean_subscribers(spark, data.path).select(
        "tenure", "total_charges", "churn"
    )
    assert set(clean_df.collect()) == {(7, 300.0, "No"), (None, 300.0, "No")}
    assert quality.schema_violations(spark, data.path).filter("NOT passed").count() == 1
