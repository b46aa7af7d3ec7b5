"""Tests for the physical plan properties needed to scale to large inputs."""

import re
from datetime import date

import pytest

from holdfast.execution import materialize
from holdfast.operators.cleaning import clean_customers
from holdfast.operators.encoding import fit_imputing_encoding
from holdfast.operators.extracts import parse_lines
from holdfast.operators.ordering import numbered
from holdfast.operators.outcomes import explode_by_segment, with_churn_label
from holdfast.plans import drift, evaluation, experiments, features, service
from holdfast.session import temporary_settings
from holdfast.sources.deliveries import read_deliveries
from holdfast.sources.tables import read_table

# The JVM does not JIT-compile methods above this bytecode size, however often they run.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def longest_method(spark, capsys):
    def get_max_method_size(df):
        with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            df.select("*").explain("codegen")
        return max(
            map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
        )

    return get_max_method_size


def parse_scanned_columns(plan_text):
    return [
        set(re.findall(r"(\w+):", line))
        for line in re.findall(r"ReadSchema: (.*)", plan_text)
    ]


def parse_plan_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def test_cost_analysis_uses_one_pruned_filtered_scan_and_one_shuffle(
    spark, small_dir, plan
):
    plan_text = plan(evaluation.cost_analysis(spark, small_dir))
    assert parse_scanned_columns(plan_text) == [
        {"model_name", "proba_churn", "true_churn"}
    ]
    assert "LessThanOrEqual(proba_churn,1.0)" in plan_text
    assert parse_plan_operators(plan_text).count("Exchange") == 1


def test_access_log_is_filtered_and_pruned_before_deduplication(spark, small_dir, plan):
    plan_text = plan(service.latency_alerts(spark, small_dir))
    assert parse_scanned_columns(plan_text) == [
        {"log_id", "requested_at", "url_path", "latency_ms"}
    ]
    assert "EqualTo(url_path,/predict)" in plan_text


def test_metric_name_filter_is_pushed_down(spark, small_dir, plan):
    plan_text = plan(experiments.best_runs(spark, small_dir))
    assert "In(metric_name, [f1_score,test_f1_score,test_roc_auc])" in plan_text


def test_filters_do_not_duplicate_parsing_expressions(spark, small_dir, plan):
    assert plan(drift.drift_alerts(spark, small_dir)).count("from_json(") == 1
    assert (
        plan(clean_customers(read_table(spark, small_dir, "subscribers"))).count(
            "RLIKE"
        )
        == 1
    )
    lines_df = parse_lines(read_table(spark, small_dir, "extract_lines"))
    assert plan(lines_df.filter("verdict = 'sound'")).count("split(") == 1


def test_extract_date_filter_is_pushed_down_without_shuffle(spark, small_dir, plan):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = plan(
            parse_lines(read_deliveries(spark, small_dir, None, since=date(2025, 1, 1)))
        )
    assert "GreaterThanOrEqual(extract_date,2025-01-01)" in plan_text
    assert "Exchange" not in parse_plan_operators(plan_text)


def test_smote_avoids_cartesian_and_broadcast_joins(spark, small_dir, plan):
    operators = set(
        parse_plan_operators(plan(features.smote_balance(spark, small_dir)))
    )
    assert {name for name in operators if "Join" in name or "Product" in name} == {
        "SortMergeJoin"
    }
    assert "BatchEvalPython" not in operators


def test_multi_fold_encoding_stays_within_jit_method_size_limit(
    spark, small_dir, longest_method
):
    customers_df = materialize(
        clean_customers(read_table(spark, small_dir, "subscribers"))
    )
    encoding = fit_imputing_encoding(
        customers_df, [f"tenure % 6 != {fold}" for fold in range(6)]
    )
    assert (
        longest_method(encoding.points(customers_df, "churn"))
        <= MAX_COMPILED_METHOD_BYTES
    )


def test_neighbor_merge_avoids_object_hash_aggregate(spark, small_dir, plan):
    assert "ObjectHashAggregate" not in parse_plan_operators(
        plan(features.smote_balance(spark, small_dir))
    )


def test_customers_are_not_broadcast_even_when_small(spark, small_dir, plan):
    table_names = ("subscribers", "access_log", "holdout_scores")
    customers_df, log_df, scores_df = (
        read_table(spark, small_dir, name) for name in table_names
    )
    for joined_df in (
        with_churn_label(log_df, customers_df),
        explode_by_segment(scores_df, customers_df, ["contract"]),
    ):
        assert {
            name for name in parse_plan_operators(plan(joined_df)) if "Join" in name
        } == {"SortMergeJoin"}
