"""Tests for run registry reports, export round trips and multi-page replays."""

import logging
import math
import random
from pathlib import Path

import pytest

from holdfast.errors import DataError, MissingInputError
from holdfast.plans import experiments
from holdfast.sources.run_exports import read_run_export
from tests.builders import metric, param, run
from tests.comparing import (
    assert_all_match_sql,
    assert_same_rows,
    get_published_path,
    read_csv,
    read_json_lines,
    collect_records,
)

EDGE_CASE_PARAMS = {
    "note": ' two\nlines,\r\n"quoted" \\ ',
    "Note": "another column",
    "empty": "",
    "odd.`name`, too": "é",
}


@pytest.fixture
def registry(spark, data):
    runs = [
        run("both", "Logistic-vs-MLP", run_name=None, start_ms=None),
        run("bare", "Logistic-vs-MLP", start_ms=-5),
        run("b", "DUMMY", run_name="dummy_uniform", start_ms=9),
        run("a", "DUMMY", run_name="dummy_uniform", start_ms=9),
        run("failed", "DUMMY", run_status="FAILED", start_ms=10),
    ]
    params = [param("a", name, value) for name, value in EDGE_CASE_PARAMS.items()]
    params += [param("a", "strategy", "uniform"), param("stranger", "unexported", "1")]
    metrics = [
        metric("both", "test_roc_auc", 0.9, logged_ms=1),
        *[
            metric("both", "test_roc_auc", value, logged_ms=2)
            for value in (0.7, 0.8, math.nan)
        ],
        metric("both", "val_loss", 0.4),
        metric("both", "val_loss", math.inf, step_no=1),
        metric("both", "cv_f1_score_mean", 0.6),
        metric("both", "test_recall_at_7", 0.1),
        *[
            metric(run_id, "f1_score", 0.3)
            for run_id in ("a", "b", "failed", "stranger")
        ],
        metric("a", "test_f1_score", 0.99),
    ]
    return (
        data.add("experiment_runs", runs)
        .add("run_params", params)
        .add("run_metrics", metrics)
    )


def test_jobs_match_sql_for_edge_case_runs(spark, registry):
    jobs = [
        experiments.export_runs,
        experiments.experiment_report,
        experiments.recover_latest_runs,
        experiments.run_details,
        experiments.experiment_overview,
        experiments.learning_curves,
        experiments.best_runs,
        experiments.overfit_diagnosis,
        experiments.model_card_metrics,
    ]
    assert_all_match_sql(spark, jobs, registry.path)


def test_export_round_trips_special_characters(spark, registry, output):
    experiments.export_runs(spark, registry.path, output)
    published_dir = get_published_path(spark, output)
    (row,) = [row for row in read_csv(published_dir) if row["run_id"] == "a"]
    assert {name: row[f"param.{name}"] for name in EDGE_CASE_PARAMS} == EDGE_CASE_PARAMS
    assert "param.unexported" not in row
    params_df = read_run_export(spark, str(published_dir)).params.filter(
        "param_name != 'strategy'"
    )
    assert (
        dict(params_df.select("param_name", "param_value").collect())
        == EDGE_CASE_PARAMS
    )


def test_report_from_export_matches_report_from_registry(spark, sample_dir, output):
    experiments.export_runs(spark, sample_dir, output)
    export_report_df = experiments.experiment_report(spark, "", export=output)
    registry_report_df = experiments.experiment_report(spark, sample_dir)
    assert_same_rows(
        collect_records(export_report_df), collect_records(registry_report_df)
    )


def test_no_export_or_report_without_finished_runs(spark, data, output, caplog):
    data.add("experiment_runs", []).add("run_params", []).add("run_metrics", [])
    with pytest.raises(DataError, match="no runs"):
        experiments.experiment_report(spark, data.path)

    data.add("experiment_runs", [run("only", run_status="RUNNING")])
    assert experiments.export_runs(spark, data.path, output).isEmpty()
    assert not Path(output).exists()
    with pytest.raises(MissingInputError, match="exported runs"):
        experiments.experiment_report(spark, data.path, export=output)
    with caplog.at_level(logging.WARNING):
        assert experiments.experiment_report(spark, data.path).isEmpty()
    assert caplog.text.count("no finished") == 3


def test_looks_up_run_by_experiment_strategy_or_id(spark, registry):
    def get_latest_run_id(**filters):
        return (
            experiments.recover_latest_runs(spark, registry.path, **filters)
            .first()
            .run_id
        )

    assert get_latest_run_id(experiment="DUMMY") == "failed"
    assert get_latest_run_id(experiment="DUMMY", strategy="uniform") == "a"
    assert get_latest_run_id(run_id="b") == "b"
    for unmatched_filter in ({"experiment": "dummy"}, {"run_id": "stranger"}):
        with pytest.raises(MissingInputError, match="no run"):
            get_latest_run_id(**unmatched_filter)
    with pytest.raises(MissingInputError, match="stranger"):
        experiments.run_details(spark, registry.path, "stranger")


def test_model_cards_include_policy_and_omit_empty_sections(spark, registry, output):
    experiments.model_card_metrics(spark, registry.path, output)
    records = read_json_lines(get_published_path(spark, output) / "model_cards")
    cards = {card["run_id"]: card for card in records}
    assert set(cards) == {"both", "bare", "a", "b"}
    assert cards["a"]["sections"] == {"primary_metrics": {"f1_score": 0.3}}
    assert "sections" not in cards["bare"]
    assert cards["bare"]["unit_costs"] == {"false_negative": 500, "false_positive": 50}
    assert cards["bare"]["risk_band_limits"] == {"medium_from": 0.3, "high_from": 0.6}
