"""Tests for CLI exit codes and options derived from job signatures."""

import json

import pytest

from holdfast import cli
from holdfast.catalog import discover_jobs
from holdfast.plans.evaluation import threshold_sweep
from tests.comparing import get_published_path


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(args)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_option_types_match_job_parameters():
    command = (
        "threshold_sweep in --output out --thresholds 0.2 0.4 --false-positive-cost 7"
    )
    options = cli.build_parser().parse_args(command.split())
    assert (options.job, options.data_dir, options.output) == (
        threshold_sweep,
        "in",
        "out",
    )
    assert (options.thresholds, options.false_positive_cost) == ([0.2, 0.4], 7)


def test_mlp_settings_are_parsed_from_json():
    options = cli.build_parser().parse_args(
        ["train_mlp", "in", "--settings", '{"patience": 9}']
    )
    assert (options.settings.patience, options.settings.batch_size) == (9, 64)


def test_save_option_writes_full_report(spark, run, small_dir, output):
    assert run("schema_violations", small_dir, "--show", "1", "--save", output) == 0
    assert spark.read.parquet(output).count() == 39


def test_exit_code_reflects_validation_status(run, sample_dir, data):
    assert run("validate_model", sample_dir) == 0
    assert run("validate_model", sample_dir, "--f1-warning", "0.99") == 1
    assert run("validate_model", sample_dir, "--roc-auc-critical", "0.99") == 2
    assert run("validate_model", sample_dir, "--model-dir", data.path) == 3


def test_truncated_model_file_reports_error_status(spark, run, small_dir, data, output):
    units_path = (
        data.copy(small_dir, "model_inputs", "model_units").root / "model_units.parquet"
    )
    units_path.write_bytes(units_path.read_bytes()[:500])
    assert (
        run("validate_model", small_dir, "--model-dir", data.path, "--output", output)
        == 3
    )
    report = json.loads(
        (get_published_path(spark, output) / "validation.json").read_text()
    )
    assert report["status"] == "ERROR"
    assert "Cannot read the model" in report["error"]


def test_unexpected_exception_returns_error_exit_code(run, small_dir, tmp_path):
    assert run("target_balance", small_dir, "--save", str(tmp_path)) == 3


def test_missing_input_prints_descriptive_error(run, data, capsys):
    assert run("clean_subscribers", data.path) == 3
    assert "Cannot find the table subscribers" in capsys.readouterr().err
