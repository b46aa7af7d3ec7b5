"""Tests for ingesting, merging and auditing CSV extracts. The malformed lines are synthetic."""

import hashlib
from datetime import date
from pathlib import Path

import pytest

from holdfast import files
from holdfast.errors import MissingInputError
from holdfast.plans import extracts
from holdfast.plans.extracts import extract_file_audit, ingest_extracts, merge_extracts
from holdfast.plans.scoring import score_subscribers
from holdfast.schema import CUSTOMER_COLUMNS
from holdfast.sources.deliveries import ExtractStore
from holdfast.sources.tables import read_table_with_inferred_schema
from holdfast.sources.versions import Versions
from tests.builders import CSV_HEADER, DataFolder, make_csv_line, make_extract_lines
from tests.comparing import assert_same_rows, collect_by_key, collect_records


@pytest.fixture
def deliveries(spark, data):
    reversed_cols = CUSTOMER_COLUMNS[::-1]
    mixed_lines = [
        CSV_HEADER,
        make_csv_line(customer_id='"Doe, ""J"""', gender='""', total_charges=" "),
        "",
        make_csv_line(tenure="ten"),
        make_csv_line(tenure="", monthly_charges=" "),
        make_csv_line(senior_citizen="9" * 20),
        make_csv_line() + ",surplus",
        '"cut,off',
        make_csv_line(tenure=-5, contract="Forever"),
    ]
    lines = [
        *make_extract_lines("mixed.csv", mixed_lines),
        *make_extract_lines(
            "reordered.csv",
            [",".join(reversed_cols), make_csv_line(reversed_cols, tenure=77)],
        ),
        *make_extract_lines(
            "short.csv",
            [CSV_HEADER.removesuffix(",churn"), make_csv_line(CUSTOMER_COLUMNS[:-1])],
        ),
        *make_extract_lines(
            "doubled.csv", [f"{CSV_HEADER},churn,agent", make_csv_line()]
        ),
        *make_extract_lines("headless.csv", [CSV_HEADER, make_csv_line()])[1:],
        *make_extract_lines("only_header.csv", [CSV_HEADER]),
    ]
    return data.add("extract_lines", lines)


def test_each_line_is_loaded_or_quarantined_with_a_reason(spark, deliveries, output):
    loaded_rows = collect_by_key(
        ingest_extracts(spark, deliveries.path, output), "file_name", "line_no"
    )
    assert set(loaded_rows) == {
        ("mixed.csv", 2),
        ("mixed.csv", 9),
        ("reordered.csv", 2),
    }
    quoted_row = loaded_rows["mixed.csv", 2]
    assert (quoted_row.customer_id, quoted_row.gender, quoted_row.total_charges) == (
        'Doe, "J"',
        None,
        " ",
    )
    assert loaded_rows["reordered.csv", 2].tenure == 77

    quarantine_df = ExtractStore(Versions(spark, output)).quarantine()
    assert {
        key: row.reason
        for key, row in collect_by_key(quarantine_df, "file_name", "line_no").items()
    } == {
        ("mixed.csv", 4): "bad_tenure",
        ("mixed.csv", 5): "bad_monthly_charges",
        ("mixed.csv", 6): "bad_senior_citizen",
        ("mixed.csv", 7): "bad_field_count",
        ("mixed.csv", 8): "bad_quoting",
        ("short.csv", 2): "bad_header",
        ("doubled.csv", 2): "bad_header",
        ("headless.csv", 2): "bad_header",
    }


def test_ingestion_is_idempotent_and_incremental(
    spark, deliveries, output, monkeypatch
):
    assert ingest_extracts(spark, deliveries.path, output).count() == 3
    assert ingest_extracts(spark, deliveries.path, output).count() == 3

    deliveries.add(
        "extract_lines",
        make_extract_lines("next.csv", [CSV_HEADER, make_csv_line()], month=2),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_text", lambda *_: 1 / 0)
        ingest_extracts(spark, deliveries.path, output)
    assert ingest_extracts(spark, deliveries.path, output).count() == 4
    assert ExtractStore(Versions(spark, output)).quarantine().count() == 8


def test_no_data_loss_for_appended_corrected_or_undated_files(spark, tmp_path, output):
    def write_and_ingest(file_name, *tenures):
        lines = [
            CSV_HEADER,
            *(
                make_csv_line(customer_id=str(n), tenure=t)
                for n, t in enumerate(tenures)
            ),
        ]
        (tmp_path / file_name).write_text("\n".join(lines))
        loaded_df = ingest_extracts(spark, "", output, str(tmp_path))
        quarantine_df = ExtractStore(Versions(spark, output)).quarantine()
        result_dfs = loaded_df.select("line_no", "tenure"), quarantine_df.select(
            "line_no", "reason"
        )
        return [sorted(map(tuple, df.collect())) for df in result_dfs]

    undated = (2, "no_extract_date")
    assert write_and_ingest("b_20250131.csv", 9) == [[], [undated]]
    assert write_and_ingest("2025-01-31.csv", 1) == [[(2, 1)], [undated]]
    assert write_and_ingest("2025-01-31.csv", 1, 2, "x") == [
        [(2, 1), (3, 2)],
        [undated, (4, "bad_tenure")],
    ]
    assert write_and_ingest("2025-01-31.csv", 1, 5, 3) == [
        [(2, 1), (3, 5), (4, 3)],
        [undated],
    ]


def test_missing_csv_folder_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="folder of CSV extracts"):
        ingest_extracts(spark, "", csv_folder=str(tmp_path / "nowhere"))


@pytest.fixture
def history():
    def make_delivery(file_name, month, delivered, *lines):
        return make_extract_lines(file_name, [CSV_HEADER, *lines], month, delivered)

    return [
        make_delivery(
            "jan",
            1,
            2,
            make_csv_line(customer_id="left"),
            make_csv_line(customer_id="stays", tenure=1),
        ),
        make_delivery(
            "feb",
            2,
            3,
            make_csv_line(customer_id="stays", tenure=2),
            make_csv_line(customer_id=""),
        ),
        make_delivery(
            "feb-corrected",
            2,
            4,
            make_csv_line(customer_id="stays", tenure=3, gender=""),
        ),
        make_delivery("jan-late", 1, 5, make_csv_line(customer_id="stays", tenure=4)),
    ]


def test_merge_keeps_latest_record_regardless_of_merge_order(
    spark, data, tmp_path, output, history
):
    for delivery in history:
        data.add("extract_lines", delivery)
    full_merge_df = merge_extracts(spark, data.path, str(tmp_path / "at-once"))
    actual = collect_by_key(full_merge_df, "customer_id")
    assert set(actual) == {"left", "stays"}
    assert (actual["stays"].file_name, actual["stays"].gender) == (
        "feb-corrected",
        None,
    )
    quarantine_df = extracts.read_quarantined_lines(
        spark, str(tmp_path / "at-once" / "customers")
    )
    assert quarantine_df.select("file_name", "reason").collect() == [
        ("feb", "no_customer_id")
    ]

    for batch_id, delivery in enumerate(
        [history[2], history[0] + history[3], history[1] + history[2]]
    ):
        batch_data = DataFolder(tmp_path / f"turn-{batch_id}").add(
            "extract_lines", delivery
        )
        incremental_df = merge_extracts(spark, batch_data.path, output)
    assert_same_rows(collect_records(incremental_df), collect_records(full_merge_df))


def test_only_new_files_are_merged(spark, data, output, history):
    def merge_and_count_versions(*deliveries):
        merge_extracts(
            spark, data.add("extract_lines", sum(deliveries, [])).path, output
        )
        return len(list(Path(output).glob("*/version=*")))

    assert [
        merge_and_count_versions(*history[:2]),
        merge_and_count_versions(),
        merge_and_count_versions(history[2]),
    ] == [2, 2, 3]


def test_merged_table_can_be_scored(spark, data, small_dir, output, history):
    merge_extracts(spark, data.add("extract_lines", history[0]).path, output)
    scores_df = score_subscribers(spark, f"{output}/customers", model_dir=small_dir)
    assert set(collect_by_key(scores_df, "customer_id")) == {"left", "stays"}


def test_interrupted_merge_preserves_previous_table(
    spark, data, output, history, monkeypatch
):
    rows_before = collect_records(
        merge_extracts(spark, data.add("extract_lines", history[0]).path, output)
    )
    original_write_table = extracts.write_table

    def fail_after_write(df, path, **options):
        written_df = original_write_table(df, path, **options)
        if (
            path.startswith(output)
            and not written_df.filter("file_name = 'feb'").isEmpty()
        ):
            raise InterruptedError
        return written_df

    monkeypatch.setattr(extracts, "write_table", fail_after_write)
    with pytest.raises(InterruptedError):
        merge_extracts(spark, data.add("extract_lines", history[1]).path, output)
    published_df = read_table_with_inferred_schema(
        spark, f"{output}/customers", "subscribers"
    )
    assert_same_rows(
        collect_records(published_df.drop("delivered_at", "line_id")), rows_before
    )
