"""Edge-case tests for column expressions."""

import csv
import io
import math
import random
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.execution import create_small_dataframe
from holdfast.functions import grades, numbers, statistics, times
from holdfast.functions.csv_text import parse_csv_fields
from holdfast.functions.literals import sql_double, sql_isin, sql_text
from holdfast.functions.statistics import Bin


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression for each given value of column ``x``."""

    def evaluate(expression, data_type, values):
        df = create_small_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate


def test_parse_number_accepts_only_finite_decimals(apply):
    valid = {
        "-12": -12.0,
        "+0.5": 0.5,
        ".5": 0.5,
        "5.": 5.0,
        "1.2e3": 1200.0,
        " 7 ": 7.0,
    }
    invalid = [
        "",
        " ",
        ".",
        "1,204.50",
        "NaN",
        "inf",
        "1d",
        "0x1p3",
        "1e999",
        "5\n",
        "\t5",
        "٣",
        None,
    ]
    actual = apply(numbers.parse_number(F.col("x")), "string", [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_integer_rejects_spaces_fractions_and_int64_overflow(apply):
    strings = ["+7", "-0", "007", str(2**63 - 1), str(2**63), " 7", "7.0", ""]
    actual = apply(numbers.parse_integer(F.col("x")), "string", strings)
    assert actual == [7, 0, 7, 2**63 - 1, None, None, None, None]


@pytest.mark.parametrize("upper_closed", [True, False])
def test_bin_index_handles_boundary_values(apply, upper_closed):
    edges = [step * 0.1 for step in range(1, 10)]
    values = [math.nextafter(edge, toward) for edge in edges for toward in (0, edge, 1)]
    expected = np.searchsorted(
        edges, values, "left" if upper_closed else "right"
    ).tolist()
    bin_expr = numbers.bin_index("x", edges, upper_closed=upper_closed)
    assert apply(bin_expr, "double", [*values, None]) == [*expected, None]


def test_literals_round_trip_through_sql_parser(spark):
    strings = ["it's", 'say "hi"', "back\\slash", "${env:HOME}", "", "é\n"]
    doubles = [0.1 + 0.2, -1e-300, 5e-324, math.inf, None]
    row = (
        spark.range(1)
        .selectExpr(*map(sql_text, strings), *map(sql_double, doubles))
        .first()
    )
    assert list(row) == strings + doubles


def test_sql_isin_with_empty_list_returns_false_and_propagates_null(apply):
    assert apply(F.expr(sql_isin("x", [])), "string", ["a", None]) == [False, None]


def test_calendar_periods_are_in_utc(apply):
    sunday_night = datetime(2025, 3, 9, 23, 59, 59, 999999, tzinfo=UTC)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC)
    periods = F.array(times.utc_day("x"), times.utc_week("x"), times.utc_month("x"))
    assert apply(periods, "timestamp", [sunday_night, before_epoch]) == [
        [date(2025, 3, 9), date(2025, 3, 3), date(2025, 3, 1)],
        [date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)],
    ]


def test_ceil_seconds_rounds_up_only_past_interval_boundary(apply):
    timestamps = [
        datetime(1970, 1, 1, 0, 0, 15, micros, tzinfo=UTC) for micros in (0, 1)
    ]
    assert apply(times.ceil_seconds("x", 15), "timestamp", timestamps) == [15, 30]


def test_formats_epoch_millis_as_utc_without_fractional_seconds(apply):
    actual = apply(
        times.format_utc_timestamp("x"), "bigint", [1738343109999, -1, 2**63 - 1, None]
    )
    assert actual == ["2025-01-31 17:05:09", "1969-12-31 23:59:59", None, None]


def test_parse_csv_fields_round_trips_csv_writer_output(apply):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('a ,"é\\', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(300)
    ]
    rows.append(['"x",' * 50_000, "end"])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    assert (
        apply(parse_csv_fields(F.col("x")), "string", buffer.getvalue().splitlines())
        == rows
    )


def test_parse_csv_fields_returns_null_for_malformed_quoting(apply):
    lines = ['a,"cut', 'a,b"c', '"a"b,c', ' "a",b']
    assert apply(parse_csv_fields(F.col("x")), "string", lines) == [None] * len(lines)


def test_risk_band_and_drift_status_lower_bounds_are_inclusive(apply):
    bands = apply(grades.risk_band("x"), "double", [0.29, 0.30, 0.59, 0.60])
    assert bands == ["Low", "Medium", "Medium", "High"]
    statuses = apply(
        grades.drift_status("x"), "double", [0.09994, 0.09996, 0.2499, 0.25]
    )
    assert statuses == ["stable", "moderate", "moderate", "significant"]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([5.0, 5.0, 15.0, 15.0], 0.0),
        ([10.0], 2 * 0.5 * math.log(2)),
        ([5.0, 99.0], (1e-6 - 0.5) * math.log(1e-6 / 0.5)),
        ([None], None),
    ],
    ids=["as trained", "on a shared edge", "outside all bins", "no values"],
)
def test_population_stability_index(apply, values, expected):
    psi_expr = statistics.population_stability_index(
        "x", [Bin(0, 10, 0.5), Bin(10, 20, 0.5)]
    )
    assert apply(psi_expr, "double", values) == [pytest.approx(expected)]


def test_p_values_at_published_critical_values(spark, apply):
    critical_values = [(3.841459, 1), (5.991465, 2), (11.070498, 5), (124.342113, 100)]
    df = create_small_dataframe(
        spark, [*critical_values, (0.0, 0)], "x double, degrees int"
    )
    p_values = [
        p for (p,) in df.select(statistics.chi_square_p_value("x", "degrees")).collect()
    ]
    assert p_values == pytest.approx([0.05, 0.05, 0.05, 0.05, 1.0], rel=1e-5)

    p_values = apply(
        statistics.kolmogorov_p_value(F.col("x")),
        "double",
        [0.0, 0.11, 1.358099, 1.627624],
    )
    assert p_values == pytest.approx([1.0, 1.0, 0.05, 0.01], rel=1e-5)
