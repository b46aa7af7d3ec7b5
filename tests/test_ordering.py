"""Tests for ordering operators and salted joins against brute-force results on skewed data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.execution import create_small_dataframe
from holdfast.operators import ordering
from holdfast.operators.joins import salted_left_join
from holdfast.session import temporary_settings
from tests.comparing import collect_by_key


@pytest.fixture(scope="module")
def entries():
    rng = random.Random(2)
    return [
        (
            rng.choice(["hot", "hot", "a", "b", None]),
            rng.choice([0.5, rng.random()]),
            f"é{n}",
        )
        for n in range(2000)
    ] + [("single", -0.0, "")]


@pytest.fixture
def table(spark, entries):
    return create_small_dataframe(
        spark, entries, "key string, value double, name string"
    )


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_numbering_handles_empty_input(table):
    assert ordering.numbered(table.limit(0), ["key"], ["name"]).isEmpty()


def test_selects_first_and_last_row_per_key(table, entries):
    hot_key_rows = sorted(entry for entry in entries if entry[0] == "hot")
    for selector, expected in (
        (ordering.first_per_key, hot_key_rows[0]),
        (ordering.last_per_key, hot_key_rows[-1]),
    ):
        assert (
            tuple(
                collect_by_key(selector(table, ["key"], ["value", "name"]), "key")[
                    "hot"
                ]
            )
            == expected
        )


def test_salted_join_distributes_hot_and_null_keys_and_preserves_rows(
    spark, table, entries
):
    labels = {"hot": 1, "a": 2, "unused": 3}
    dimension_df = create_small_dataframe(
        spark, [*labels.items(), (None, 4)], "key string, label int"
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, shuffle_join_conf):
        joined_df = salted_left_join(table, dimension_df, "key", spread_by="name")
        assert (
            largest_partition_fraction(joined_df.filter("label IS DISTINCT FROM 0"))
            < 0.2
        )
        actual = {
            name: row.label for name, row in collect_by_key(joined_df, "name").items()
        }
    assert actual == {name: labels.get(key) for key, _, name in entries}
