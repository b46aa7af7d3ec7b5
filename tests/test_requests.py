"""Tests for request parsing against Python's JSON parser. The malformed bodies are synthetic."""

import json
import math
import random
import re

import pytest

from holdfast.operators.requests import validate_request_bodies, parse_request_features
from holdfast.schema import FEATURES, INTEGER_RANGES, CONTINUOUS_FEATURES
from tests.builders import body, make_df, request
from tests.comparing import collect_by_key

FIELDS = ("customer_id", *FEATURES)
EDGE_CASE_VALUES = [
    None,
    True,
    0,
    1,
    -1,
    121,
    14.0,
    2.5,
    10**30,
    "",
    " ",
    "9",
    " 1e2 ",
    "a:b",
    [1],
    {},
]


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        payload = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return payload if isinstance(payload, dict) else None


def expected_validation_error(name, value):
    if name in INTEGER_RANGES:
        if type(value) is not int:
            return "wrong_type"
        return None if 0 <= value <= INTEGER_RANGES[name][1] else "out_of_range"
    if name in CONTINUOUS_FEATURES:
        is_number = type(value) in (int, float) and math.isfinite(value)
        return (
            None
            if is_number or (name, value) == ("total_charges", None)
            else "wrong_type"
        )
    if name in FIELDS:
        return None if isinstance(value, str) else "wrong_type"
    return "extra"


def expected_problems(text):
    payload = parse_json_object(text)
    if payload is None:
        return {"$": "not_object"}
    missing_fields = dict.fromkeys(set(FIELDS) - {"total_charges", *payload}, "absent")
    field_errors = {
        name: expected_validation_error(name, value) for name, value in payload.items()
    }
    return missing_fields | {
        name: error for name, error in field_errors.items() if error
    }


def expected_readings(text):
    payload = parse_json_object(text)
    if payload is None or not set(payload) & set(FEATURES):
        return None
    feature_values = dict.fromkeys(FEATURES)
    for name in FEATURES:
        if (value := payload.get(name)) is None:
            continue
        value_str = (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
        if name in CONTINUOUS_FEATURES and not re.fullmatch(
            r" *[-+]?[\d.]+(e[-+]?\d+)? *", value_str
        ):
            return None
        feature_values[name] = (
            float(value_str) if name in CONTINUOUS_FEATURES else value_str
        )
    return feature_values


@pytest.fixture(scope="module")
def requests():
    valid_body, rng = body(), random.Random(3)
    bodies = [
        None,
        "",
        "null",
        "7",
        "{}",
        f"[{valid_body}]",
        valid_body[:-9],
        valid_body.replace('"', "'"),
    ]
    bodies += [
        f"{valid_body}{suffix}" for suffix in (" junk", "{}", ",{}", ",{}]", " \n")
    ]
    bodies += [
        f'{valid_body[:-1]},"tenure":{value}}}'
        for value in ("5", "null", "1e1", "007", '"x"')
    ]
    bodies += [
        f'{valid_body[:-1]},"total_charges":{value}}}'
        for value in ("1e999", "NaN", "1E2")
    ]
    bodies += [
        f'{{"tenure":"x",{valid_body[1:]}',
        valid_body.replace('"gender"', '"g\\u0065nder"'),
    ]
    bodies += [
        '{"gender":null}',
        '{"Tenure":1}',
        '{"_seal":1}',
        json.dumps(parse_json_object(valid_body), indent=2),
    ]
    bodies += [body(without=[name], note=1) for name in FIELDS] + [
        body(["total_charges"])
    ]
    bodies += [body(**{name: value}) for name in FIELDS for value in EDGE_CASE_VALUES]
    for _ in range(600):
        pos = rng.randrange(len(valid_body))
        bodies.append(
            valid_body[:pos]
            + rng.choice(['"', ",", "}", "\\", "\t", ""])
            + valid_body[pos + 1 :]
        )
    return [request(text) for text in bodies]


def test_validation_errors_match_strict_reference_parser(spark, requests):
    actual = collect_by_key(
        validate_request_bodies(make_df(spark, "scoring_requests", requests)),
        "request_no",
    )
    for record in requests:
        text, row = record["request_body"], actual[record["request_no"]]
        assert sorted(map(tuple, row.problems)) == sorted(
            expected_problems(text).items()
        ), text
        payload = {} if row.problems else parse_json_object(text)
        assert [row[n] for n in FIELDS] == pytest.approx(
            [payload.get(n) for n in FIELDS]
        ), text


def test_nested_duplicate_key_invalidates_only_its_field(spark):
    duplicate_key_json = '{"a":1,"a":[{"b":2,"b":3}]}'
    valid_body = body(customer_id='{"a:\\', total_charges=None)
    bodies = [
        valid_body.replace('"Female"', duplicate_key_json),
        f'{{"gender":{duplicate_key_json},{valid_body[1:]}',
    ]
    bodies += [
        f'{{"gender":{duplicate_key_json},"tenure":"gender"}}',
        f'{{"gender":{duplicate_key_json}}} junk',
    ]
    edge_case_bodies = [
        body(**{name: value})
        for name in ("gender", *CONTINUOUS_FEATURES)
        for value in EDGE_CASE_VALUES
    ]
    bodies += [
        f'{{"tenure":{duplicate_key_json},{text[1:]}' for text in edge_case_bodies
    ]
    validated_df = validate_request_bodies(
        make_df(spark, "scoring_requests", map(request, bodies))
    )
    actual = validated_df.orderBy("request_no").collect()
    assert [dict(row.problems) for row in actual] == list(
        map(expected_problems, bodies)
    )
    assert (dict(actual[0].problems), actual[1].customer_id) == (
        {"gender": "wrong_type"},
        '{"a:\\',
    )


@pytest.mark.parametrize(
    "features", [FEATURES, CONTINUOUS_FEATURES], ids=["all", "measures"]
)
def test_parsed_features_match_lenient_reference_parser(spark, requests, features):
    parsed_df = parse_request_features(
        make_df(spark, "scoring_requests", requests), features
    )
    actual = collect_by_key(parsed_df, "request_no")
    for record in requests:
        text, row = record["request_body"], actual.get(record["request_no"])
        expected = expected_readings(text)
        assert (row is None) == (expected is None), text
        assert row is None or all(
            row[name] == expected[name] for name in features
        ), text
