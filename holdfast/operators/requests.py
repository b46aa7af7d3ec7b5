"""Parse and validate the JSON bodies of prediction requests, in batch or streaming mode.

Validation for scoring is strict and does no type coercion. Parsing for monitoring is lenient,
because monitoring needs to see the invalid values that clients send.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import with_columns_evaluated_once
from holdfast.functions.json_text import parse_json_fields, parse_json_variant_fields
from holdfast.functions.numbers import is_integer, parse_number
from holdfast.functions.rules import sql_out_of_range
from holdfast.schema import (
    FEATURES,
    INTEGER_RANGES,
    CONTINUOUS_FEATURES,
    STRING_FEATURES,
)

_FIELD_TYPES = {
    **dict.fromkeys(("customer_id", *STRING_FEATURES), "string"),
    **dict.fromkeys(INTEGER_RANGES, "bigint"),
    "monthly_charges": "double",
    "total_charges": "double",
}
_OPTIONAL_FIELD = "total_charges"


def parse_request_features(
    requests: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return parseable requests with the body replaced by a column for each of ``features``.

    A body is parseable if it is a JSON object with at least one feature key and every continuous
    feature is null, a number or a numeric string. Continuous features are always included, as
    doubles; other features are returned as strings.
    """
    body = F.col("request_body")
    names = list(dict.fromkeys([*features, *CONTINUOUS_FEATURES]))
    parsed_df = with_columns_evaluated_once(
        requests, body=parse_json_fields(body, names, "string")
    )
    has_value = F.expr(" OR ".join(f"body.{name} IS NOT NULL" for name in names))
    has_key = F.arrays_overlap(F.json_object_keys(body), F.lit(list(FEATURES)))
    features_df = parsed_df.filter(F.isnotnull("body") & (has_value | has_key)).drop(
        "request_body"
    )

    numeric_cols = {
        name: parse_number(F.col(f"body.{name}")) for name in CONTINUOUS_FEATURES
    }
    is_parseable = " AND ".join(
        f"(body.{name} IS NULL OR {name} IS NOT NULL)" for name in CONTINUOUS_FEATURES
    )
    string_cols = [f"body.{name}" for name in names if name not in CONTINUOUS_FEATURES]
    return (
        with_columns_evaluated_once(features_df, **numeric_cols)
        .filter(is_parseable)
        .select("*", *string_cols)
        .drop("body")
    )


def validate_request_bodies(requests: DataFrame) -> DataFrame:
    """Add ``problems``, an array of validation errors, each with a field name and an error code.

    For valid requests, ``customer_id`` and the features are also populated as typed columns.
    """
    body = F.col("request_body")
    expected_keys = F.lit(list(_FIELD_TYPES))
    parsed_df = with_columns_evaluated_once(
        requests, body=parse_json_variant_fields(body, _FIELD_TYPES)
    )
    # Extract ``keys`` only for bodies that fail fast-path validation.
    parsed_df = with_columns_evaluated_once(
        parsed_df, keys=F.when(~_passes_fast_validation(), F.json_object_keys(body))
    )

    field_results = F.arrays_zip(
        expected_keys.alias("field_name"),
        F.array(*map(_validate_field, _FIELD_TYPES)).alias("problem"),
    )
    field_errors = F.filter(field_results, lambda result: result["problem"].isNotNull())
    extra_key_errors = F.transform(
        F.array_except("keys", expected_keys),
        lambda key: _build_field_error(key, "extra"),
    )
    errors = (
        F.when(F.isnull("body"), F.array(_build_field_error(F.lit("$"), "not_object")))
        .when(F.isnull("keys"), F.array())
        .otherwise(F.concat(field_errors, extra_key_errors))
    )
    return with_columns_evaluated_once(parsed_df, problems=errors).selectExpr(
        *requests.columns,
        "problems",
        *[
            f"if(size(problems) = 0, {_sql_value(name)}, NULL) AS {name}"
            for name in _FIELD_TYPES
        ],
    )


def _sql_value(name: str) -> str:
    return f"try_cast(body.{name} AS {_FIELD_TYPES[name]})"


def _sql_has_expected_type(name: str) -> str:
    actual_type = f"schema_of_variant(body.{name})"
    if _FIELD_TYPES[name] != "double":
        return f"{actual_type} = '{_FIELD_TYPES[name].upper()}'"
    is_number = f"{actual_type} NOT IN ('STRING', 'BOOLEAN') AND abs({_sql_value(name)}) < double('inf')"
    return (
        f"({is_number} OR is_variant_null(body.{name}))"
        if name == _OPTIONAL_FIELD
        else is_number
    )


def _passes_fast_validation() -> Column:
    """Build a fast-path check that avoids a second parse for nearly all valid bodies.

    Every key needs a colon, so a body with one colon per expected field has no extra keys.
    """
    colon_count = (
        "octet_length(request_body) - octet_length(replace(request_body, ':'))"
    )
    checks = [
        *[
            _sql_has_expected_type(name)
            for name in _FIELD_TYPES
            if name != _OPTIONAL_FIELD
        ],
        *[f"NOT {sql_out_of_range(name, _sql_value(name))}" for name in INTEGER_RANGES],
        f"{colon_count} = {len(_FIELD_TYPES) - 1} + int({_sql_has_expected_type(_OPTIONAL_FIELD)} IS TRUE)",
    ]
    return F.expr(f"({' AND '.join(checks)}) IS TRUE")


def _build_field_error(field_name: Column, error_code: str) -> Column:
    return F.struct(field_name.alias("field_name"), F.lit(error_code).alias("problem"))


def _validate_field(name: str) -> Column:
    """Return the error code for one field of a parsed body, or null if the field is valid."""
    is_absent = F.expr(f"NOT array_contains(keys, '{name}')")
    error_code = F.when(is_absent, None if name == _OPTIONAL_FIELD else "absent")
    if name not in INTEGER_RANGES:
        return error_code.otherwise(
            F.expr(f"if({_sql_has_expected_type(name)}, NULL, 'wrong_type')")
        )

    range_error = F.expr(
        f"if({sql_out_of_range(name, _sql_value(name))}, 'out_of_range', NULL)"
    )
    # Variants store integers beyond 64 bits like fractional numbers; only the raw text differs.
    raw_value = parse_json_fields(F.col("request_body"), [name], "string")[name]
    overflows_bigint = F.expr(
        f"schema_of_variant(body.{name}) != 'STRING'"
    ) & is_integer(raw_value)
    return (
        error_code.when(F.expr(_sql_has_expected_type(name)), range_error)
        .when(overflows_bigint, "out_of_range")
        .otherwise("wrong_type")
    )
