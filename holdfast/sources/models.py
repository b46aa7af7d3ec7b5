"""Save and load models as the ``model_inputs`` and ``model_units`` tables."""

import logging
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from holdfast import files
from holdfast.errors import DataError, MissingInputError, reading
from holdfast.execution import run_concurrently
from holdfast.learning.model import (
    BATCH_NORM_FIELDS,
    UNIT_BYTES,
    WEIGHT_BYTES,
    ChurnModel,
    Layer,
)
from holdfast.operators.encoding import (
    INPUT_BYTES,
    Encoder,
    ModelInput,
    require_model_fits,
)
from holdfast.schema import FEATURES, STRING_FEATURES
from holdfast.sources.sinks import write_ordered_text_file, write_table
from holdfast.sources.tables import append_records, read_table, get_table_path
from holdfast.sources.versions import resolve_current_folder

_FEATURE_NAMES_FILE = "feature_names.json"

logger = logging.getLogger(__name__)


def save_encoder(spark: SparkSession, encoder: Encoder, folder: str) -> None:
    """Write ``model_inputs``, and the ordered input names as ``feature_names.json``."""
    inputs = [
        model_input.record(input_no)
        for input_no, model_input in enumerate(encoder.inputs)
    ]
    files.write_json(spark, f"{folder}/{_FEATURE_NAMES_FILE}", encoder.names)
    append_records(spark, folder, "model_inputs", inputs)


def save_inputs(inputs: DataFrame, folder: str) -> None:
    """Write the same outputs as :func:`save_encoder` from a DataFrame of any size."""
    saved_df = write_table(inputs, get_table_path(folder, "model_inputs"))
    line_sql = "concat(if(input_no = 0, '  ', ', '), to_json(CAST(input_name AS variant))) AS line"
    lines = saved_df.selectExpr("input_no", line_sql)
    write_ordered_text_file(
        lines, ["input_no"], f"{folder}/{_FEATURE_NAMES_FILE}", head="[\n", tail="]\n"
    )


def save_model(spark: SparkSession, model: ChurnModel, folder: str) -> None:
    """Write a model into a new folder, from which :func:`load_model` restores it exactly."""
    units = [
        (
            f"layer{layer_no}_unit{unit_no}",
            layer_no,
            unit_no,
            layer.weights[:, unit_no].tolist(),
            layer.bias[unit_no],
            (
                None
                if np.isnan(norm[0])
                else dict(zip(BATCH_NORM_FIELDS, norm, strict=True))
            ),
        )
        for layer_no, layer in enumerate(model.layers, start=1)
        for unit_no, norm in enumerate(layer.batch_norm.T)
    ]
    run_concurrently(
        spark,
        lambda: save_encoder(spark, model.encoder, folder),
        lambda: append_records(spark, folder, "model_units", units),
    )


def load_encoder(spark: SparkSession, location: str) -> Encoder:
    """Load the encoder from a folder or its latest version."""
    (inputs,) = _collect_model_tables(spark, location, "model_inputs")
    return _encoder(inputs)


def load_model(spark: SparkSession, location: str) -> ChurnModel:
    """Load the model from a folder or its latest version, validating its size and dimensions."""
    inputs, units = _collect_model_tables(
        spark, location, "model_inputs", "model_units"
    )
    encoder = _encoder(inputs)
    layer_key = attrgetter("layer_no")
    layers, width = [], len(encoder.inputs)
    for layer_no, layer_units in groupby(sorted(units, key=layer_key), layer_key):
        layers.append(_build_layer(layer_no, list(layer_units), width))
        width = len(layers[-1].bias)
    if width != 1:
        raise DataError(f"The model's last layer has {width} units instead of one.")
    return ChurnModel(encoder, tuple(layers))


def _collect_model_tables(
    spark: SparkSession, location: str, *table_names: str
) -> list[list[Row]]:
    """Collect the named model tables to the driver after checking the size limit."""
    folder = resolve_current_folder(spark, location)
    tables = {name: read_table(spark, folder, name) for name in table_names}
    row_bytes = {
        "model_inputs": F.expr("coalesce(octet_length(category), 0)") + INPUT_BYTES,
        "model_units": F.array_size("weights").cast("bigint") * WEIGHT_BYTES
        + UNIT_BYTES,
    }
    sizes = reduce(
        DataFrame.union, (tables[name].select(row_bytes[name]) for name in table_names)
    )
    with reading(f"the model at {folder}"):
        require_model_fits(sizes.toDF("size").agg(F.sum("size")).first()[0] or 0)
        table_rows = run_concurrently(
            spark, *(table.collect for table in tables.values())
        )
    for name, rows in zip(table_names, table_rows, strict=True):
        if not rows:
            raise MissingInputError(f"There is no model at {folder}: {name} is empty.")
    return table_rows


def _encoder(inputs: Sequence[Row]) -> Encoder:
    return Encoder(
        tuple(
            map(
                _build_model_input,
                _sort_and_validate_positions(inputs, "input_no", "inputs"),
            )
        )
    )


def _sort_and_validate_positions(
    rows: Sequence[Row], position_col: str, label: str
) -> list[Row]:
    rows = sorted(rows, key=attrgetter(position_col))
    if [row[position_col] for row in rows] != list(range(len(rows))):
        raise DataError(
            f"The model's {label} are not numbered from 0 without gaps or repeats."
        )
    return rows


def _build_model_input(row: Row) -> ModelInput:
    if row.feature not in FEATURES or not row.input_scale:
        raise DataError(
            f"The model input {row.input_name!r} has no known feature or no scale."
        )
    if row.category is None and row.feature in STRING_FEATURES:
        logger.warning(
            "The model input %r has no category; text counts as 0.", row.input_name
        )
    fill_value = row.input_fill or 0.0
    return ModelInput(
        row.feature, row.category, row.input_mean, row.input_scale, fill_value
    )


def _build_layer(layer_no: int, units: Sequence[Row], input_dim: int) -> Layer:
    units = _sort_and_validate_positions(units, "unit_no", f"units of layer {layer_no}")
    for unit in units:
        if len(unit.weights) != input_dim:
            mismatch = f"{len(unit.weights)} weights for {input_dim} inputs"
            raise DataError(
                f"The model's sizes do not fit: {unit.unit_name} has {mismatch}."
            )
        params = np.array(
            [*unit.weights, unit.bias, *(unit.batch_norm or ())], dtype=float
        )
        if not np.isfinite(params).all():
            raise DataError(f"The model's unit {unit.unit_name} has missing numbers.")
    nan_batch_norm = [np.nan] * len(BATCH_NORM_FIELDS)
    return Layer(
        np.column_stack([unit.weights for unit in units]),
        np.array([unit.bias for unit in units]),
        np.column_stack([list(unit.batch_norm or nan_batch_norm) for unit in units]),
    )
