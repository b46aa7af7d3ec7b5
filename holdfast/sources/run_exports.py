"""Export and import the registry as a wide CSV with ``param.NAME`` and ``metric.NAME`` columns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast import files
from holdfast.errors import DataError
from holdfast.execution import materialize, create_small_dataframe
from holdfast.operators.joins import join_dimension
from holdfast.operators.ordering import numbered
from holdfast.operators.runs import RunTables
from holdfast.sources.sinks import CSV_OPTIONS

_RUN_COLUMNS = ("run_id", "experiment_name", "run_name", "start_time")
# The CSV parser needs maxColumns up front. An export stores its column list in this folder; if the
# list is missing, the limit falls back to _SPARE_COLUMNS.
_HEADER_DIR = "_titles"
_SPARE_COLUMNS = 20_480
# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def write_run_export(runs: DataFrame, entries: DataFrame, path: str) -> None:
    """Write run details, params and metrics as a folder of CSV files, each with a header.

    Any number of names is supported because they are never pivoted into Spark columns: each cell
    is prefixed with the commas needed to reach its position, then concatenated per run.
    """
    named_entries = entries.withColumn(
        "title", F.concat_ws(".", "entry_kind", "entry_name")
    )
    column_names = named_entries.select(
        F.expr("int(entry_kind = 'metric') AS is_metric"), "title"
    ).distinct()
    positions = materialize(
        numbered(column_names, [], ["is_metric", "title"]).select("title", "position")
    )

    def concat_cells(cell: Column) -> Column:
        cells = F.sort_array(F.collect_list(F.struct("position", cell.alias("cell"))))
        return F.array_join(cells["cell"], "")

    def repeat_commas(count: Column) -> Column:
        return F.repeat(F.lit(","), count.cast("int"))

    prev_position = F.lag("position", 1, 0).over(
        Window.partitionBy("run_id").orderBy("position")
    )
    value = _quote_csv_field(
        F.coalesce("param_value", F.col("metric_value").cast("string"))
    )
    run_cells = (
        join_dimension(named_entries, positions, "title", spread_by="run_id")
        .withColumn(
            "cell", F.concat(repeat_commas(F.col("position") - prev_position), value)
        )
        .groupBy("run_id")
        .agg(
            concat_cells(F.col("cell")).alias("cells"), F.max("position").alias("last")
        )
    )
    line = F.concat_ws(
        "",
        F.concat_ws(",", *(_quote_csv_field(F.col(name)) for name in _RUN_COLUMNS)),
        "cells",
        repeat_commas(positions.count() - F.coalesce("last", F.lit(0))),
    )
    header_cells = concat_cells(F.concat(F.lit(","), _quote_csv_field(F.col("title"))))
    header = positions.agg(
        F.concat(F.lit(",".join(_RUN_COLUMNS)), header_cells)
    ).scalar()
    is_first_in_partition = F.monotonically_increasing_id() % 2**_ROW_BITS == 0
    export_df = runs.join(run_cells, "run_id", "left")
    export_df.select(
        F.concat_ws("\n", F.when(is_first_in_partition, header), line)
    ).write.text(path)
    positions.write.parquet(f"{path}/{_HEADER_DIR}/list")


def _quote_csv_field(text: Column) -> Column:
    """Quote a CSV field if needed. Empty strings are quoted to distinguish them from nulls."""
    escaped = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'\A\z|[",\r\n]'), escaped).otherwise(text)


def read_run_export(spark: SparkSession, path: str) -> RunTables:
    """Read an export as registry tables, with every run FINISHED and one value per metric."""
    header_path = (
        f"{files.require_path(spark, path, 'the exported runs')}/{_HEADER_DIR}/list"
    )
    column_count = (
        spark.read.parquet(header_path).count()
        if files.exists(spark, header_path)
        else 0
    )
    # Without a distinct nullValue, Spark also reads quoted empty strings as null.
    options = {
        "multiLine": True,
        "nullValue": "\0",
        "maxColumns": column_count + _SPARE_COLUMNS,
    }
    header = spark.read.options(**CSV_OPTIONS, **options).csv(path).first()
    if header is None or tuple(header[: len(_RUN_COLUMNS)]) != _RUN_COLUMNS:
        raise DataError(f"{path} is empty or is not an export of runs.")

    column_names = [f"cell_{i}" for i in range(len(header))]
    reader = spark.read.schema(", ".join(f"{name} string" for name in column_names))
    export_df = reader.options(**CSV_OPTIONS, **options).csv(path, header=True)
    run_cells = materialize(export_df.select(F.array("*").alias("cells")))
    values = run_cells.selectExpr(
        "cells[0] AS run_id", "posexplode(cells) AS (place, value)"
    ).dropna()
    positions = create_small_dataframe(
        spark, enumerate(header), "place int, title string"
    )
    entries = join_dimension(values, positions, "place", spread_by="run_id")

    def select_entries(kind: str, *exprs: str) -> DataFrame:
        matched_df = entries.filter(f"startswith(title, '{kind}.')")
        return matched_df.selectExpr(
            "run_id", f"substr(title, {len(kind) + 2}) AS {kind}_name", *exprs
        )

    runs = run_cells.selectExpr(
        *(f"cells[{i}] AS {name}" for i, name in enumerate(_RUN_COLUMNS))
    )
    metric_exprs = (
        "0L AS step_no",
        "try_cast(value AS double) AS metric_value",
        "0L AS logged_ms",
    )
    return RunTables(
        runs.withColumn("run_status", F.lit("FINISHED")),
        select_entries("param", "value AS param_value"),
        select_entries("metric", *metric_exprs),
    )
