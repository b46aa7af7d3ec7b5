"""Publish and load drift baselines, including high-cardinality categorical features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast import files
from holdfast.errors import DataError, MissingInputError
from holdfast.execution import materialize
from holdfast.functions.numbers import finite_or_null
from holdfast.functions.statistics import Bin
from holdfast.operators.baseline import SUMMARY_STATISTICS, Baseline
from holdfast.operators.ordering import numbered
from holdfast.schema import FEATURES, CONTINUOUS_FEATURES
from holdfast.sources.sinks import write_ordered_text_file
from holdfast.sources.tables import SCHEMAS, read_table, get_table_path
from holdfast.sources.versions import resolve_current_folder

BASELINE_FILE_NAME = "drift_baseline.json"

# Features with more categories than this are split across multiple rows of the stored table.
CATEGORIES_PER_ROW = 10_000
# Lists up to this size are inlined as expressions. Larger ones stay DataFrames and are joined.
SHORT_LIST_BYTES = 64 * 1024


def publish_baseline(distributions: DataFrame, folder: str) -> None:
    """Write materialized feature distributions as a JSON file and the ``drift_baseline`` table."""
    is_continuous = f"feature IN {CONTINUOUS_FEATURES}"
    count_fields = "row_count, round(proportion, 4) AS proportion"
    edge_fields = (
        "round(lower_edge, 3) AS lower_edge, round(upper_edge, 3) AS upper_edge"
    )
    bucket_structs = distributions.selectExpr(
        f"struct(feature, if({is_continuous}, 'numeric', 'categorical') AS feature_type, "
        f"{', '.join(SUMMARY_STATISTICS)}) AS header",
        f"if({is_continuous}, struct({edge_fields}, {count_fields}), NULL) AS bin",
        f"if({is_continuous}, NULL, struct(bucket_name AS category, {count_fields})) AS category",
        f"if({is_continuous}, 0, -row_count) AS rarity",
        "feature",
        "bucket_name",
    )
    buckets = numbered(bucket_structs, ["feature"], ["rarity", "bucket_name"])
    row_counts = dict(distributions.groupBy("feature").sum("row_count").collect())
    _write_baseline_json(buckets, row_counts, f"{folder}/{BASELINE_FILE_NAME}")

    def build_array_sql(column: str) -> str:
        sorted_array = f"sort_array(collect_list(struct(position, {column}))).{column}"
        return f"if(count({column}) > 0, {sorted_array}, NULL)"

    chunks = buckets.groupBy(
        "header", F.expr(f"(position - 1) div {CATEGORIES_PER_ROW}")
    ).agg(
        F.expr(f"{build_array_sql('bin')} AS bins"),
        F.expr(f"{build_array_sql('category')} AS categories"),
    )
    baseline_df = chunks.select("header.*", "bins", "categories")
    baseline_df.write.parquet(get_table_path(folder, "drift_baseline"))


def _write_baseline_json(
    buckets: DataFrame, row_counts: dict[str, int], path: str
) -> None:
    """Write one line per bucket; a feature's first and last lines open and close its object."""
    opening = """concat(
        '  ', rtrim('}', to_json(header)), if(bin IS NULL, ',"categories"', ',"bins"'), ':[\\n')"""
    closing = f"if(feature = '{max(row_counts, default='')}', '\\n  ]}}', '\\n  ]}},')"
    line_sql = f"""concat(
        if(position = 1, {opening}, ''), '    ', coalesce(to_json(bin), to_json(category)),
        if(position = group_rows, {closing}, ','))"""
    # Every row has a total, so the largest per-feature count equals the table's row count.
    head = f'{{"total_rows":{max(row_counts.values(), default=0)},"features":[\n'
    lines = buckets.withColumn("line", F.expr(line_sql))
    write_ordered_text_file(lines, ["feature", "position"], path, head, tail="]}\n")


def read_baseline_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a published JSON baseline with the schema of the ``drift_baseline`` table."""
    reader = spark.read.schema(f"features array<struct<{SCHEMAS['drift_baseline']}>>")
    path = files.require_path(spark, path, "the drift baseline document")
    return reader.json(path, multiLine=True, mode="FAILFAST").select(
        F.inline("features")
    )


def load_baseline(spark: SparkSession, location: str) -> Baseline:
    """Load a baseline from JSON, or from ``drift_baseline`` in a folder or its latest version."""
    if location.endswith(".json"):
        baseline_df = read_baseline_json(spark, location)
    else:
        baseline_df = read_table(
            spark, resolve_current_folder(spark, location), "drift_baseline"
        )
    baseline_df = baseline_df.filter(f"feature IN {FEATURES}")
    is_short = f"octet_length(string(struct(bins, categories))) <= {SHORT_LIST_BYTES}"
    features = baseline_df.groupBy("feature").agg(
        F.min(finite_or_null(F.col("min_value"))).alias("min_value"),
        F.max(finite_or_null(F.col("max_value"))).alias("max_value"),
        *[
            F.expr(f"first(if({is_short}, {col}, NULL)) AS {col}")
            for col in ("bins", "categories")
        ],
        F.expr(f"count(*) = 1 AND every({is_short}) AS is_short"),
    )
    if not (rows := features.collect()):
        raise MissingInputError(
            f"The drift baseline at {location} describes no feature."
        )

    ranges = {}
    bins = {}
    categories = {}
    category_dfs = {}
    for row in rows:
        if row.feature in CONTINUOUS_FEATURES:
            if not row.is_short:
                raise DataError(f"The bins of {row.feature} are not one short list.")
            ranges[row.feature] = (row.min_value, row.max_value)
            bin_rows = filter(None, row.bins or ())
            bins[row.feature] = [
                Bin(b.lower_edge, b.upper_edge, b.proportion) for b in bin_rows
            ]
        elif row.is_short:
            counts = categories[row.feature] = {}
            for value, count, _ in filter(None, row.categories or ()):
                if value is not None:
                    counts[value] = counts.get(value, 0) + (count or 0)
        else:
            category_dfs[row.feature] = _aggregate_baseline_counts(
                baseline_df.filter(F.col("feature") == row.feature)
            )
    return Baseline(ranges, bins, categories, category_dfs)


def _aggregate_baseline_counts(baseline_df: DataFrame) -> DataFrame:
    categories = baseline_df.select("feature", F.inline("categories")).dropna(
        subset="category"
    )
    grouped = categories.groupBy("feature", F.col("category").alias("value"))
    return materialize(grouped.agg(F.expr("coalesce(sum(row_count), 0) AS trained")))
