"""Churn class balancing by synthetic minority oversampling (SMOTE; Chawla et al., 2002)."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import DataError
from holdfast.functions.draws import seeded_randint, seeded_uniform
from holdfast.operators.encoding import Encoding
from holdfast.operators.neighbors import DEFAULT_NEIGHBORS, find_nearest_neighbors
from holdfast.operators.vocabulary import Vocabulary
from holdfast.policy import SEED


class _MinorityClass(NamedTuple):
    """A subset's minority class (churners on a tie). ``lacking`` is its row count deficit."""

    label: str
    size: int
    lacking: int


def _find_minority_classes(
    customers: DataFrame, encoding: Encoding
) -> list[_MinorityClass]:
    count_exprs = [
        f"array(count_if(({subset}) AND churn = 'Yes'), count_if(({subset}) AND churn = 'No'))"
        for subset in encoding.subsets
    ]
    return [
        _MinorityClass(
            "Yes" if churned <= retained else "No",
            min(churned, retained),
            abs(churned - retained),
        )
        for churned, retained in customers.selectExpr(*count_exprs).first()
    ]


def find_minority_neighbors(
    customers: DataFrame, encoding: Encoding, k: int = DEFAULT_NEIGHBORS
) -> DataFrame:
    """Find the ``k`` nearest neighbors within the minority class. Requires a unique ``row_no``."""
    ((label, size, _),) = _find_minority_classes(customers, encoding)
    minority = customers.filter(F.col("churn") == label)
    ids = minority.select("row_no", "customer_id").hint("merge")
    return (
        find_nearest_neighbors(
            encoding.points(minority, "row_no"), encoding.vocabulary, size, k
        )
        .join(ids, "row_no")
        .selectExpr("customer_id", "posexplode(nearest) AS (place, neighbor)")
        .selectExpr("customer_id", "place + 1 AS neighbor_rank", "neighbor.*")
        .join(ids.toDF("neighbor_no", "neighbor_id"), "neighbor_no")
        .select("customer_id", "neighbor_rank", "neighbor_id", "distance")
    )


def as_original_samples(points: DataFrame) -> DataFrame:
    """Convert points with ``customer_id`` and ``churn`` to the :func:`oversample` output schema."""
    return points.selectExpr(
        "set_no",
        "false AS is_synthetic",
        "churn",
        "customer_id AS base_id",
        "string(NULL) AS neighbor_id",
        "double(NULL) AS gap",
        "numbers",
        "codes",
        "codes AS neighbor_codes",
    )


def oversample(
    customers: DataFrame,
    encoding: Encoding,
    seed: int = SEED,
    k: int = DEFAULT_NEIGHBORS,
) -> DataFrame:
    """Return each subset's points plus enough synthetic minority points to balance its classes.

    A synthetic point is interpolated at a random ``gap`` between a minority base point and one of
    its ``k`` nearest neighbors in the subset. Its one-hot indicators interpolate the base ``codes``
    and the ``neighbor_codes`` by the same gap. Sample counts per base point differ by at most one,
    with the remainder spread evenly over similar customers. Requires a unique ``row_no``.
    """
    if k < 1:
        raise DataError("Balancing needs at least one neighbour.")
    points = encoding.points(customers, "row_no", "customer_id", "churn")
    minority_classes = _find_minority_classes(customers, encoding)
    eligible_sizes = {
        set_no: c.size
        for set_no, c in enumerate(minority_classes)
        if c.size > 1 and c.lacking
    }
    if not eligible_sizes:
        return as_original_samples(points)

    label, size, deficit = (
        F.lit(list(values))[F.col("set_no")] for values in zip(*minority_classes)
    )
    minority = points.filter(
        F.col("set_no").isin(*eligible_sizes) & (F.col("churn") == label)
    )
    # Avoid a broadcast join: encoded points are far larger than Spark's file-based size estimate.
    lookup = minority.select("set_no", "row_no", F.struct("*").alias("point")).hint(
        "merge"
    )
    draw_offset, last_draw_no = (
        F.call_function("div", count.cast("decimal(19, 0)") * deficit, size)
        for count in (F.col("position") - 1, F.col("position"))
    )
    sampled_neighbor = F.get(
        "nearest", seeded_randint(F.size("nearest"), seed, "neighbor", "draw_no")
    )
    interpolation_sql = "(here, there) -> here + gap * (there - here)"
    synthetic = (
        find_nearest_neighbors(
            minority, encoding.vocabulary, max(eligible_sizes.values()), k
        )
        .filter(last_draw_no > draw_offset)
        .join(lookup.toDF("set_no", "row_no", "base"), ["set_no", "row_no"])
        .withColumn("draw_no", F.explode(F.sequence(draw_offset + 1, last_draw_no)))
        .withColumn("neighbor_no", sampled_neighbor["neighbor_no"])
        .withColumn("gap", seeded_uniform(seed, "gap", "draw_no"))
        .join(
            lookup.toDF("set_no", "neighbor_no", "neighbor"), ["set_no", "neighbor_no"]
        )
        .selectExpr(
            "set_no",
            "true AS is_synthetic",
            "base.churn",
            "base.customer_id AS base_id",
            "neighbor.customer_id AS neighbor_id",
            "gap",
            f"zip_with(base.numbers, neighbor.numbers, {interpolation_sql}) AS numbers",
            "base.codes",
            "neighbor.codes AS neighbor_codes",
        )
    )
    return as_original_samples(points).unionByName(synthetic)


def feature_vector(vocabulary: Vocabulary) -> Column:
    """Build the full feature vector from :func:`oversample` output for an encoding of all rows."""

    def interpolate_indicator(index: int, code: int | str) -> str:
        base, neighbor = (
            f"double({name}[{index}] = {code})" for name in ("codes", "neighbor_codes")
        )
        return f"{base} + coalesce(gap, 0D) * ({neighbor} - {base})"

    return F.concat("numbers", vocabulary.indicators(interpolate_indicator))
