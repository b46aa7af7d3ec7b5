"""Threshold-independent ranking metrics for churn scores."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.execution import materialize
from holdfast.functions.numbers import safe_divide
from holdfast.operators.ordering import numbered, compute_running_counts

# Campaign sizes (top-k cutoffs), as a customer count or a percentage of all scored customers.
TOP_COUNTS = (100, 250, 500)
TOP_PERCENTAGES = (5, 10, 20)

ESTIMATE_BINS = 4096
ESTIMATE_TOLERANCES = {"roc_auc": 0.002, "pr_auc": 0.01}


def count_classes_by_score(
    scores: DataFrame, by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Count ``churners`` and ``stayers`` per group and distinct ``score``.

    ``churners_through`` and ``stayers_through`` are cumulative counts at or above each score.
    ``extra_aggs`` are accumulated in the same way.
    """
    return compute_running_counts(
        scores.withColumn("descent", F.expr("0 - proba_churn")),
        by,
        "descent",
        churners=F.expr("count_if(true_churn = 1)"),
        stayers=F.expr("count_if(true_churn = 0)"),
        **extra_aggs,
    ).withColumn("score", F.expr("0 - descent"))


def has_both_classes() -> Column:
    """Check that a group has both classes, aggregating over :func:`count_classes_by_score`."""
    return F.expr("sum(churners) > 0 AND sum(stayers) > 0")


def _pair_fraction(pair_count_sql: str) -> Column:
    return F.expr(
        f"try_divide(sum({pair_count_sql}), double(sum(churners)) * sum(stayers))"
    )


def _mean_over_churners(value: str) -> Column:
    return F.when(
        has_both_classes(),
        F.expr(f"try_divide(sum(churners * {value}), sum(churners))"),
    )


def roc_area() -> Column:
    """Compute ROC AUC, aggregating over :func:`count_classes_by_score`.

    Ties count as half. The result is null for single-class groups.
    """
    return _pair_fraction("stayers * (churners_through - churners / 2)")


def average_precision() -> Column:
    """Compute average precision, aggregating over :func:`count_classes_by_score`.

    The result is null for single-class groups.
    """
    return _mean_over_churners(
        "try_divide(churners_through, churners_through + stayers_through)"
    )


def compute_auc_metrics(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ``roc_auc`` and ``pr_auc``; both are null for single-class groups."""
    return count_classes_by_score(scores, by).groupBy(*by).agg(*_build_auc_aggregates())


def _build_auc_aggregates() -> list[Column]:
    return [
        F.expr("sum(churners + stayers) AS row_count"),
        F.sum("churners").alias("churners"),
        roc_area().alias("roc_auc"),
        average_precision().alias("pr_auc"),
    ]


def estimate_auc_metrics(
    scores: DataFrame,
    by: Sequence[str],
    tolerances: Mapping[str, float] = ESTIMATE_TOLERANCES,
) -> DataFrame:
    """Approximate :func:`compute_auc_metrics` using a fixed-size histogram per group.

    Scores in the same bin are treated as ties. The histogram also bounds the resulting error,
    and groups whose bound exceeds ``tolerances`` fall back to the exact computation.
    """
    bins = scores.groupBy(
        *by, F.expr(f"floor(proba_churn * {ESTIMATE_BINS}) AS bin_no")
    ).agg(
        F.expr("count_if(true_churn = 1) AS churners"),
        F.expr("count_if(true_churn = 0) AS stayers"),
        F.expr("min(proba_churn) < max(proba_churn) AS is_mixed"),
    )
    window = Window.partitionBy(*by).orderBy(F.desc("bin_no"))
    running_counts = {
        f"{name}_through": F.sum(name).over(window) for name in ("churners", "stayers")
    }
    max_precision = (
        "try_divide(churners_through, churners_through + stayers_through - stayers)"
    )
    min_tp = "(churners_through - churners + 1)"
    min_precision = f"{min_tp} / ({min_tp} + stayers_through)"
    max_roc_error = _pair_fraction("if(is_mixed, stayers * (churners / 2), 0)")
    max_pr_error = _mean_over_churners(
        f"if(is_mixed, {max_precision} - {min_precision}, 0)"
    )
    exceeds_tolerance = (max_roc_error > tolerances["roc_auc"]) | (
        max_pr_error > tolerances["pr_auc"]
    )
    estimates = materialize(
        bins.withColumns(running_counts)
        .groupBy(*by)
        .agg(*_build_auc_aggregates(), exceeds_tolerance.alias("is_loose"))
    )
    fallback_groups = estimates.filter("is_loose").select(*by)
    accepted_estimates = estimates.filter("is_loose IS NOT TRUE").drop("is_loose")
    if fallback_groups.isEmpty():
        return accepted_estimates
    return accepted_estimates.unionByName(
        compute_auc_metrics(scores.join(fallback_groups, list(by), "semi"), by)
    )


def compute_curve_points(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute all ROC and precision-recall curve points, starting from zero predicted positives."""
    point = """struct(
        points_through AS point_no, score AS threshold,
        churners_through AS tp, stayers_through AS fp)"""
    origin = "struct(0L AS point_no, double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    return (
        count_classes_by_score(scores, by, points=F.lit(1))
        .selectExpr(
            *by,
            "churners_total",
            "stayers_total",
            f"inline(if(points_through = 1, array({origin}, {point}), array({point})))",
        )
        .selectExpr(
            *by,
            "point_no",
            "threshold",
            "tp",
            "fp",
            "try_divide(fp, stayers_total) AS false_positive_rate",
            "try_divide(tp, churners_total) AS true_positive_rate",
            "coalesce(try_divide(tp, tp + fp), 1D) AS precision_score",
        )
    )


def compute_top_k_metrics(
    scores: DataFrame,
    by: Sequence[str],
    tie_breaker: str,
    counts: Sequence[int] = TOP_COUNTS,
    percentages: Sequence[int] = TOP_PERCENTAGES,
) -> DataFrame:
    """Compute precision@k and recall@k for each campaign size.

    Ties are broken in ascending order of ``tie_breaker``, which must be a unique column.
    """
    cutoffs = {f"top_{count}": str(count) for count in counts}
    cutoffs |= {f"top_{pct}pct": f"group_rows * {pct} div 100" for pct in percentages}
    cutoff_structs = ", ".join(
        f"""struct(
            '{name}' AS cutoff_name,
            count_if(position <= {cutoff}) AS selected_rows,
            count_if(position <= {cutoff} AND true_churn = 1) AS churners_found)"""
        for name, cutoff in cutoffs.items()
    )
    projected_df = scores.selectExpr(
        *by, "0 - proba_churn AS descent", tie_breaker, "true_churn"
    )
    return (
        numbered(projected_df, by, ["descent", tie_breaker])
        .groupBy(*by)
        .agg(
            F.expr(f"array({cutoff_structs}) AS campaigns"),
            F.sum("true_churn").alias("churners"),
        )
        .select(*by, F.inline("campaigns"), "churners")
        .withColumn("precision_score", safe_divide("churners_found", "selected_rows"))
        .withColumn("recall_score", safe_divide("churners_found", "churners"))
        .drop("churners")
    )
