"""Mix sources to target weights using only built-in Spark functions.

A source whose target exceeds its size is first included in full, once per complete epoch. Its
remaining budget is filled by weighted sampling without replacement (Efraimidis and Spirakis,
2006): each document gets an exponentially distributed key divided by its quality, and documents
are selected in ascending key order until their cumulative size reaches the remaining budget.

No task sorts an entire source. Keys are bucketed into equal-width ranges on a log scale, so a
range's expected size is at most one partition's share of the source, regardless of the qualities.
Each range's running total is offset by the total of the preceding ranges. Duplicate rows get the
same key, so they are aggregated before the first shuffle and sorted as a single row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.execution import materialize, stage
from holdfast.functions.draws import seeded_uniform
from holdfast.llm.corpus import (
    WHITESPACE_CHARS,
    document_key,
    apply_copy_counts,
    replicate_rows,
    text_or_empty,
)
from holdfast.operators.ordering import with_running_aggregates, numbered
from holdfast.policy import SEED
from holdfast.session import get_shuffle_partitions

Weights = Mapping[str | None, float] | Sequence[float]

_MIN_QUALITY = 1e-9


def word_count() -> Column:
    """Count the words in a document's text."""
    return F.regexp_count(text_or_empty(), F.lit(f"[^{WHITESPACE_CHARS}]+"))


def prose_quality() -> Column:
    """Return a quality weight from 0 to 1: the squared fraction of letter and whitespace bytes."""
    non_prose_bytes = F.octet_length(
        F.regexp_replace(text_or_empty(), r"[a-z \p{L}\p{M}\s]+", "")
    )
    return F.pow(1 - F.try_divide(non_prose_bytes, F.octet_length(text_or_empty())), 2)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    size: Column | None = None,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``weights`` maps each ``source`` to its weight (0 if absent). A sequence is assigned round-robin
    to the sources in code point order, nulls last. The budget is ``budget_share`` of the total
    ``size`` and is allocated by weight. ``size`` defaults to the word count, but can be another
    column such as a token count. Each target is capped at ``max_epochs`` times the source's size,
    and the excess is redistributed to the other sources. Each source ends up within half a document
    of its target, and the result is deterministic.

    Returns one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``
    (size times copies), ``source``, ``copies`` and ``doc_key``. Null is treated as its own source.
    Null or empty texts have size 0, and long texts are never split. Documents with a missing or
    non-positive quality are sampled last. Null and duplicate ids are allowed, and duplicate rows
    are adjacent in the sampling order. Other columns are ignored. Empty input returns an empty
    result.
    """
    range_cols = ["source_key", "range"]
    order_cols = ["key", "doc_key", "size"]
    row_count = F.count("*").alias("repeats")
    total_size = F.sum("size").alias("amount")
    keyed_docs = _with_sampling_keys(docs, size, quality, seed)
    distinct_docs = stage(
        keyed_docs.groupBy(*range_cols, *order_cols).agg(row_count, total_size)
    )
    range_aggs = F.sum("amount").alias("amount"), F.max("repeats").alias("repeats")
    ranges = materialize(distinct_docs.groupBy(*range_cols).agg(*range_aggs))
    sources = ranges.groupBy("source_key").agg(F.sum("amount").alias("source_size"))
    targets = _allocate_budget(
        _with_source_weights(sources, weights), budget_share, max_epochs
    )

    range_start = _exclusive_running_total(["source_key"], ["range"]).alias(
        "range_start"
    )
    range_offsets = ranges.select(*range_cols, range_start).join(targets, "source_key")
    first_copy_offset = F.col("range_start") + _exclusive_running_total(
        range_cols, order_cols
    )
    doc_offsets = distinct_docs.join(range_offsets, range_cols).withColumn(
        "start", first_copy_offset
    )
    doc_offsets = replicate_rows(
        doc_offsets, "repeats", ranges.agg(F.max("repeats")).first()[0] or 0
    )
    doc_offsets = doc_offsets.withColumn("start", F.expr("start + copy_no * size"))

    full_epochs = F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    remaining_budget = F.col("target") - full_epochs * F.col("source_size")
    copies = full_epochs + (F.col("start") + F.col("size") / 2 < remaining_budget).cast(
        "long"
    )
    return doc_offsets.select(
        "doc_key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        F.when(~F.col("source_key.is_null"), F.col("source_key.name")).alias("source"),
        copies.alias("copies"),
        "doc_key",
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from :func:`plan_mix`."""
    return apply_copy_counts(docs, plan, document_key("source"))


def _exclusive_running_total(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Sum ``amount`` over the preceding rows of the window partition."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("amount").over(window) - F.col("amount")


def _with_sampling_keys(
    docs: DataFrame, size: Column | None, quality: Column | None, seed: int
) -> DataFrame:
    """Compute each document's size, sampling key and key range."""
    source = F.col("source").cast("string")
    source_name = F.coalesce(source, F.lit("")).alias("name")
    doc_stats = docs.select(
        document_key("source").alias("doc_key"),
        F.struct(source.isNull().alias("is_null"), source_name).alias("source_key"),
        F.greatest(
            (word_count() if size is None else size).cast("long"), F.lit(0)
        ).alias("size"),
        (prose_quality() if quality is None else quality)
        .cast("double")
        .alias("quality"),
    )
    weight = F.greatest(F.nanvl("quality", F.lit(0.0)), F.lit(_MIN_QUALITY))
    keyed_docs = doc_stats.withColumn(
        "key", -F.log1p(-seeded_uniform(seed, "mixing", "doc_key")) / weight
    )
    log_key = F.log(F.greatest("key", F.lit(_MIN_QUALITY**4)))
    return keyed_docs.withColumn(
        "range", F.floor(log_key * get_shuffle_partitions(docs.sparkSession))
    )


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's ``position`` in sort order and its ``weight``."""
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0:
        raise ValueError("There must be at least one weight, and none below 0.")
    ranked_sources = numbered(
        sources.select("*", "source_key.*"), [], ["is_null", "name"]
    )
    if isinstance(weights, Mapping):
        source_keys = [
            F.struct(
                F.lit(name is None).alias("is_null"), F.lit(name or "").alias("name")
            )
            for name in weights
        ]
        weight_index = F.array_position(F.array(source_keys), F.col("source_key")) - 1
    else:
        weight_index = (F.col("position") - 1) % len(weight_values)
    weight = F.get(
        F.lit([float(value) for value in weight_values]), weight_index.cast("int")
    )
    return ranked_sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget in proportion to weight, up to each source's cap (water-filling).

    Sources saturate in order of their cap-to-weight ratio. Capping each prefix of that order leaves
    a budget per unit of weight for the remaining sources, and iteratively redistributing the excess
    converges to the maximum of these values.
    """
    source_caps = sources.withColumn("cap", F.col("source_size") * max_epochs)
    source_caps = source_caps.withColumn(
        "full_at", F.expr("coalesce(try_divide(cap, weight), 1e300)")
    )
    running_totals = with_running_aggregates(
        source_caps, [], ["full_at", "position"], ["cap", "weight", "source_size"]
    )
    remaining_budget = F.col("source_size_total") * budget_share - F.coalesce(
        "cap_before", F.lit(0)
    )
    remaining_weight = F.col("weight_total") - F.coalesce("weight_before", F.lit(0))
    budget_per_weight = (
        running_totals.filter("weight > 0")
        .agg(F.max(F.try_divide(remaining_budget, remaining_weight)))
        .first()[0]
    )
    target = F.least(
        F.col("weight") * (budget_per_weight or 0.0), F.col("cap").cast("double")
    )
    return running_totals.select("source_key", "source_size", target.alias("target"))
