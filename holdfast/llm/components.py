"""Distributed connected components by repeated star contraction.

Each task contracts its edges into stars, so a high-degree node keeps one edge per task. A node in
several stars links their centres, and those links form a smaller graph, which is solved recursively
until it fits in one task. Centres are chosen in a new random order at each level, so the graph
shrinks quickly regardless of its topology or node ids.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.execution import Stage

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, stage: Stage, level: int = 0) -> DataFrame:
    """Label each ``node`` in the (``a``, ``b``) edges with a representative of its ``component``.

    Every level is checkpointed with ``stage`` to truncate lineage and survive executor loss.
    """
    stars = stage(_contract_edges(edges, level))
    first_centre = F.min_by("component", _draw("component", level)).alias("centre")
    labels = stage(stars.groupBy("node").agg(first_centre))
    centre_edges = stars.join(labels, "node").filter("component != centre")
    centre_edges = stage(
        centre_edges.selectExpr("component AS a", "centre AS b").distinct()
    )

    num_tasks = math.ceil(centre_edges.count() / EDGES_PER_TASK)
    if not num_tasks:
        return labels.toDF("node", "component")
    if num_tasks == 1:
        centre_labels = _contract_edges(centre_edges.coalesce(1), level)
    else:
        centre_labels = connected_components(
            centre_edges.repartition(num_tasks, "a"), stage, level + 1
        )
    relabelled = labels.join(
        centre_labels.toDF("centre", "component"), "centre", "left"
    )
    return stage(
        relabelled.selectExpr("node", "coalesce(component, centre) AS component")
    )


def min_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each of ``num_nodes`` nodes with the smallest node index in its component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def _draw(node: str, level: int) -> Column:
    """Return a node's pseudorandom sort key for this level; hashing one long is collision-free."""
    return F.xxhash64(F.lit(level), node)


def _contract_edges(edges: DataFrame, level: int) -> DataFrame:
    keyed_edges = edges.select(
        "a", "b", *(_draw(col, level).alias(f"{col}_draw") for col in "ab")
    )
    return keyed_edges.mapInArrow(
        partial(_contract_edge_chunks, EDGES_PER_TASK), "node long, component long"
    )


def _contract_edge_chunks(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _build_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the node with the lowest sort key in its component within ``edges``."""
    sort_keys = np.concatenate([edges["a_draw"], edges["b_draw"]])
    _, first_idx, endpoint_idx = np.unique(
        sort_keys, return_index=True, return_inverse=True
    )
    nodes = np.concatenate([edges["a"], edges["b"]])[first_idx]
    centres = min_component_labels(len(nodes), *np.split(endpoint_idx, 2))
    return pa.record_batch({"node": nodes, "component": nodes[centres]})
