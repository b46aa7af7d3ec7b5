"""Pairwise comparison of the shingle sets in a block, using size-banded tiles.

Matching sets have similar sizes, so a *block* of candidates is sorted into size *bands* and split
into *strips* of bounded size. A *tile* compares one strip with itself or another and is the unit
of work, so a block of any size can be distributed across tasks. Within a tile, each set gets a
bitmap of its hashed shingles. Each bit that differs between two bitmaps implies a shingle found in
only one set, so their Hamming distance gives an upper bound on the overlap (Sandes, Teodoro and
Melo, 2020). Exact intersections are computed only for pairs whose bound meets the threshold.

Block members are rows of ``block``, ``set_no``, ``component``, ``n`` and ``shingles``. Sets
already known to be in the same connected component are not compared.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.execution import Stage
from holdfast.llm.batches import Batches, map_batches, sizes_to_offsets
from holdfast.llm.shingles import SimilarityConfig

# Target shingles per strip (a single larger set may exceed it) and maximum sets per strip.
STRIP_SHINGLES = 64 * 1024
STRIP_SETS = 512

_BITS_PER_SHINGLE = 4
_STRIP_SCHEMA = """
    block long, least_n long, most_n long, only_component long,
    sets array<struct<component: long, shingles: array<long>>>"""
_EDGE_SCHEMA = "a long, b long, intersection_size long, union_size long"


def build_strips(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Split blocks into single-band strips, keeping each component's sets together."""
    split_batches = partial(_split_into_strips, STRIP_SHINGLES, STRIP_SETS)
    return map_batches(
        _partition_by_band(members, similarity), split_batches, _STRIP_SCHEMA
    )


def find_edges_within_strips(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find spanning edges within each strip only, in time linear in the block size."""
    split_batches = partial(_split_into_strips, STRIP_SHINGLES, STRIP_SETS)

    def find_edges(batches: Batches) -> Batches:
        for strips in split_batches(batches):
            multi_component_indices = np.flatnonzero(strips["only_component"].is_null())
            yield _build_edge_batch(
                (strips["sets"][i : i + 1] for i in multi_component_indices),
                similarity,
                True,
            )

    return map_batches(
        _partition_by_band(members, similarity), find_edges, _EDGE_SCHEMA
    )


def _partition_by_band(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Range-partition and sort members by block and ``band``, balancing them across tasks.

    Bands are slightly wider than the maximum size ratio of matching sets. The band offset and
    component order vary by block, so sets that share several blocks are grouped differently in each.
    """
    band_offset = F.pmod("block", F.lit(64)) / 64
    band = F.floor(F.log("n") / math.log(101 / similarity.percent) + band_offset)
    sort_keys = "block", "band", "draw", "set_no"
    banded_df = members.withColumns(
        {"band": band, "draw": F.xxhash64("block", "component")}
    )
    return banded_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def all_tiles(
    strips: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return every tile that could contain an edge between two components.

    Strips that contain only a block's largest component are never paired with each other, so a
    large cluster of near-duplicates is compared only with the rest of the block.
    """
    strips = stage(strips.withColumn("strip", F.monotonically_increasing_id()))
    largest_component = F.mode("only_component", deterministic=True).over(
        Window.partitionBy("block")
    )
    in_largest_component = F.coalesce(
        F.col("only_component") == largest_component, F.lit(False)
    )
    strip_metadata = strips.drop("sets").withColumn("is_bulk", in_largest_component)

    def passes_size_filter(left: str, right: str) -> Column:
        return 100 * F.col(f"{left}.most_n") >= similarity.percent * F.col(
            f"{right}.least_n"
        )

    candidate_pairs = (
        strip_metadata.filter("NOT is_bulk")
        .alias("a")
        .join(strip_metadata.alias("b"), "block")
        .filter(passes_size_filter("a", "b") & passes_size_filter("b", "a"))
        .filter("(b.is_bulk OR a.strip < b.strip)")
        .filter("coalesce(a.only_component != b.only_component, true)")
    )
    tile_keys = candidate_pairs.selectExpr("array(a.strip, b.strip) AS tile")
    tile_strips = tile_keys.withColumn("strip", F.explode("tile")).join(strips, "strip")
    cross_tiles = tile_strips.groupBy("tile").agg(
        F.collect_list("sets").alias("strips")
    )
    self_tiles = strips.filter("only_component IS NULL").select(
        F.array("sets").alias("strips")
    )
    return self_tiles.union(cross_tiles.select("strips"))


def find_edges_in_tiles(
    tiles: DataFrame, similarity: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return edges from component ``a`` to ``b``, with ``intersection_size`` and ``union_size``.

    If ``spanning`` is true, each tile skips pairs already connected by its earlier edges.
    """

    def find_edges(batches: Batches) -> Batches:
        for batch in batches:
            yield _build_edge_batch(
                (tile.values for tile in batch["strips"]), similarity, spanning
            )

    return map_batches(tiles, find_edges, _EDGE_SCHEMA)


def build_bitmaps(shingles: np.ndarray, sizes: np.ndarray, words: int) -> np.ndarray:
    """Build a bitmap of ``words`` uint64s for each concatenated set, setting one bit per shingle."""
    bits = np.zeros((len(sizes), 64 * words), bool)
    bits[np.repeat(np.arange(len(sizes)), sizes), shingles % (64 * words)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def overlap_upper_bounds(
    left: np.ndarray, right: np.ndarray, size_sums: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the set overlap for each pair of ``left`` and ``right`` bitmaps."""
    hamming_distances = np.bitwise_count(left[:, None] ^ right).sum(
        axis=2, dtype=np.int64
    )
    return (size_sums - hamming_distances) // 2


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values common to two sorted, deduplicated arrays."""
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)


def _build_edge_batch(
    tiles: Iterable[pa.Array], similarity: SimilarityConfig, spanning: bool
) -> pa.RecordBatch:
    edges = [
        edge
        for strips in tiles
        for edge in _iter_tile_edges(strips, similarity, spanning)
    ]
    columns = np.array(edges, np.int64).reshape(-1, 4).T
    return pa.record_batch(list(columns), ["a", "b", "intersection_size", "union_size"])


def _iter_tile_edges(
    strips: pa.Array, similarity: SimilarityConfig, spanning: bool
) -> Iterator[tuple]:
    """Yield the edges in a tile of one or two strips."""
    components, shingle_lists = strips.flatten().flatten()
    components = components.to_numpy()
    shingles = shingle_lists.flatten().to_numpy()
    sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    left = slice(len(strips[0]))
    right = slice(len(sizes) - len(strips[-1]), None)

    bitmaps = build_bitmaps(shingles, sizes, sizes.max() * _BITS_PER_SHINGLE // 64 + 1)
    size_sums = sizes[left, None] + sizes[right]
    bounds = overlap_upper_bounds(bitmaps[left], bitmaps[right], size_sums)
    bounds = np.minimum(bounds, np.minimum(sizes[left, None], sizes[right]))
    is_candidate = similarity.links(bounds, size_sums) & (
        components[left, None] != components[right]
    )
    left_indices, right_indices = np.nonzero(
        is_candidate if len(strips) == 2 else np.triu(is_candidate)
    )

    sets = np.split(shingles, sizes_to_offsets(sizes)[1:-1])
    labels = components.copy()
    for i, j in zip(left_indices.tolist(), (right_indices + right.start).tolist()):
        if labels[i] == labels[j]:
            continue
        overlap = intersection_size(sets[i], sets[j])
        size_sum = sizes[i] + sizes[j]
        if similarity.links(overlap, size_sum):
            yield components[i], components[j], overlap, size_sum - overlap
            if spanning:
                labels[labels == labels[j]] = labels[i]


def _split_into_strips(most_shingles: int, most_sets: int, batches: Batches) -> Batches:
    for batch in batches:
        blocks, bands, sizes, components = (
            batch[name].to_numpy() for name in ("block", "band", "n", "component")
        )
        is_band_start = np.append(
            True, (blocks[1:] != blocks[:-1]) | (bands[1:] != bands[:-1])
        )
        offsets = sizes_to_offsets(np.maximum(sizes, most_shingles // most_sets))[:-1]
        strip_indices = (
            offsets - np.maximum.accumulate(offsets * is_band_start)
        ) // most_shingles
        starts = np.flatnonzero(
            is_band_start | (np.diff(strip_indices, prepend=0) != 0)
        )

        min_component, max_component = (
            ufunc.reduceat(components, starts) for ufunc in (np.minimum, np.maximum)
        )
        sets = batch.select(["component", "shingles"]).to_struct_array()
        yield pa.record_batch(
            {
                "block": blocks[starts],
                "least_n": np.minimum.reduceat(sizes, starts),
                "most_n": np.maximum.reduceat(sizes, starts),
                "only_component": pa.array(
                    min_component, mask=min_component != max_component
                ),
                "sets": pa.ListArray.from_arrays(np.append(starts, len(batch)), sets),
            }
        )
