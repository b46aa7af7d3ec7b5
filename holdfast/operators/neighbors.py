"""Approximate nearest neighbour search over encoded customers, with cost linear in the row count.

Several sort passes each place similar customers close together: first by category, then along a
Z-order curve over the continuous features. Each pass is split into fixed-size blocks, and
neighbours are searched only within a block. The passes rotate the category order and shift the
curve, so customers separated in one pass can share a block in another. Blocks are assigned by
position, so they stay evenly sized however many customers are similar.

Each point is shuffled as four scaled numeric values and one code per categorical feature, and is
expanded to a vector only within its block. Rare categories do little to narrow the search, so
every pass ignores them except the last, which groups customers that share rare categories.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.ordering import numbered
from holdfast.operators.vocabulary import MAX_COMMON_CATEGORIES, NO_CODE, Vocabulary
from holdfast.session import get_shuffle_partitions
from holdfast.vectors import to_matrix, to_vectors

DEFAULT_NEIGHBORS = 5
BLOCK_ROWS = 1024
NUM_SORT_PASSES = 3

# Compute distances for this many points at a time so that they fit in the CPU cache.
_TILE_ROWS = 64
# Merge candidates from the sort passes in batches of roughly this many blocks.
_BLOCKS_PER_BATCH = 8
_Z_ORDER_BITS = 20
# The curve spans this many standard deviations per feature; values outside it are clipped.
_Z_ORDER_SPAN = 32.0

_POINT_COLUMNS = ("set_no", "row_no", "numbers", "codes")
_CANDIDATES_SCHEMA = """
    set_no int, sort_no bigint, position bigint, row_no bigint,
    neighbor_no array<bigint>, distance array<double>"""
_NEAREST_SCHEMA = """
    set_no int, row_no bigint, position bigint,
    nearest array<struct<distance: double, neighbor_no: bigint>>"""


def find_nearest_neighbors(
    points: DataFrame,
    vocabulary: Vocabulary,
    max_set_size: int,
    k: int = DEFAULT_NEIGHBORS,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within its set.

    ``points`` holds encoded rows with a ``row_no`` that is unique within each ``set_no``. All sets
    are searched in the same passes. The result includes ``nearest``, an array of ``distance`` and
    ``neighbor_no`` structs, and ``position``, the 1-based row number within the set in the first
    sort pass. Distances are exact. The search is also exact when a set fits in one block; for
    larger sets, recall is about 98%.
    """
    sorts = NUM_SORT_PASSES if max_set_size > BLOCK_ROWS else 1
    digits = [
        n + 1
        for feature in vocabulary.features.values()
        for n in range(len(feature.common))
    ]
    num_partitions = get_shuffle_partitions(points.sparkSession)
    # Input rows are stored by class, so repartition to spread a minority class across all tasks.
    points = points.select(*_POINT_COLUMNS).repartition(num_partitions, "row_no")
    keyed = points.mapInArrow(
        partial(_with_sort_keys, sorts, vocabulary.common_codes, digits),
        f"{points.schema.toDDL()}, sort_no bigint, rarity bigint, profile bigint, curve bigint",
    )

    def search(block: pa.Table) -> pa.Table:
        return _search_block(block, k)

    def merge(candidates: pa.Table) -> pa.Table:
        return _merge_candidates(candidates, sorts, k)

    block_key = ("set_no", "sort_no", "block_no")
    block_no_sql = (
        f"floor((position - 1) / group_rows * ceil(group_rows / {BLOCK_ROWS}))"
    )
    num_batches = max(math.ceil(max_set_size / (BLOCK_ROWS * _BLOCKS_PER_BATCH)), 1)
    return (
        numbered(keyed, ["set_no", "sort_no"], ["rarity", "profile", "curve", "row_no"])
        .selectExpr(
            *_POINT_COLUMNS, "sort_no", f"{block_no_sql} AS block_no", "position"
        )
        .repartition(num_partitions, *block_key)
        .groupBy(*block_key)
        .applyInArrow(search, _CANDIDATES_SCHEMA)
        .withColumn("bundle_no", F.pmod(F.xxhash64("row_no"), F.lit(num_batches)))
        .repartition(num_partitions, "set_no", "bundle_no")
        .groupBy("set_no", "bundle_no")
        .applyInArrow(merge, _NEAREST_SCHEMA)
    )


def _merge_candidates(candidates: pa.Table, sorts: int, k: int) -> pa.Table:
    """Deduplicate each point's candidates (one row per sort pass) and keep the ``k`` nearest."""
    candidates = candidates.sort_by([("row_no", "ascending"), ("sort_no", "ascending")])
    points = candidates.select(["set_no", "row_no", "position"])[::sorts]
    is_valid = (
        np.arange(k) < pc.list_value_length(candidates["distance"]).to_numpy()[:, None]
    )
    is_valid = is_valid.reshape(len(points), -1)
    distances, neighbor_ids = np.full(is_valid.shape, np.nan), np.zeros(
        is_valid.shape, np.int64
    )
    distances[is_valid] = pc.list_flatten(candidates["distance"]).to_numpy()
    neighbor_ids[is_valid] = pc.list_flatten(candidates["neighbor_no"]).to_numpy()

    order = np.lexsort((neighbor_ids, distances, ~is_valid))
    distances, neighbor_ids, is_distinct = (
        np.take_along_axis(array, order, axis=1)
        for array in (distances, neighbor_ids, is_valid)
    )
    is_distinct[:, 1:] &= neighbor_ids[:, 1:] != neighbor_ids[:, :-1]
    is_top_k = is_distinct & (is_distinct.cumsum(axis=1) <= k)
    field_arrays = [distances[is_top_k], neighbor_ids[is_top_k]]
    entries = pa.StructArray.from_arrays(field_arrays, ["distance", "neighbor_no"])
    offsets = np.append(0, is_top_k.sum(axis=1).cumsum()).astype(np.int32)
    return points.append_column("nearest", pa.ListArray.from_arrays(offsets, entries))


def _with_sort_keys(
    sorts: int,
    common_codes: list[int],
    common_digits: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each batch once per pass with the ``rarity``, ``profile`` and ``curve`` sort keys.

    ``rarity`` hashes the rare categories, ``profile`` has one digit per categorical feature, and
    ``curve`` is the Z-order value. The senior flag is scaled, so it adds more distance than any
    category and is the most significant digit of ``profile``.
    """
    for batch in batches:
        numbers = to_matrix(batch["numbers"])
        codes = to_matrix(batch["codes"])
        common_indices = pc.index_in(
            codes.ravel(), pa.array(common_codes, pa.int32())
        ).fill_null(-1)
        digits = (
            np.append(common_digits, 0)[common_indices]
            .reshape(codes.shape)
            .astype(np.int64)
        )
        rare_codes = np.where(digits == 0, codes - NO_CODE, 0)
        for sort_no in range(sorts):
            rng = np.random.default_rng(sort_no)
            shift = rng.uniform(0.25, 0.75, numbers.shape[1] - 1)
            rare_hash = rare_codes @ rng.integers(1, 2**32, codes.shape[1])
            rotated = np.roll(
                digits, -(sort_no * digits.shape[1] // NUM_SORT_PASSES), axis=1
            )
            profile = np.column_stack([rotated, numbers[:, 0] > 0])
            sort_keys = {
                "sort_no": np.full(len(batch), sort_no),
                "rarity": rare_hash * (sort_no == NUM_SORT_PASSES - 1),
                "profile": profile
                @ (MAX_COMMON_CATEGORIES + 1) ** np.arange(profile.shape[1]),
                "curve": _compute_z_order(numbers[:, 1:] / _Z_ORDER_SPAN + shift),
            }
            yield pa.record_batch(
                {name: batch[name] for name in _POINT_COLUMNS} | sort_keys
            )


def _compute_z_order(coordinates: np.ndarray) -> np.ndarray:
    """Compute Z-order values (Morton codes) in the unit cube by interleaving coordinate bits."""
    cells = (coordinates.clip(0, 1) * (2**_Z_ORDER_BITS - 1)).astype(np.int64)
    z_values = np.zeros(len(cells), dtype=np.int64)
    for bit in reversed(range(_Z_ORDER_BITS)):
        for axis in cells.T:
            z_values = z_values << 1 | axis >> bit & 1
    return z_values


def _search_block(block: pa.Table, k: int) -> pa.Table:
    block = block.sort_by("row_no")
    numbers = to_matrix(block["numbers"])
    codes = to_matrix(block["codes"])
    points, sq_norms = _build_block_vectors(numbers, codes)
    tiles = np.array_split(np.arange(len(points)), math.ceil(len(points) / _TILE_ROWS))
    nearest = np.vstack(
        [
            _find_nearest_indices(points, sq_norms, tile, min(k, len(points) - 1))
            for tile in tiles
        ]
    )

    query_codes = codes[:, None]
    neighbor_codes = codes[nearest]
    mismatches = (query_codes != neighbor_codes) * (
        np.int8(query_codes != NO_CODE) + (neighbor_codes != NO_CODE)
    )
    sq_distances = np.square(numbers[nearest] - numbers[:, None]).sum(
        axis=2
    ) + mismatches.sum(axis=2)
    return (
        block.select(["set_no", "sort_no", "position", "row_no"])
        .append_column("neighbor_no", to_vectors(block["row_no"].to_numpy()[nearest]))
        .append_column("distance", to_vectors(np.sqrt(sq_distances)))
    )


def _build_block_vectors(
    numbers: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build a block's vectors and squared norms, omitting dimensions not needed for distances.

    A one-hot indicator set for every point does not affect distances, and one set for a single
    point only contributes to that point's norm.
    """
    unique_codes, inverse, counts = np.unique(
        codes, return_inverse=True, return_counts=True
    )
    is_shared = (unique_codes != NO_CODE) & (counts > 1) & (counts < len(codes))
    rows, columns = np.nonzero(is_shared[inverse])
    indicators = np.zeros((len(codes), is_shared.sum()))
    indicators[rows, np.cumsum(is_shared)[inverse[rows, columns]] - 1] = 1
    points = np.hstack([numbers - numbers[0], indicators])
    is_singleton = (unique_codes != NO_CODE) & (counts == 1)
    return points, np.square(points).sum(axis=1) + is_singleton[inverse].sum(axis=1)


def _find_nearest_indices(
    points: np.ndarray, lengths: np.ndarray, query_indices: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query point's ``k`` nearest neighbours, excluding itself."""
    rows = np.arange(len(query_indices))
    # Omit the query's own squared norm: it adds a constant and does not affect the ranking.
    partial_distances = -2 * points[query_indices] @ points.T
    partial_distances += lengths
    partial_distances[rows, query_indices] = np.inf
    nearest = np.empty((len(query_indices), k), dtype=np.int64)
    for rank in range(k):
        nearest[:, rank] = partial_distances.argmin(axis=1)
        partial_distances[rows, nearest[:, rank]] = np.inf
    return nearest
