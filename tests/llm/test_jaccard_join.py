"""Tests for the Jaccard similarity join and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings

from holdfast.execution import create_small_dataframe, stage, staging
from holdfast.llm import components, jaccard_join, tiles
from holdfast.llm.jaccard_join import find_near_duplicate_groups, find_similar_pairs
from holdfast.llm.shingles import SimilarityConfig, compute_shingle_sets
from tests.llm.builders import (
    WORD_PATTERN,
    documents,
    replace_random_words,
    to_sorted_tuples,
    odd_rows,
    prose,
    table,
    edge_case_texts,
)


def make_shingles(text, width=5):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(sets, threshold_pct):
    for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= threshold_pct * (
            len(set_a) + len(set_b) - overlap
        ):
            yield a, b, overlap, len(set_a) + len(set_b) - overlap


def find_connected_components(num_nodes, edges):
    groups = [{node} for node in range(num_nodes)]
    for a, b, *_ in edges:
        if groups[a] is not groups[b]:
            for node in (merged := groups[a] | groups[b]):
                groups[node] = merged
    return groups


@pytest.fixture(scope="module")
def rows():
    """Build clusters of varying similarity, a chain, pairs at the threshold and shared passages."""
    words = [f"w{i}" for i in range(400)]
    passage = prose("passage", 60)
    texts = [
        replace_random_words(prose(seed, 100), n, n % 5)
        for seed in range(6)
        for n in range(25)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 10)]
    texts += [" ".join(words[300:end]) for end in (400, 380, 381, 309, 308, 304, 303)]
    texts += [f"{passage} {prose(n, n % 30)}" for n in range(90)]
    texts += [prose("hot")] * 100 + [
        prose("hot").upper(),
        "É",
        "é",
        "A b",
        "a\tB",
        "a b c",
    ]
    random.Random(0).shuffle(texts)
    all_rows = odd_rows() + [
        (doc_id, text, "en", "web") for doc_id, text in enumerate(texts, 10)
    ]
    return sorted(all_rows, key=lambda row: (row[0] is None, row[0] or 0))


@settings(deadline=None, database=None)
@given(edge_case_texts)
def test_shingle_hashing_preserves_set_sizes_and_overlap(texts):
    hashed = compute_shingle_sets(pa.array(texts), 2)
    raw = [make_shingles(text, 2) for text in texts]
    assert list(map(len, hashed)) == list(map(len, raw))
    assert len(np.intersect1d(hashed[0], hashed[-1])) == len(raw[0] & raw[-1])


def test_bitmaps_give_tight_upper_bound_on_overlap():
    rng = np.random.default_rng(3)
    universe = rng.integers(-(2**63), 2**63, 150)
    sets = [
        np.sort(rng.choice(universe, size, replace=False)) for size in range(90, 120)
    ]
    sizes = np.array(list(map(len, sets)))
    bitmaps = tiles.build_bitmaps(np.concatenate(sets), sizes, words=8)
    exact = [
        [tiles.intersection_size(set_a, set_b) for set_b in sets] for set_a in sets
    ]
    slack = tiles.overlap_upper_bounds(bitmaps, bitmaps, sizes[:, None] + sizes) - exact
    assert exact[0] == [len(set(sets[0]) & set(set_b)) for set_b in sets]
    assert slack.min() == 0 < slack.mean() < 10


@pytest.fixture
def tiny_tiles(monkeypatch):
    monkeypatch.setattr(tiles, "STRIP_SETS", 6)
    monkeypatch.setattr(jaccard_join, "BROADCAST_TEXTS", 0)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(2, 55)], ids=["usual", "loose"]
)
def test_near_duplicate_groups_match_brute_force(spark, rows, tiny_tiles, similarity):
    sets = [make_shingles(text, similarity.width) for _, text, *_ in rows]
    groups = find_connected_components(
        len(rows), brute_force_similar_pairs(sets, similarity.percent)
    )
    expected = [
        (rows[i][0], len(sets[i]), rows[min(group)][0], len(group), i == min(group))
        for i, group in enumerate(groups)
    ]
    actual = find_near_duplicate_groups(table(spark, rows), similarity).drop("doc_key")
    assert to_sorted_tuples(actual.collect()) == to_sorted_tuples(expected)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows, tiny_tiles):
    sets = [make_shingles(text) for _, text, *_ in rows]
    edges = list(brute_force_similar_pairs(sets, 80))
    canonical = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    pairs, members = find_similar_pairs(table(spark, rows))

    canonical_edges = [
        edge for edge in edges if all(canonical[node] == node for node in edge[:2])
    ]
    expected = [(rows[a][0], rows[b][0], *sizes) for a, b, *sizes in canonical_edges]
    assert (4, 5) in {edge[2:] for edge in expected}
    assert to_sorted_tuples(pairs.collect()) == to_sorted_tuples(expected)
    degrees = np.bincount(
        [node for edge in edges for node in edge[:2]], minlength=len(rows)
    ).tolist()
    expected_members = [
        (row[0], rows[idx][0], n) for row, idx, n in zip(rows, canonical, degrees)
    ]
    assert to_sorted_tuples(members.collect()) == to_sorted_tuples(expected_members)


def test_near_duplicates_and_shared_passages_avoid_all_pairs_join(
    spark, tiny_tiles, monkeypatch
):
    tile_counts = []

    def all_tiles_spy(*args):
        result = stage(tiles.all_tiles(*args))
        tile_counts.append(result.count())
        return result

    monkeypatch.setattr(jaccard_join, "all_tiles", all_tiles_spy)
    texts = [replace_random_words(prose("hot", 200), seed, 1) for seed in range(600)]
    texts += [f"{prose('passage', 60)} {prose(seed, 40)}" for seed in range(600)]
    actual = find_near_duplicate_groups(documents(spark, texts)).collect()
    assert {row.doc_id for row in actual if row.kept} == {0, *range(600, 1200)}
    all_pairs_tiles_per_group = (600 // 6) ** 2 // 2
    assert tile_counts[0] < all_pairs_tiles_per_group / 10


def test_multilevel_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 100)
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(299)] + [(599, n) for n in range(300, 599)]
    edges += [tuple(rng.sample(range(600, 900), 2)) for _ in range(200)]
    with staging(spark) as stage_temp:
        graph = create_small_dataframe(spark, edges, "a long, b long").repartition(5)
        labels = dict(components.connected_components(graph, stage_temp).collect())
    groups = find_connected_components(900, edges)
    assert set(labels) == {node for edge in edges for node in edge}
    assert all(label in groups[node] for node, label in labels.items())
    assert all(labels[a] == labels[b] for a, b in edges)
