"""Exact Jaccard self-join on word shingles, and grouping of the resulting near duplicates.

Edges (pairs that meet the similarity threshold) are found and verified in size-banded tiles
(:mod:`holdfast.llm.tiles`). These steps reduce the number of tiles without losing any edge:

1. Prefilter: most texts have too many unique shingles to match any other text. A sketch of each
   set's lowest hashes is enough to prove this, so only the remaining texts become candidates.
2. Deduplication: texts with identical shingle sets are processed once.
3. Min-hash blocking (grouping only): a first pass over sets that share a minimum hash finds most
   edges in linear time.
4. Prefix filtering: similar sets share one of their rarest shingles (Chaudhuri, Ganti and Kaushik,
   2006). A final pass compares the sets that do and are not yet connected. A widely quoted passage
   is never among the rarest shingles, unless a text consists almost entirely of such passages.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast import execution
from holdfast.execution import Stage, staging
from holdfast.llm.components import connected_components
from holdfast.llm.corpus import document_key
from holdfast.llm.shingles import SimilarityConfig, with_shingles
from holdfast.llm.tiles import (
    all_tiles,
    find_edges_in_tiles,
    find_edges_within_strips,
    build_strips,
)
from holdfast.operators.joins import broadcast_if_small

# Maximum number of prefilter candidates (8-byte hashes) to broadcast. Above this, candidate
# texts are selected with a shuffle join.
BROADCAST_TEXTS = 2_000_000

# Extra percentage of each set that the prefilter inspects, beyond what a similar set may lack. At
# the default similarity, this prunes texts with up to 20% of their shingles in other texts.
_PREFILTER_MARGIN_PERCENT = 5
_NUM_MIN_HASHES = 3
_SMALL_BLOCK_SETS = 64


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into the connected components of the similarity graph.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the group), ``group_size``, ``kept`` (true for one row per group, which has that id) and
    ``doc_key``. Null texts and texts without words match nothing, and long texts are not
    truncated. Null ids sort last, and duplicate ids or rows count as separate members. Other
    columns are ignored. Empty input returns an empty result.
    """
    with staging(docs.sparkSession) as stage:
        sketches, sets = _build_sketches_and_sets(docs, similarity, stage)
        candidates = _join_block_members(
            _block_by_min_hashes(sets, stage), _init_components(sets)
        )
        initial_edges = stage(find_edges_within_strips(candidates, similarity))
        initial_components = connected_components(initial_edges, stage).toDF(
            "set_no", "component"
        )

        labelled_sets = sets.drop("digest").join(
            broadcast_if_small(initial_components), "set_no", "left"
        )
        labelled_sets = labelled_sets.withColumn(
            "component", F.coalesce("component", "set_no")
        )
        cross_edges = stage(
            _find_cross_component_edges(labelled_sets, similarity, stage, spanning=True)
        )
        components = connected_components(
            cross_edges.select("a", "b").union(initial_components), stage
        )
        digest_components = sets.select("digest", F.col("set_no").alias("node")).join(
            components, "node"
        )
        return execution.stage(
            _assign_group_ids(sketches, stage(digest_components.drop("node")), stage)
        )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's class membership.

    A *class* contains the documents with the same set and is identified by its smallest id. The
    first DataFrame has ``class_a``, ``class_b`` (ordered after it), ``intersection_size`` and
    ``union_size``. The second has ``doc_id``, ``class_id`` and ``n_links`` (the number of other
    rows the document matches) for every input row. Edge cases are handled as in
    :func:`find_near_duplicate_groups`, which is cheaper when many distinct texts are all similar,
    because the number of pairs is then quadratic.
    """
    with staging(docs.sparkSession) as stage:
        sketches, sets = _build_sketches_and_sets(docs, similarity, stage)
        members = sketches.select("doc_key", _equivalence_class_key().alias("digest"))
        class_aggs = F.min("doc_key").alias("first"), F.count("*").alias("size")
        classes = stage(members.groupBy("digest").agg(*class_aggs))
        set_classes = stage(sets.select("set_no", "digest").join(classes, "digest"))

        edges = _find_cross_component_edges(
            _init_components(sets), similarity, stage, spanning=False
        )
        both_directions_sql = "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        symmetric_edges = edges.selectExpr(
            both_directions_sql, "intersection_size", "union_size"
        ).distinct()
        for end in "ab":
            endpoint_classes = set_classes.select(
                F.col("set_no").alias(end), F.struct("*").alias(f"side_{end}")
            )
            symmetric_edges = symmetric_edges.join(endpoint_classes, end)
        symmetric_edges = stage(symmetric_edges)

        pairs = symmetric_edges.filter("side_a.first < side_b.first").selectExpr(
            "side_a.first.doc_id AS class_a",
            "side_b.first.doc_id AS class_b",
            "intersection_size",
            "union_size",
        )
        match_counts = symmetric_edges.groupBy("side_a.digest").agg(
            F.sum("side_b.size").alias("partners")
        )
        members_with_counts = members.join(
            stage(classes.join(match_counts, "digest", "left")), "digest"
        )
        membership = members_with_counts.selectExpr(
            "doc_key.doc_id",
            "first.doc_id AS class_id",
            "size - 1 + coalesce(partners, 0) AS n_links",
        )
        return execution.stage(pairs), execution.stage(membership)


def _build_sketches_and_sets(
    docs: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return each row's set size and digest, and the distinct full sets that pass the prefilter."""
    texts = docs.select(document_key().alias("doc_key"), "text")
    sketch_percent = 100 - similarity.percent + _PREFILTER_MARGIN_PERCENT
    with staging(docs.sparkSession) as temp_stage:
        sketches = with_shingles(texts, similarity.width, sketch_percent).drop("text")
        sketches = temp_stage(
            sketches.withColumn("row_no", F.monotonically_increasing_id())
        )
        candidate_hashes = stage(_find_candidate_texts(sketches, similarity))
        sketches = stage(sketches.drop("shingles"))

    if candidate_hashes.count() <= BROADCAST_TEXTS:
        candidate_hashes = F.broadcast(candidate_hashes)
    candidate_texts = texts.select("doc_key.content", "text").join(
        candidate_hashes, "content", "semi"
    )
    sets = with_shingles(candidate_texts, similarity.width).select(
        "digest", "n", "shingles"
    )
    distinct_sets = sets.dropDuplicates(["digest"]).withColumn(
        "set_no", F.monotonically_increasing_id()
    )
    return sketches, stage(distinct_sets)


def _find_candidate_texts(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``content`` hashes of texts whose sketches have enough shared shingles to match.

    If a sketch has ``k`` more shingles than a similar set may lack, it contains the ``k`` lowest
    shingles of their intersection. The sketches of two similar sets therefore overlap by at least
    the smaller of their ``k`` values, and ``k`` is always positive and at least the margin.
    """
    non_empty = sketches.filter("n > 0").select(
        "doc_key.content", "digest", "n", "shingles"
    )
    by_shingle = non_empty.select(
        "content", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    by_shingle = by_shingle.agg(
        F.min("content").alias("content"), F.max("content").alias("last")
    )
    unique_counts = (
        by_shingle.filter("content = last")
        .groupBy("content")
        .agg(F.count("*").alias("private"))
    )

    min_match_size = f"(n - {similarity.sql_unshared('n')})"
    margin = min(_PREFILTER_MARGIN_PERCENT, similarity.percent)
    min_overlap = f"greatest({min_match_size} * {margin} div 100, 1)"
    limits = non_empty.groupBy("content").agg(
        F.max(F.expr(f"size(shingles) - {min_overlap}")).alias("most_private"),
        (F.min(F.xxhash64("digest")) != F.max(F.xxhash64("digest"))).alias(
            "hash_collides"
        ),
    )
    text_stats = limits.join(unique_counts, "content", "left")
    return text_stats.filter(
        "coalesce(private, 0) <= most_private OR hash_collides"
    ).select("content")


def _init_components(sets: DataFrame) -> DataFrame:
    return sets.drop("digest").withColumn("component", F.col("set_no"))


def _join_block_members(blocks: DataFrame, sets: DataFrame) -> DataFrame:
    """Join the shingle sets to their staged (``set_no``, ``block``) assignments."""
    return sets.join(broadcast_if_small(blocks), "set_no")


def _block_by_min_hashes(sets: DataFrame, stage: Stage) -> DataFrame:
    """Assign each ``set_no`` to a ``block`` for every minimum hash it shares with other sets.

    Small blocks are keyed by their smallest ``set_no``, so the blocks of a small group merge. Large
    blocks stay separate because each is split into different strips, and that overlap is what
    connects the strips.
    """
    min_hashes = F.explode(F.slice("shingles", 1, _NUM_MIN_HASHES)).alias("shingle")
    postings = stage(sets.select("set_no", min_hashes))
    block_key = F.expr(
        f"if(count(*) <= {_SMALL_BLOCK_SETS}, min(set_no), shingle) AS block"
    )
    blocks = postings.groupBy("shingle").agg(block_key, F.count("*").alias("holders"))
    shared_postings = postings.join(stage(blocks.filter("holders > 1")), "shingle")
    return stage(shared_postings.select("set_no", "block").distinct())


def _find_cross_component_edges(
    sets: DataFrame, similarity: SimilarityConfig, stage: Stage, spanning: bool
) -> DataFrame:
    """Find the edges between sets in different components."""
    strips = build_strips(
        _join_block_members(_block_by_rarest_shingles(sets, similarity, stage), sets),
        similarity,
    )
    return find_edges_in_tiles(
        all_tiles(strips, similarity, stage), similarity, spanning
    )


def _block_by_rarest_shingles(
    sets: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Assign each ``set_no`` to a ``block`` with every potential match in another component.

    Shingles confined to one component sort first, followed by the rest in order of frequency. Two
    similar sets must share a shingle in their prefixes, where a prefix is one longer than the
    number of shingles the other set may lack. Each shingle's block is keyed by the smallest
    ``set_no`` containing it, so the many shingles of one group map to few blocks.
    """
    postings = sets.select(
        "set_no", "component", "n", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("set_no").alias("block"),
        (F.min("component") != F.max("component")).alias("crosses"),
    )
    cross_postings = postings.join(
        stage(shingle_stats.filter("crosses").drop("crosses")), "shingle"
    )
    ranked_blocks = F.sort_array(F.collect_list(F.struct("holders", "block")))["block"]
    blocks_per_set = cross_postings.groupBy("set_no", "n").agg(
        ranked_blocks.alias("blocks")
    )
    remaining_prefix_len = (
        f"greatest({similarity.sql_unshared('n')} + 1 - (n - size(blocks)), 0)"
    )
    prefix_blocks = f"array_distinct(slice(blocks, 1, int({remaining_prefix_len})))"
    return stage(
        blocks_per_set.selectExpr("set_no", f"explode({prefix_blocks}) AS block")
    )


def _equivalence_class_key() -> Column:
    """Return the grouping key for rows with identical sets; each empty set gets a unique key."""
    return F.when(F.col("n") > 0, F.col("digest")).otherwise(F.unhex(F.hex("row_no")))


def _assign_group_ids(
    sketches: DataFrame, components: DataFrame, stage: Stage
) -> DataFrame:
    """Label rows with their group's smallest id, using the ``digest`` to ``component`` mapping."""
    members = sketches.select(
        "doc_key", "row_no", "n", _equivalence_class_key().alias("digest")
    )
    members = members.join(components, "digest", "left")
    group_key = F.struct("component", F.when(F.isnull("component"), F.col("digest")))
    members = stage(members.select("doc_key", "row_no", "n", group_key.alias("group")))
    representatives = members.groupBy("group").agg(
        F.min(F.struct("doc_key", "row_no")).alias("first"),
        F.count("*").alias("group_size"),
    )
    return members.join(stage(representatives), "group").selectExpr(
        "doc_key.doc_id",
        "n AS n_shingles",
        "first.doc_key.doc_id AS component_id",
        "group_size",
        "row_no = first.row_no AS kept",
        "doc_key",
    )
