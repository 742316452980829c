"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Each distinct shingle set is indexed by every (coordinate, value) of its signature. Prefix filtering limits the search:
two signatures that match in t of k coordinates must have a match among the k - t + 1 rarest postings of each.

Candidate pairs are never materialized. Sets that share postings are grouped into tiles of bounded size, and each tile
returns only enough edges to connect its similar sets. A first pass over each neighbourhood connects duplicate clusters
of any size at linear cost. A second pass compares the sets that share a posting but are not yet connected.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.llm.arrays import Ragged
from shopwright.llm.corpus import pack_row, document_key, filter_kept_rows, unpack_row
from shopwright.llm.membership import flag_possible_members
from shopwright.llm.shingles import (
    find_tile_edges,
    compute_set_digests,
    build_shingle_sets,
    compute_minhash_signatures,
)
from shopwright.llm.tasks import map_text_batches
from shopwright.operators.graph import connected_components
from shopwright.operators.joins import lookup_join
from shopwright.session import checkpoint

# Limits the number of sets per block, however small the sets are.
_SETS_PER_BLOCK = 512


def mark_near_duplicates(
    docs: DataFrame,
    similarity_percent: int = 75,
    shingle_words: int = 5,
    n_hashes: int = 64,
    false_negative_rate: float = 1e-6,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Drop the text and add `n_shingles`, `component_id` (the smallest id in the connected component) and `kept`.

    Texts are linked if their sets from `build_shingle_sets` have a Jaccard similarity of at least `similarity_percent`,
    verified on the full sets. A pair exactly at the threshold is missed with probability at most `false_negative_rate`,
    and more similar pairs far less often. Nothing is truncated: `block_shingles` only sets the block size, and a task
    holds two blocks at a time.

    Exactly one row per component is kept: the one with the smallest id, nulls last. At most one of any duplicate rows
    is kept. Null texts and texts without words have no shingles, are never linked and are always kept.
    """

    def compute_sketches(batch: pa.Array) -> tuple:
        sets = build_shingle_sets(batch, shingle_words)
        return (
            sets.lengths,
            compute_set_digests(sets),
            compute_minhash_signatures(sets, n_hashes).to_lists(),
        )

    texts = docs.select(
        pack_row(docs, "text"), "text", F.xxhash64(document_key()).alias("probe")
    )
    sketches = map_text_batches(
        texts, "n_shingles long, digest binary, signature array<long>", compute_sketches
    ).drop("text")
    doc_id = F.col("row.doc_id")
    precedence = F.struct(
        doc_id.isNull(), doc_id, F.monotonically_increasing_id().alias("serial")
    )
    rows = checkpoint(sketches.withColumn("precedence", precedence))

    # Deduplicate rows with identical shingle sets into a single node.
    representative = F.min(
        F.struct(F.col("precedence").alias("best"), "probe", "n_shingles", "signature")
    ).alias("first")
    nodes = rows.where("n_shingles > 0").groupBy("digest").agg(representative)
    nodes = checkpoint(
        nodes.select("digest", "first.*", F.col("first.best.serial").alias("node"))
    )

    min_matches = compute_match_threshold(
        n_hashes, similarity_percent / 100, false_negative_rate
    )
    load = F.greatest(F.col("n_shingles") / block_shingles, F.lit(1 / _SETS_PER_BLOCK))
    candidates = checkpoint(
        _find_candidate_neighbourhoods(nodes, min_matches)
        .join(nodes, "node")
        .withColumn("load", load)
    )
    candidate_shingles = checkpoint(_with_shingles(candidates, texts, shingle_words))

    def find_component_merges(tile_assignments: DataFrame) -> DataFrame:
        tiles = tile_assignments.join(candidate_shingles, "node").groupBy("tile")
        edges = tiles.applyInArrow(
            lambda tile: find_tile_edges(tile, min_matches, similarity_percent),
            "a long, b long",
        )
        return connected_components(edges).toDF("component", "merged")

    hub = F.max_by("node", F.struct("centrality", "node")).alias("hub")
    state = candidates.select(
        "node", "home", "prefix", "load", F.col("node").alias("component")
    )
    state = checkpoint(
        lookup_join(state, candidates.groupBy("home").agg(_block_count(), hub), "home")
    )
    state = checkpoint(
        _merge_components(state, find_component_merges(_assign_home_tiles(state)))
    )
    state = _merge_components(state, find_component_merges(_remaining_tiles(state)))

    labelled = nodes.select("node", "digest", "best").join(
        state.select("node", "component"), "node", "left"
    )
    labelled = checkpoint(
        labelled.select(
            "digest", "best", F.coalesce("component", "node").alias("component")
        )
    )
    canonical_keys = labelled.groupBy("component").agg(F.min("best").alias("winner"))
    canonical_key = F.coalesce("winner", "precedence")
    return unpack_row(
        lookup_join(
            rows,
            lookup_join(labelled, canonical_keys, "component").select(
                "digest", "winner"
            ),
            "digest",
        ),
        n_shingles=F.col("n_shingles"),
        component_id=canonical_key["doc_id"],
        kept=canonical_key == F.col("precedence"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity_percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Return the rows kept by `mark_near_duplicates`, with all columns. Rows without words are deduplicated too."""
    return filter_kept_rows(
        docs, lambda df: mark_near_duplicates(df, similarity_percent, shingle_words)
    )


def compute_match_threshold(
    n_hashes: int, similarity: float, false_negative_rate: float
) -> int:
    """Return the most MinHash matches that can be required at `similarity` without exceeding `false_negative_rate`."""
    miss_probability = 0.0
    for matches in range(n_hashes):
        miss_probability += (
            math.comb(n_hashes, matches)
            * similarity**matches
            * (1 - similarity) ** (n_hashes - matches)
        )
        if miss_probability > false_negative_rate:
            return max(matches, 1)
    return n_hashes


def _find_candidate_neighbourhoods(nodes: DataFrame, min_matches: int) -> DataFrame:
    """Return each candidate `node` with the shared postings of its `prefix` and its neighbourhood id (`home`).

    The neighbourhood id is the minimum hash of all nodes that have one of those postings. `centrality` counts the
    node's collisions with all other nodes, and is highest for the original in a cluster of near-duplicates.
    """
    postings = nodes.select("node", F.posexplode("signature")).select(
        "node", F.xxhash64("pos", "col").alias("posting")
    )
    shared_postings = postings.groupBy("posting").count().where(F.col("count") > 1)
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "posting")))[
        "posting"
    ].alias("postings")
    centrality = F.sum(F.col("count") - 1).alias("centrality")
    ranked = (
        lookup_join(postings, shared_postings, "posting", "inner")
        .groupBy("node")
        .agg(rarest_first, centrality)
    )
    # Unshared postings are the rarest, so they implicitly occupy the first positions of the prefix.
    prefix = F.slice(
        "postings", 1, F.greatest(F.size("postings") - min_matches + 1, F.lit(0))
    )
    prefix_postings = checkpoint(
        ranked.select("node", "centrality", F.explode(prefix).alias("posting"))
    )
    posting_stats = prefix_postings.groupBy("posting").agg(
        F.min(F.xxhash64("node")).alias("first"), F.count("*").alias("count")
    )
    matched_postings = lookup_join(
        prefix_postings, posting_stats.where(F.col("count") > 1), "posting", "inner"
    )
    by_node = matched_postings.groupBy("node", "centrality")
    return by_node.agg(
        F.min("first").alias("home"), F.collect_list("posting").alias("prefix")
    )


def _with_shingles(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Return each candidate's prefix, signature and full shingle set, recomputing sets only for likely candidates."""

    def compute_shingles(batch: pa.Array) -> tuple:
        sets = build_shingle_sets(batch, shingle_words)
        return (
            compute_set_digests(sets),
            Ragged(sets.values.view("int64"), sets.offsets).to_lists(),
        )

    candidate_texts = (
        flag_possible_members(texts, candidates, "probe", "likely")
        .where("likely")
        .select("text")
    )
    sets = (
        map_text_batches(
            candidate_texts, "of_set binary, shingles array<long>", compute_shingles
        )
        .drop("text")
        .dropDuplicates(["of_set"])
    )
    # Use a null-safe join: plain equality makes Spark add a null filter that recomputes every set in a second Python worker.
    return candidates.join(sets, F.col("digest").eqNullSafe(F.col("of_set"))).select(
        "node", "prefix", "signature", "shingles"
    )


def _assign_home_tiles(state: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into tiles.

    Each node is assigned to up to two blocks and the hub is replicated to all, so components merge across blocks.
    """
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    hashed_blocks = F.array_distinct(F.array(_block_id(0), _block_id(1)))
    assigned_blocks = F.when(F.col("node") == F.col("hub"), all_blocks).otherwise(
        hashed_blocks
    )
    return state.select(
        "node", "component", "home", F.explode(assigned_blocks).alias("block")
    ).selectExpr(
        "node",
        "component",
        "xxhash64(home, block) AS tile",
        "true AS probes",
        "true AS indexed",
    )


def _remaining_tiles(state: DataFrame) -> DataFrame:
    """Assign tiles covering all unconnected pairs that share a posting and may not have been compared in the first pass.

    Each neighbourhood is split into groups (`party`): one per large component and one for the remaining nodes. When
    two groups have such a pair, only the nodes involved are tiled, using the cross product of both sides' blocks.
    """
    large_components = (
        state.groupBy("component")
        .agg(_block_count())
        .where("blocks > 1")
        .selectExpr("component", "component AS large")
    )
    postings = lookup_join(state, large_components, "component").select(
        "*",
        F.xxhash64("home", "large").alias("party"),
        F.explode("prefix").alias("posting"),
    )
    posting_groups = postings.groupBy(
        "posting", F.col("party").alias("other"), F.col("home").alias("other_home")
    ).agg(
        F.when(F.min("component") == F.max("component"), F.min("component")).alias(
            "only_component"
        )
    )
    needs_comparison = F.expr(
        "NOT only_component <=> component AND (other_home <> home OR blocks > 1)"
    )
    candidates = lookup_join(
        postings, posting_groups, "posting", "inner", needs_comparison
    )
    candidates = checkpoint(
        candidates.select("node", "component", "load", "party", "other").distinct()
    )

    block_counts = candidates.groupBy("party", "other").agg(_block_count())
    group_pairs = block_counts.join(
        block_counts.toDF("other", "party", "facing"), ["party", "other"]
    )
    with_block_counts = lookup_join(candidates, group_pairs, ["party", "other"])
    node_block = F.struct("party", _block_id(0).alias("block"))
    other_block = F.struct(F.col("other").alias("party"), "block")
    return with_block_counts.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("facing") - 1))
    ).select(
        "node",
        "component",
        F.xxhash64(
            F.least(node_block, other_block), F.greatest(node_block, other_block)
        ).alias("tile"),
        (node_block <= other_block).alias("probes"),
        (node_block >= other_block).alias("indexed"),
    )


def _block_count() -> Column:
    """Count the blocks needed for a group of nodes. A decimal sum keeps the result deterministic on task retries."""
    return (
        F.ceil(F.sum(F.col("load").cast("decimal(18, 9)"))).cast("long").alias("blocks")
    )


def _block_id(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "node"), F.col("blocks"))


def _merge_components(state: DataFrame, merges: DataFrame) -> DataFrame:
    joined = lookup_join(state, merges, "component")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )
