"""Iterative graph algorithms built from aggregations and joins that tolerate skew from high-degree nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.operators.joins import lookup_join
from shopwright.operators.reshape import union_all
from shopwright.session import checkpoint, materialize

# PageRank teleports through a virtual hub node to avoid a global sum in each iteration. The hub has a
# self-loop because the walk would otherwise oscillate on graphs where most nodes have no edges.
_HUB_NODE_ID = -1
_HUB_SELF_LOOP_PROBABILITY = 0.5
_STEPS_PER_CHECKPOINT = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` of the undirected edges (`a`, `b`) with a representative node as `component`.

    Uses randomised contraction: each iteration merges nodes into randomly ranked neighbours and continues
    on the smaller graph, so the number of iterations is logarithmic in the length of the longest path.
    """
    contractions = []
    while True:
        canonical_edges = edges.where("a <> b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.distinct())
        if edges.isEmpty():
            break
        contractions.append(checkpoint(_choose_leaders(edges, seed=len(contractions))))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", contractions[-1]), "b", contractions[-1]
        )

    components = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        components = _relabel_nodes(contraction, "component", components)
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the one with the lowest hash among itself and its neighbours, then to that node's leader."""
    rank_a, rank_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a <= rank_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    leaders = candidates.groupBy("node").agg(
        F.min_by("leader", "rank").alias("component")
    )
    return _relabel_nodes(leaders, "component", leaders)


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component label, leaving unmapped nodes unchanged."""
    joined_df = lookup_join(df, components.toDF(column, "_label"), column)
    return joined_df.withColumn(column, F.coalesce("_label", column)).select(
        *df.columns
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_steps: int = 600,
) -> DataFrame:
    """Add each `node`'s PageRank `score`, given one edge per (`source`, `target`) with its `weight`.

    With probability `damping`, the random walk follows an edge chosen by weight. Otherwise, or at a dangling
    node, it teleports to a random node. Iterates until the maximum relative change is within `tolerance`.
    """
    indexed_nodes = checkpoint(
        _with_exit_probability(nodes, edges, damping).withColumn(
            "_id", F.monotonically_increasing_id()
        )
    )
    num_nodes = max(indexed_nodes.count(), 1)
    transitions = checkpoint(
        _compute_transition_probabilities(indexed_nodes, edges, damping, num_nodes)
    )
    ranks = transitions.where(F.col("_id") == _HUB_NODE_ID).select(
        F.col("_next").alias("_id"), F.col("_chance").alias("_mass")
    )
    for _ in range(max_steps // _STEPS_PER_CHECKPOINT):
        prev_ranks = ranks.withColumnRenamed("_mass", "_previous")
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions = lookup_join(transitions, ranks, "_id", "inner").groupBy(
                F.col("_next").alias("_id")
            )
            ranks = contributions.agg(
                F.sum(F.col("_mass") * F.col("_chance")).alias("_mass")
            )
        ranks = checkpoint(ranks)
        max_change = F.max(F.abs(F.col("_previous") / F.col("_mass") - 1))
        if (
            ranks.join(prev_ranks, "_id")
            .where(F.col("_id") != _HUB_NODE_ID)
            .agg(max_change)
            .first()[0]
            or 0
        ) <= tolerance:
            raw_scores = indexed_nodes.join(ranks, "_id").withColumn(
                "score", F.col("_mass") / F.col("_leaves")
            )
            total = raw_scores.agg(F.sum("score")).first()[0]
            return raw_scores.select(
                *nodes.columns, (F.col("score") / F.lit(total)).alias("score")
            )
    raise RuntimeError(f"PageRank has not converged after {max_steps} steps")


def _with_exit_probability(
    nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Add each node's total outgoing weight and exit probability (1 minus its self-loop probability)."""
    self_loop_weight = F.when(
        F.col("source") == F.col("target"), F.col("weight")
    ).otherwise(0)
    outgoing_stats = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("_outgoing"),
        (1 - damping * F.sum(self_loop_weight) / F.sum("weight")).alias("_leaves"),
    )
    return nodes.join(outgoing_stats, "node", "left").fillna({"_leaves": 1.0})


def _compute_transition_probabilities(
    indexed_nodes: DataFrame, edges: DataFrame, damping: float, num_nodes: int
) -> DataFrame:
    """Compute transition probabilities conditional on leaving a node. Omits self-loops, which slow convergence."""
    targets = indexed_nodes.select(
        F.col("node").alias("target"), F.col("_id").alias("_next")
    )
    sources = indexed_nodes.select(
        F.col("node").alias("source"), "_id", "_outgoing", "_leaves"
    )
    follow_prob = damping * F.col("weight") / F.col("_outgoing")
    teleport_prob = F.when(F.col("_outgoing").isNull(), 1.0).otherwise(1 - damping)
    non_loop_edges = (
        edges.where("source <> target").join(sources, "source").join(targets, "target")
    )
    hub_id = F.lit(_HUB_NODE_ID)
    transition_dfs = [
        non_loop_edges.select("_id", "_next", follow_prob / F.col("_leaves")),
        indexed_nodes.select("_id", hub_id, teleport_prob / F.col("_leaves")),
        indexed_nodes.select(
            hub_id, "_id", F.lit((1 - _HUB_SELF_LOOP_PROBABILITY) / num_nodes)
        ),
        indexed_nodes.sparkSession.range(1).select(
            hub_id, hub_id, F.lit(_HUB_SELF_LOOP_PROBABILITY)
        ),
    ]
    return union_all(df.toDF("_id", "_next", "_chance") for df in transition_dfs)
