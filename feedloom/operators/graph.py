"""Graph algorithms implemented as iterative joins and aggregations over an edge table.

*Links* are undirected and listed once, as (src, dst); *edges* are directed. Each loop truncates its lineage by
materializing to the shared folder. Adjacency lists are never collected: messages to a high-degree node are
partially aggregated before the shuffle, and messages from it go through :func:`skew.lookup_join`.
"""

import functools
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
)

from feedloom.operators import skew
from feedloom.workspace import drop_working_table, materialize, materialize_measured

# Score propagation iterations between checkpoints. They run as one query and share one shuffle of the edges.
CHECKPOINT_INTERVAL = 10
# Number of hops a label propagates before the nodes that share it are merged.
HOPS_PER_CONTRACTION = 3

# Ids of the two virtual nodes used in score propagation; see :func:`_propagate_scores` and :func:`pagerank`.
_SOURCE_NODE_ID = -1
_TELEPORT_NODE_ID = -2


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Expand each link into two directed edges in a single pass, preserving other columns."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_columns = [column for column in links.columns if column not in ("src", "dst")]
    return links.select(
        inline(array(struct("src", "dst"), reversed_edge)), *other_columns
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Assign each linked ``node`` to a ``component``, identified by an arbitrary member node.

    Each node takes the label with the lowest hash in its neighbourhood, and nodes with the same label are merged.
    Each contraction shrinks the graph by a constant factor, so even a long chain needs only a few levels.
    """
    levels = []
    while True:
        edges = symmetrize_edges(links.select("src", "dst"))
        with_self_loops = edges.select(
            "src", explode(array("src", "dst")).alias("node")
        )
        messages = with_self_loops.withColumn(
            "label", struct(xxhash64("src", lit(len(levels))), "src")
        )
        for _ in range(HOPS_PER_CONTRACTION - 1):
            labels = messages.groupBy(col("node").alias("src")).agg(
                F.min("label").alias("label")
            )
            messages = skew.lookup_join(with_self_loops, labels, ["src"])
        levels.append(
            materialize(
                messages.groupBy("node").agg(F.min("label")["src"].alias("parent")),
                "merges",
            )
        )
        contracted = _relabel(
            links.select("src", "dst"), levels[-1], "src", "dst"
        ).filter(col("src") != col("dst"))
        remaining = contracted.select(
            least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
        links, metrics = materialize_measured(remaining.distinct(), "links")
        if not metrics["rows"]:
            return _compose_merge_levels(levels).toDF("node", "component")


def detect_communities(links: DataFrame) -> DataFrame:
    """Return each ``node`` of a weighted graph with its ``strength`` and a high-modularity ``community``.

    At each level, every community picks the neighbour with the highest modularity gain and merges into it if that
    neighbour ranks higher by strength and is not itself merging. Iteration stops when no merges occur.
    Communities only grow along links, so each is connected.
    """
    edges, edge_metrics = materialize_measured(
        symmetrize_edges(links), "edges", weight=F.sum("weight")
    )
    levels = []
    while True:
        merges = _find_best_merges(edges, edge_metrics["weight"] or 1, seed=len(levels))
        merges, merge_metrics = materialize_measured(
            merges, "merges", merged=count_if(col("parent") != col("node"))
        )
        levels.append(merges)
        if not merge_metrics["merged"]:
            drop_working_table(edges)
            return _compose_merge_levels(levels[:-1] or levels).select(
                "node", "strength", col("parent").alias("community")
            )
        contracted = (
            _relabel(edges, merges, "src", "dst")
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("weight"))
        )
        previous_edges = edges
        edges = materialize(contracted, "edges")
        drop_working_table(previous_edges)


def _compute_node_strengths(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )


def _find_best_merges(edges: DataFrame, total_strength: int, seed: int) -> DataFrame:
    """Return each ``node`` of one level with its ``strength`` and merge target ``parent`` (itself if unmerged)."""
    candidates = edges
    for endpoint in ("src", "dst"):
        candidates = skew.lookup_join(
            candidates,
            _compute_node_strengths(edges).toDF(endpoint, f"{endpoint}_strength"),
            [endpoint],
        )
    min_strength = least("src_strength", "dst_strength")
    max_strength = greatest("src_strength", "dst_strength")
    # Many nodes can merge into a hub at once. Account for that growth, or the graph collapses into one community.
    projected_strength = max_strength + least(
        max_strength - min_strength, (total_strength - max_strength - min_strength) / 2
    )
    gain = col("weight") - min_strength * projected_strength / total_strength

    def merge_priority(endpoint: str) -> Column:
        """Rank by strength bucket, breaking ties by hash so that long chains can merge in parallel."""
        bucket = floor(2 * log2(f"{endpoint}_strength"))
        return struct(
            bucket.alias("size"),
            xxhash64(endpoint, lit(seed)).alias("hash"),
            col(endpoint).alias("node"),
        )

    candidate = struct(
        gain.alias("gain"),
        merge_priority("dst").alias("target"),
        merge_priority("src").alias("own"),
    )
    best_merge = F.max(when((col("src") != col("dst")) & (gain > 0), candidate))
    proposals = candidates.groupBy(
        col("src").alias("node"), col("src_strength").alias("strength")
    ).agg(
        when(
            best_merge["target"] > best_merge["own"], best_merge["target"]["node"]
        ).alias("parent")
    )
    roots = (
        proposals.filter(col("parent").isNull())
        .select("node", lit(True))
        .toDF("parent", "stays")
    )
    parent = when(col("stays"), col("parent")).otherwise(col("node"))
    return skew.lookup_join(proposals, roots, ["parent"], "left").select(
        "node", "strength", parent.alias("parent")
    )


def _relabel(df: DataFrame, merges: DataFrame, *columns: str) -> DataFrame:
    """Replace each node in the given columns with the parent it was merged into, if any."""
    for column in columns:
        df = skew.lookup_join(
            df,
            merges.select("node", "parent").toDF(column, "_merged"),
            [column],
            "left",
        )
        df = df.withColumn(column, coalesce("_merged", column)).drop("_merged")
    return df


def _compose_merge_levels(levels: Sequence[DataFrame]) -> DataFrame:
    """Resolve each first-level node to its final ``parent``, joining each level once, smallest first."""
    return functools.reduce(
        lambda acc, merges: _relabel(merges, acc, "parent"), reversed(levels)
    )


def label_groups_by_min_node(nodes: DataFrame, group_col: str) -> DataFrame:
    """Label each group in ``group_col`` with its minimum ``node``, and add its node count as ``size``."""
    nodes = materialize(nodes, "groups")
    groups = nodes.groupBy(group_col).agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    return (
        skew.lookup_join(nodes, groups, [group_col])
        .withColumn(group_col, col("lowest"))
        .drop("lowest")
    )


def shortest_paths(links: DataFrame, start: str) -> DataFrame:
    """Return each ``node`` reachable from ``start``, its distance in ``hops`` and its minimum predecessor ``via``.

    Uses breadth-first search. Links are undirected, so a neighbour of the frontier is unvisited unless it is in
    one of the last two layers.
    """
    edges, edge_metrics = materialize_measured(
        symmetrize_edges(links), "edges", at_start=count_if(col("src") == start)
    )
    origin = _create_literal_row(
        links.sparkSession, start, 0, lit(None).cast("string")
    ).toDF("node", "hops", "via")
    if not edge_metrics["at_start"]:
        return origin.filter(lit(False))
    layers = [origin]
    while True:
        visited = functools.reduce(DataFrame.union, layers[-2:]).select("node")
        next_frontier = (
            skew.lookup_join(
                edges, layers[-1].select(col("node").alias("src")), ["src"]
            )
            .groupBy(col("dst").alias("node"))
            .agg(lit(len(layers)).alias("hops"), F.min("src").alias("via"))
            .join(visited, "node", "left_anti")
        )
        layer, layer_metrics = materialize_measured(next_frontier, "layer")
        if not layer_metrics["rows"]:
            return functools.reduce(DataFrame.union, layers)
        layers.append(layer)


def personalized_pagerank(
    links: DataFrame, start: str, iterations: int, damping: float
) -> DataFrame:
    """Compute the ``score`` of each ``node`` in a weighted random walk with restart at ``start``.

    Returns an empty DataFrame if ``start`` has no links.
    """
    edges = materialize(symmetrize_edges(links), "edges")
    nodes, metrics = _assign_node_ids(
        _compute_node_strengths(edges),
        start=F.max(when(col("node") == start, col("id"))),
    )
    if metrics["start"] is None:
        return nodes.select("node", lit(0.0).alias("score")).filter(lit(False))
    transitions = _join_node_attributes(edges, nodes).select(
        "src.id", "dst.id", damping * col("weight") / col("src.strength")
    )
    initial_scores = _create_literal_row(links.sparkSession, metrics["start"], 1.0)
    scores = _propagate_scores(
        transitions, initial_scores, metrics["start"], 1 - damping, iterations
    )
    return nodes.join(scores, "id", "left").select(
        "node", coalesce("score", lit(0.0)).alias("score")
    )


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the ``in_degree`` and PageRank ``score`` of each ``node``. The edges must be distinct.

    Uniformly distributed mass (teleportation and the scores of dangling nodes) is held by a virtual
    *teleport* node with an edge to every node. Its next value is a linear function of the current scores, so
    each iteration is one join and one sum, with no separate job to compute a global total.
    """
    spark = edges.sparkSession
    edges = materialize(edges, "edges")
    endpoints = edges.select(posexplode(array("src", "dst")).alias("end", "node"))
    degrees = count_if(col("end") == 0).alias("out_degree"), count_if(
        col("end") == 1
    ).alias("in_degree")
    nodes, metrics = _assign_node_ids(
        endpoints.groupBy("node").agg(*degrees), sinks=count_if(col("out_degree") == 0)
    )
    if not metrics["rows"]:
        return nodes.select("node", "in_degree", lit(0.0).alias("score"))
    uniform_weight = 1 / metrics["rows"]
    dangling_weight = damping * metrics["sinks"] * uniform_weight

    edge_weight = damping / col("src.out_degree")
    triplets = _join_node_attributes(edges, nodes)
    dangling_transitions = (
        triplets.filter(col("dst.out_degree") == 0)
        .groupBy("src.id")
        .agg(lit(_TELEPORT_NODE_ID), damping * F.sum(edge_weight))
    )
    transitions = (
        triplets.select("src.id", "dst.id", edge_weight)
        .union(dangling_transitions)
        .union(nodes.select(lit(_TELEPORT_NODE_ID), "id", lit(uniform_weight)))
        .union(
            _create_literal_row(
                spark, _TELEPORT_NODE_ID, _TELEPORT_NODE_ID, dangling_weight
            )
        )
    )
    initial_scores = nodes.select("id", lit(uniform_weight)).union(
        _create_literal_row(spark, _TELEPORT_NODE_ID, 1 - damping + dangling_weight)
    )
    scores = _propagate_scores(
        transitions, initial_scores, _TELEPORT_NODE_ID, 1 - damping, iterations
    )
    return nodes.join(scores, "id").select("node", "in_degree", "score")


def _assign_node_ids(
    nodes: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Assign each node a numeric ``id``, so that iterations shuffle and compare integers instead of names."""
    return materialize_measured(
        nodes.withColumn("id", monotonically_increasing_id()), "nodes", **metrics
    )


def _join_node_attributes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace ``src`` and ``dst`` with structs of their attributes from ``nodes``."""
    for endpoint in ("src", "dst"):
        attributes = nodes.select(
            col("node").alias(endpoint), struct(*nodes.columns).alias("_node")
        )
        edges = (
            skew.lookup_join(edges, attributes, [endpoint])
            .withColumn(endpoint, col("_node"))
            .drop("_node")
        )
    return edges


def _propagate_scores(
    transitions: DataFrame,
    scores: DataFrame,
    target_id: int,
    restart_mass: float,
    iterations: int,
) -> DataFrame:
    """Iteratively propagate (id, score) rows along (from, to, share) transitions.

    Each iteration adds ``restart_mass`` to ``target_id``. That mass comes from a virtual *source* node with a
    constant score of 1, so it is handled like any other transition.
    """
    spark = transitions.sparkSession
    source_transitions = _create_literal_row(
        spark, _SOURCE_NODE_ID, _SOURCE_NODE_ID, 1.0
    ).union(_create_literal_row(spark, _SOURCE_NODE_ID, target_id, restart_mass))
    transitions = materialize(
        transitions.union(source_transitions)
        .toDF("id", "to", "share")
        .hint("rebalance", "id", "to"),
        "flows",
    )
    scores = scores.union(_create_literal_row(spark, _SOURCE_NODE_ID, 1.0)).toDF(
        "id", "score"
    )
    for iteration in range(iterations):
        if iteration and iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores, "scores")
        contributions = skew.lookup_join(transitions, scores, ["id"]).groupBy(
            col("to").alias("id")
        )
        scores = contributions.agg(F.sum(col("score") * col("share")).alias("score"))
    return scores


def _create_literal_row(
    spark: SparkSession, *values: float | str | Column
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(*map(lit, values))
