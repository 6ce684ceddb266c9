"""Connected components and PageRank over edge tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from wardline.operators import sizing
from wardline.operators.lookups import with_group_totals

TARGETS_PER_PART = 4096
# Checkpoint the scores after this many iterations to truncate their lineage.
STEPS_PER_JOB = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected `edges` (a, b) with its component's smallest node.

    Returns (node, component). Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), until the graph is a star forest. Neither
    step adds edges, and a chain shrinks by a constant factor with each iteration.
    """
    checkpointer = sizing.IterationCheckpointer()
    current_edges = checkpointer.store(
        edges.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpointer.store(_small_star(_large_star(current_edges)))
    roots = current_edges.selectExpr("low AS node", "low AS component").distinct()
    return current_edges.selectExpr("high AS node", "low AS component").unionByName(
        roots
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_flags = by_node.agg(
        expr("count(*) > 1 AND bool_or(neighbour < node)").alias("unsettled")
    )
    return node_flags.filter("unsettled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), ["node"], {"smallest": F.min("neighbour")}
    )
    return neighbours.filter("neighbour > node").selectExpr(
        "neighbour AS high", "least(node, smallest) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_totals(edges, ["high"], {"smallest": F.min("low")})
    return neighbours.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def build_adjacency_list(
    edges: DataFrame, share_sql: str = "weight / outflow"
) -> DataFrame:
    """Materialize `edges` (source, target, weight) as an adjacency list for PageRank.

    Returns (node, part, parts, targets), as `personalized_page_rank` expects. Each target's `share`
    is computed by `share_sql` from the edge columns and the node's total outgoing weight, `outflow`.
    The targets of a high-degree node are hashed into several parts to spread them across tasks.
    """
    aggregates = {"outflow": F.sum("weight"), "degree": count("*")}
    num_parts = ceil(col("degree") / TARGETS_PER_PART)
    return sizing.materialize(
        with_group_totals(edges, ["source"], aggregates)
        .groupBy(
            col("source").alias("node"),
            pmod(xxhash64("target"), num_parts).alias("part"),
            num_parts.alias("parts"),
        )
        .agg(
            expr(
                f"collect_list(struct(target AS node, {share_sql} AS share)) AS targets"
            )
        )
    )


def personalized_page_rank(
    adjacency: DataFrame, restart_scores: DataFrame, damping: float, steps: int
) -> DataFrame:
    """Run `steps` iterations of personalized PageRank and return (node, score).

    `adjacency` comes from `build_adjacency_list`. Each iteration sets a node's score to its value
    in `restart_scores` (node, score) plus `damping` times its incoming contributions. The scores
    of dangling nodes are not redistributed.
    """
    restart_scores = scores = sizing.materialize(
        _with_part_counts(restart_scores, adjacency)
    )
    checkpointer = sizing.IterationCheckpointer()
    for completed_steps in range(0, steps, STEPS_PER_JOB):
        job_steps = min(STEPS_PER_JOB, steps - completed_steps)
        scores = checkpointer.store(
            _iterate_scores(scores, adjacency, restart_scores, damping, job_steps)
        )
    return scores.select("node", "score")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the weighted PageRank of `nodes` (node) over `edges` (source, target, weight).

    Returns (node, score). The score of a dangling node (no outgoing edges) is redistributed evenly,
    so it can be included in the uniform restart score. That score is recomputed after each job of
    several iterations, until a job's normalized L1 change in scores is below `tolerance`.
    """
    adjacency = build_adjacency_list(edges)
    uniform_scores = nodes.withColumn("score", lit(1.0))
    initial_scores = scores = sizing.materialize(
        _with_part_counts(uniform_scores, adjacency)
    )
    num_nodes, dangling_mass = initial_scores.agg(
        count("*"), count_if(isnull("parts"))
    ).first()
    total_mass = num_nodes
    checkpointer = sizing.IterationCheckpointer()
    # Each iteration shrinks the error by about the damping factor or more.
    max_steps = (
        2 * math.ceil(math.log(tolerance) / math.log(damping)) if num_nodes else 0
    )
    for _ in range(0, max_steps, STEPS_PER_JOB):
        restart_scores = initial_scores.withColumn(
            "score",
            lit((total_mass - damping * (total_mass - dangling_mass)) / num_nodes),
        )
        prev_scores = scores.selectExpr("node", "score AS before")
        prev_mass = total_mass
        metrics = Observation()
        scores = checkpointer.store(
            _iterate_scores(scores, adjacency, restart_scores, damping, STEPS_PER_JOB)
            .join(prev_scores, "node")
            .observe(
                metrics,
                F.sum("score").alias("total"),
                expr("sum(if(parts IS NULL, score, 0)) AS silent"),
                expr("sum(abs(score - before)) AS moved"),
            )
            .drop("before")
        )
        total_mass = metrics.get["total"]
        dangling_mass = metrics.get["silent"]
        if metrics.get["moved"] < tolerance * prev_mass:
            break
    return scores.select("node", (col("score") / (total_mass or 1)).alias("score"))


def _with_part_counts(scores: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Add each node's `parts` count to `scores`. Nodes that have targets but no score get 0."""
    return _sum_scores(
        scores, adjacency.filter("part = 0").selectExpr("node", "0D AS score", "parts")
    )


def _sum_scores(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = left.unionByName(right, allowMissingColumns=True)
    return combined.groupBy("node").agg(
        F.sum("score").alias("score"), F.max("parts").alias("parts")
    )


def _iterate_scores(
    scores: DataFrame,
    adjacency: DataFrame,
    restart_scores: DataFrame,
    damping: float,
    steps: int,
) -> DataFrame:
    for _ in range(steps):
        contributions = (
            scores.filter("score > 0")
            .selectExpr("node", "score", "explode(sequence(0, parts - 1)) AS part")
            .join(adjacency, ["node", "part"])
            .selectExpr("score", "inline(targets)")
            .select("node", (damping * col("score") * col("share")).alias("score"))
        )
        scores = _sum_scores(contributions, restart_scores)
    return scores
