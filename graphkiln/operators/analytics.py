"""Per-vertex graph metrics computed from edges, for loading as tags: degrees, connected components and PageRank."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphkiln.operators.skew import LookupTable
from graphkiln.settings import get_skew_row_threshold, get_shuffle_task_count
from graphkiln.storage import Workspace

_MAX_ADJACENCY_LENGTH = 4096


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Compute ``vid, out_degree, in_degree, neighbors`` over the distinct ``src, dst`` pairs.

    A self-loop counts towards both degrees, but not towards ``neighbors``.
    """
    src, dst = F.col("src"), F.col("dst")
    undirected_edges = edges.groupBy(
        F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")
    ).agg(F.bool_or(src <= dst).alias("upward"), F.bool_or(src > dst).alias("downward"))
    endpoints = [
        F.struct(
            F.col(vid_col).alias("vid"),
            F.col(out_col).alias("leaves"),
            F.col(in_col).alias("enters"),
        )
        for vid_col, out_col, in_col in (
            ("low", "upward", "downward"),
            ("high", "downward", "upward"),
        )
    ]
    return (
        undirected_edges.select(
            F.inline(F.array(*endpoints)),
            (F.col("low") != F.col("high")).alias("is_other"),
        )
        .groupBy("vid")
        .agg(
            F.count_if("leaves").alias("out_degree"),
            F.count_if("enters").alias("in_degree"),
            F.count_if("is_other").alias("neighbors"),
        )
    )


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Compute ``vid, component, component_size``, ignoring direction. A component's ID is its smallest vertex ID.

    Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). These never increase the edge count, and each iteration halves a long path instead of
    advancing one hop along it.
    """
    pairs = work.save(
        edges.select(
            F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
        ).distinct()
    )
    current_edges = pairs.filter(F.col("high") != F.col("low"))
    checkpoint = None
    while True:
        high_count, converged = _check_star_convergence(current_edges)
        if converged:
            break
        large_star_edges = _large_star(current_edges, high_count)
        checkpoint = (
            work.save(large_star_edges)
            if checkpoint is None
            else work.advance(checkpoint, large_star_edges)
        )
        current_edges = checkpoint = work.advance(
            checkpoint, _small_star(checkpoint, high_count)
        )

    stars = current_edges.union(pairs.filter(F.col("high") == F.col("low")))
    members = stars.select(F.explode(F.array("high", "low")).alias("vid"), "low")
    labels = work.save(members.groupBy("vid").agg(F.min("low").alias("component")))
    sizes = labels.groupBy("component").agg(F.count("*").alias("component_size"))
    return (
        LookupTable(sizes, "component")
        .join(labels, "component")
        .select("vid", "component", "component_size")
    )


def pagerank(
    edges: DataFrame, work: Workspace, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``vid, score`` over the distinct ``src, dst`` pairs. Dangling vertices distribute their score uniformly.

    Edges are shuffled once into adjacency lists of bounded length, which spreads a high-degree vertex across many
    tasks. Each iteration then shuffles only scores and partial sums.
    """
    pairs = work.save(edges.select("src", "dst").distinct())
    endpoints = pairs.select(F.posexplode(F.array("dst", "src")).alias("leaves", "vid"))
    list_length = min(_MAX_ADJACENCY_LENGTH, get_skew_row_threshold(edges))
    degrees = endpoints.groupBy("vid").agg(F.sum("leaves").alias("out_degree"))
    vertices = work.save(
        degrees.withColumn(
            "lists", F.ceil(F.col("out_degree") / list_length).cast("int")
        )
    )
    vertex_count, edge_count = vertices.agg(F.count("*"), F.sum("out_degree")).first()
    if not vertex_count:
        return vertices.select("vid", F.lit(0.0).alias("score"))

    with_list_counts = LookupTable(
        vertices.select("vid", "lists"), row_count=vertex_count
    ).join(pairs, "src")
    num_partitions = min(
        get_shuffle_task_count(edges),
        math.ceil(edge_count / get_skew_row_threshold(edges)),
    )
    adjacency = (
        with_list_counts.select(
            F.col("src").alias("vid"),
            F.pmod(F.hash("dst"), "lists").alias("list_no"),
            "dst",
        )
        .repartition(num_partitions, "vid", "list_no")
        .groupBy("vid", "list_no")
        .agg(F.collect_list("dst").alias("targets"))
        .sortWithinPartitions("vid", "list_no")
        .persist()
    )
    try:
        scores = work.save(vertices.withColumn("score", F.lit(1 / vertex_count)))
        for _ in range(iterations):
            scores = work.advance(
                scores, _propagate_scores(scores, adjacency, vertex_count, damping)
            )
    finally:
        adjacency.unpersist()
    return scores.select("vid", "score")


def _propagate_scores(
    scores: DataFrame, adjacency: DataFrame, vertex_count: int, damping: float
) -> DataFrame:
    contributions = scores.filter(F.col("out_degree") > 0).select(
        "vid",
        F.explode(F.sequence(F.lit(0), F.col("lists") - 1)).alias("list_no"),
        (F.col("score") / F.col("out_degree")).alias("share"),
    )
    messages = adjacency.join(contributions, ["vid", "list_no"]).select(
        F.explode("targets").alias("vid"), "share"
    )
    aggregated = (
        messages.unionByName(scores.drop("score"), allowMissingColumns=True)
        .groupBy("vid")
        .agg(
            F.max("out_degree").alias("out_degree"),
            F.max("lists").alias("lists"),
            F.sum("share").alias("inflow"),
        )
    )
    dangling_mass = (
        scores.filter(F.col("out_degree") == 0)
        .agg(F.zeroifnull(F.sum("score")))
        .scalar()
    )
    score = (1 - damping) / vertex_count + damping * (
        F.zeroifnull("inflow") + dangling_mass / vertex_count
    )
    return aggregated.withColumn("score", score).drop("inflow")


def _check_star_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the number of vertices with a smaller neighbour, and whether the edges already form disjoint stars."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "vid")
    )
    vertex_stats = endpoints.groupBy("vid").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    high_count, max_degree = (
        vertex_stats.filter(F.col("is_high") == 1)
        .agg(F.count("*"), F.max("links"))
        .first()
    )
    return high_count, not high_count or max_degree == 1


def _min_neighbour_lookup(edges: DataFrame, high_count: int) -> LookupTable:
    return LookupTable(
        edges.groupBy("high").agg(F.min("low").alias("least")), "high", high_count
    )


def _large_star(edges: DataFrame, high_count: int) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = _min_neighbour_lookup(edges, high_count).join(edges, "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, high_count: int) -> DataFrame:
    """Connect each vertex and all of its smaller neighbours to its minimum neighbour."""
    joined = _min_neighbour_lookup(edges, high_count).join(edges, "high")
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()
