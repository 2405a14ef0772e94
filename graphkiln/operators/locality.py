"""Renumber vertices to co-locate neighbours in one partition, which saves the store a network hop per edge.

A vertex's partition is derived from its id, so assigning ids amounts to balanced graph partitioning. The algorithm
is multilevel, size-constrained label propagation (Meyerhenke, Sanders and Schulz, "Partitioning Complex
Networks via Size-constrained Clustering", 2014):

1. Coarsening: cluster the vertices hierarchically, capping each cluster at half a partition.
2. Initial partitioning: order the vertices by cluster and split them into equal-sized partitions.
3. Refinement: move individual vertices to the most common partition among their neighbours, subject to its capacity.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphkiln.functions.integers import LONG_MIN, divide
from graphkiln.layout import Layout
from graphkiln.operators.ids import number_rows
from graphkiln.operators.placement import assign_partition
from graphkiln.operators.skew import LookupTable, apply_skew_aware_window
from graphkiln.settings import get_skew_row_threshold
from graphkiln.storage import Workspace

DEFAULT_TOLERANCE = 0.005

_MAX_ADJACENCY_LIST_LENGTH = 1024


def relabel_for_locality(
    edges: DataFrame,
    layout: Layout,
    work: Workspace,
    *,
    slack: float = 0.05,
    levels: int = 2,
    tolerance: float = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return ``vid, new_vid, part`` for every edge endpoint. The new ids are unique, small and deterministic.

    No partition gets more than ``1 + slack`` times the average vertex count, rounded up. Each of the ``levels`` of
    clustering, and the final refinement, runs until an iteration increases the fraction of local edges by no more
    than ``tolerance``.
    """
    if tolerance <= 0:
        raise ValueError(f"the tolerance must be positive, not {tolerance}")
    pairs = edges.select(F.col("src").alias("vid"), F.col("dst").alias("neighbor"))
    symmetric_pairs = work.save(pairs.union(pairs.select("neighbor", "vid")).distinct())
    links = symmetric_pairs.filter(F.col("vid") != F.col("neighbor")).withColumn(
        "weight", F.lit(1)
    )
    vertices = work.save(symmetric_pairs.select("vid").distinct())
    count = vertices.count()
    avg_size = count / layout.partitions

    clustered = _build_cluster_hierarchy(
        links, vertices, count, math.ceil(avg_size / 2), levels, tolerance, work
    )
    numbered = number_rows(clustered, together=["cluster"], order=["path"])
    partition_index = divide((F.col("position") - 1) * layout.partitions, max(count, 1))
    nodes = numbered.select(
        "vid", F.lit(1).alias("size"), partition_index.alias("label")
    )
    capacity = math.ceil(avg_size * (1 + slack))
    assignments = _propagate_labels(links, nodes, capacity, tolerance, work)

    new_vid = (F.col("position") - 1) * layout.partitions + F.col("label")
    dictionary = apply_skew_aware_window(
        assignments, ["label"], ["vid"], largest_group=capacity, work=work
    )
    return assign_partition(
        dictionary.select("vid", new_vid.alias("new_vid")), layout, "new_vid"
    )


def relabel_edges(edges: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their ``new_vid``. Fail the job if one is not in the dictionary."""

    def get_new_vid(end: str) -> Column:
        return F.coalesce(
            f"{end}_new_vid",
            F.raise_error(F.format_string("vertex %d is not in the dictionary", end)),
        )

    joined = LookupTable(dictionary.select("vid", "new_vid")).join_each(
        edges, ["src", "dst"], "left"
    )
    return joined.withColumns(
        {"src": get_new_vid("src"), "dst": get_new_vid("dst")}
    ).select(*edges.columns)


def _build_cluster_hierarchy(
    links: DataFrame,
    vertices: DataFrame,
    count: int,
    capacity: int,
    levels: int,
    tolerance: float,
    work: Workspace,
) -> DataFrame:
    """Return each ``vid`` with its top-level ``cluster`` and the ``path`` from that cluster down to the vertex."""
    members = vertices.withColumns({"cluster": F.col("vid"), "path": F.array("vid")})
    for level in range(1, levels + 1):
        nodes = members.groupBy(F.col("cluster").alias("vid")).agg(
            F.count("*").alias("size")
        )
        labelled = _propagate_labels(
            links, nodes.withColumn("label", F.col("vid")), capacity, tolerance, work
        )
        labels = LookupTable(labelled.select("vid", "label"), row_count=count)
        parent_cols = {
            "cluster": F.col("label"),
            "path": F.array_prepend("path", F.col("label")),
        }
        members = work.save(
            labels.join(members, "cluster").withColumns(parent_cols).drop("label")
        )
        if level < levels:
            endpoints = {"vid": F.col("vid_label"), "neighbor": F.col("neighbor_label")}
            cut_edges = (
                labels.join_each(links, list(endpoints))
                .withColumns(endpoints)
                .filter(F.col("vid") != F.col("neighbor"))
            )
            links = work.save(
                cut_edges.groupBy("vid", "neighbor").agg(
                    F.sum("weight").alias("weight")
                )
            )
    return members


def _propagate_labels(
    links: DataFrame, nodes: DataFrame, capacity: int, tolerance: float, work: Workspace
) -> DataFrame:
    """Run label propagation over nodes (``vid, size, label``), limiting each label's total size to ``capacity``.

    Adjacency lists are built once and have bounded length, which spreads a hub's edges across many tasks. Each
    iteration joins the labels to these lists with a shuffle, because a broadcast would collect all labels on one
    machine every time.
    """
    num_lists = (
        F.ceil(
            F.count("*")
            / min(_MAX_ADJACENCY_LIST_LENGTH, get_skew_row_threshold(links))
        )
        .cast("int")
        .alias("lists")
    )
    hubs = LookupTable(
        work.save(links.groupBy("vid").agg(num_lists).filter(F.col("lists") > 1)),
        work=work,
    )
    adjacency = work.save(_build_adjacency_lists(links, hubs))
    nodes = work.save(hubs.join(nodes, "vid", "left").fillna({"lists": 1}))
    prev_local_weight = -math.inf
    metrics = [
        F.zeroifnull(F.sum("local")),
        F.zeroifnull(F.sum("total")),
        F.count("target"),
    ]
    for iteration in itertools.count():
        proposals = work.advance(
            nodes, _propose_label_moves(adjacency, nodes, iteration)
        )
        local_weight, total_weight, num_moves = proposals.agg(*metrics).first()
        if (
            local_weight - prev_local_weight <= tolerance * total_weight
            or local_weight == total_weight
        ):
            work.discard(adjacency)
            return proposals.select("vid", "size", "label")
        nodes = work.advance(
            proposals, _apply_label_moves(proposals, num_moves + 1, capacity, work)
        )
        prev_local_weight = local_weight


def _build_adjacency_lists(links: DataFrame, hubs: LookupTable) -> DataFrame:
    """Collect the nodes adjacent to each ``neighbor`` into ``listeners``, salting hubs' lists by ``list_no``."""
    joined = hubs.join_each(links, ["vid", "neighbor"], "left").fillna(
        {"vid_lists": 1, "neighbor_lists": 1}
    )
    adjacent_node = F.struct("vid", "weight", F.col("vid_lists").alias("lists"))
    list_no = F.pmod(F.hash("vid"), "neighbor_lists").alias("list_no")
    return joined.groupBy("neighbor", list_no).agg(
        F.collect_list(adjacent_node).alias("listeners")
    )


def _propose_label_moves(
    adjacency: DataFrame, nodes: DataFrame, iteration: int
) -> DataFrame:
    """Return the nodes with their ``total`` and ``local`` edge weight, and any proposed ``target`` label.

    A move is proposed only if its ``gain`` in local weight is positive.
    """
    list_no = F.explode(F.sequence(F.lit(0), F.col("lists") - 1)).alias("list_no")
    labels = nodes.select(F.col("vid").alias("neighbor"), list_no, "label")
    messages = adjacency.join(labels.hint("merge"), ["neighbor", "list_no"]).select(
        "label", F.inline("listeners")
    )
    votes = messages.unionByName(
        nodes.withColumn("weight", F.lit(0)), allowMissingColumns=True
    )
    # Aggregate a node's votes in one task (one per list for a hub), so only each task's best is shuffled again.
    salted = votes.withColumn("box", F.pmod(F.hash("label"), "lists")).repartition(
        "vid", "box"
    )
    vote_totals = salted.groupBy("vid", "box", "label").agg(
        F.sum("weight").alias("votes"),
        F.max("size").alias("size"),
        F.max("lists").alias("lists"),
    )
    candidate = F.struct(
        "votes", F.xxhash64("label", F.lit(iteration)).alias("luck"), "label"
    )
    best_labels = vote_totals.groupBy("vid").agg(
        F.max("size").alias("size"),
        F.max("lists").alias("lists"),
        F.max(F.when(F.isnotnull("size"), candidate)).alias("own"),
        F.max(candidate).alias("best"),
        F.sum("votes").alias("total"),
    )
    # Skip some moves to prevent oscillation: if all nodes moved at once, two neighbours could swap labels forever.
    skip_move = (F.col("best.luck") < F.col("own.luck")) & (
        F.xxhash64("vid", F.lit(iteration), F.lit("rest")) < 0
    )
    gain = F.col("best.votes") - F.col("own.votes")
    target = F.when((gain > 0) & ~skip_move, F.col("best.label")).alias("target")
    local_weight = F.col("own.votes").alias("local")
    return best_labels.select(
        "vid",
        "size",
        "lists",
        "own.label",
        "total",
        local_weight,
        target,
        gain.alias("gain"),
    )


def _apply_label_moves(
    proposals: DataFrame, max_group_size: int, capacity: int, work: Workspace
) -> DataFrame:
    """Accept moves in descending order of gain while the target label, counting current members, has capacity."""
    label_sizes = proposals.groupBy(F.col("label").alias("target")).agg(
        F.sum("size").alias("size"), F.min("vid").alias("vid")
    )
    moves = proposals.filter(F.isnotnull("target")).withColumn(
        "turn", F.negative("gain")
    )
    combined = moves.unionByName(
        label_sizes.withColumn("turn", F.lit(LONG_MIN)), allowMissingColumns=True
    )
    ranked = apply_skew_aware_window(
        combined,
        ["target"],
        ["turn", "vid"],
        running=["size"],
        largest_group=max_group_size,
        work=work,
    )
    label = F.when(F.col("running_size") <= capacity, F.col("target")).otherwise(
        F.col("label")
    )
    resolved = ranked.filter(F.isnotnull("label")).select("vid", "size", "lists", label)
    return (
        proposals.filter(F.isnull("target"))
        .select("vid", "size", "lists", "label")
        .union(resolved)
    )
