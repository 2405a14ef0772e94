"""Select the edges a load writes: resolve parallel edges, cap supernodes, and sample for trial runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphkiln.functions.integers import unsigned_sort_key, wrapping_sum
from graphkiln.operators.graph import EDGE_FIELDS
from graphkiln.operators.skew import dedup_by_min, apply_skew_aware_window
from graphkiln.storage import Workspace


def dedup_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges by key, keeping the one with the smallest property values, compared in declared order."""
    return dedup_by_min(edges, EDGE_FIELDS, ["props"])


def rank_parallel_edges(
    edges: DataFrame, input_order: Sequence[str], work: Workspace
) -> DataFrame:
    """Keep all edges of the same type between two vertices by ranking them 0, 1, 2 ... in ``input_order``."""
    projected = work.save(edges.select(*EDGE_FIELDS, "props", *input_order))
    numbered = apply_skew_aware_window(
        projected, ["src", "edge_type", "dst"], input_order, work=work
    )
    return numbered.withColumn("edge_rank", F.col("position") - 1).select(
        *EDGE_FIELDS, "props"
    )


def sum_parallel_edges(edges: DataFrame, weight_prop: str = "cnt") -> DataFrame:
    """Aggregate edges by key into two properties: ``line_count`` and the wrapping sum of an integer property."""
    totals = F.struct(
        F.count("*").alias("line_count"),
        wrapping_sum(F.col("props")[weight_prop]).alias(weight_prop),
    )
    return edges.groupBy(*EDGE_FIELDS).agg(totals.alias("props"))


def cap_outgoing_edges(edges: DataFrame, limit: int) -> DataFrame:
    """Keep the ``limit`` latest outgoing edges per vertex and type, breaking ties by lowest dst, then lowest rank.

    ``edges`` must contain only one version of each edge.
    """
    if limit < 1:
        raise ValueError(f"the limit must be at least 1, not {limit}")
    with_age = edges.withColumn("age", unsigned_sort_key("version"))
    group_by = ["src", "edge_type"]
    order_by = ["age", "dst", "edge_rank"]
    if limit <= int(
        edges.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark also applies a limit this low in each map task, keeping a supernode's excess edges out of the shuffle.
        numbered = with_age.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    else:
        numbered = apply_skew_aware_window(with_age, group_by, order_by)
    return numbered.filter(F.col("position") <= limit).select(*edges.columns)


def sample_pairs(edges: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Return all rows for a deterministic, hash-based sample of the ``src, dst`` pairs, without a shuffle."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be between 0 and 1, not {fraction}")
    pair_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "src", "dst"), 11)
    return edges.filter(pair_hash < int(fraction * 2**53))
