"""Estimate the size and skew of a load's output files before running it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphkiln.functions import keys
from graphkiln.layout import Layout
from graphkiln.operators.graph import (
    EDGE_FIELDS,
    EDGE_IDENTITY,
    VERTEX_FIELDS,
    with_reverse_edges,
)

# 2^14 registers give a standard error of about 0.8%.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 20_000


def compare_layouts(edges: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return shard statistics for each candidate layout, computed in one pass over the distinct ``src, dst`` pairs.

    ``skew`` is the ratio of the largest shard to the mean shard size, and ``cut_share`` is the fraction of edges
    that cross partitions.
    """
    pairs = edges.select("src", "dst").distinct().withColumn("edge_type", F.lit(1))
    placements = [
        F.struct(
            F.lit(layout.partitions).alias("partitions"),
            F.lit(layout.sub_partitions).alias("sub_partitions"),
            layout.shard_of("src").alias("shard"),
            (layout.partition_of("src") != layout.partition_of("dst")).alias("is_cut"),
        )
        for layout in dict.fromkeys(layouts)
    ]
    shard_counts = (
        with_reverse_edges(pairs)
        .select(F.inline(F.array(*placements)))
        .groupBy("partitions", "sub_partitions", "shard")
        .agg(F.count("*").alias("records"), F.count_if("is_cut").alias("cut"))
    )
    mean_shard_size = F.sum("records") / (F.col("partitions") * F.col("sub_partitions"))
    return shard_counts.groupBy("partitions", "sub_partitions").agg(
        F.count("*").alias("used_shards"),
        F.max("records").alias("max_records"),
        F.min_by("shard", F.struct(-F.col("records"), "shard")).alias("fullest_shard"),
        (F.max("records") / mean_shard_size).alias("skew"),
        (F.sum("cut") / F.sum("records")).alias("cut_share"),
    )


def find_supernodes(edges: DataFrame, layout: Layout, top: int = 100) -> DataFrame:
    """Return the ``top`` vertices by edge record count, with counts by direction and each one's share of its shard."""
    records = with_reverse_edges(
        edges.select(*EDGE_FIELDS).distinct()
    ).withColumnRenamed("src", "vid")
    vertex_counts = records.groupBy("vid").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("edge_type") > 0).alias("out_records"),
        F.count_distinct("dst").alias("neighbors"),
    )
    shard_counts = records.groupBy(layout.shard_of("vid").alias("shard")).agg(
        F.count("*").alias("shard_records")
    )
    top_vertices = (
        vertex_counts.select(F.negative("records").alias("fewest"), "*")
        .orderBy("fewest", "vid")
        .limit(top)
    )
    ranked = top_vertices.select(
        F.posexplode(F.sort_array(F.collect_list(F.struct("*")))).alias(
            "index", "owner"
        )
    )
    return (
        ranked.select("index", "owner.*", layout.shard_of("owner.vid").alias("shard"))
        .join(shard_counts, "shard")
        .select(
            (F.col("index") + 1).alias("place"),
            "vid",
            layout.partition_of("vid").alias("part"),
            "shard",
            "out_records",
            (F.col("records") - F.col("out_records")).alias("in_records"),
            "neighbors",
            (F.col("records") / F.col("shard_records")).alias("shard_share"),
        )
    )


def estimate_export_size(edges: DataFrame, layout: Layout) -> DataFrame:
    """Return each partition's emitted record count and approximate counts of distinct keys and owner vertices.

    Only HyperLogLog sketches are shuffled, not the records.
    """

    def approx_distinct(column: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(column, _SKETCH_BITS))

    records = with_reverse_edges(edges.select(*EDGE_FIELDS))
    return records.groupBy(layout.partition_of("src").alias("part")).agg(
        F.count("*").alias("emitted"),
        approx_distinct(F.xxhash64(*EDGE_FIELDS)).alias("est_records"),
        approx_distinct(F.col("src")).alias("est_owners"),
    )


def approx_degree_quantiles(
    edges: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Return approximate degree quantiles per signed edge type, with the exact vertex count and maximum degree."""
    bidirectional_edges = with_reverse_edges(edges.select(*EDGE_IDENTITY).distinct())
    degrees = bidirectional_edges.groupBy("edge_type", "src").agg(
        F.count("*").alias("degree")
    )
    degree_stats = degrees.groupBy("edge_type").agg(
        F.count("*").alias("owners"),
        F.max("degree").alias("max_degree"),
        F.percentile_approx(
            "degree", [p / 1000 for p in permilles], _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(permilles)), "quantiles")).alias(
        "permille", "degree"
    )
    return degree_stats.select("*", quantiles).select(
        "edge_type", "permille", "owners", "max_degree", "degree"
    )


def fit_record_bytes(stored: DataFrame) -> tuple[float, float]:
    """Estimate the bytes per edge record and per vertex record by least squares over the stored files.

    Spark aggregates the files into the five sums of the normal equations, which are solved exactly. If the system
    is singular, the minimum-norm solution is returned.
    """
    file_stats = (
        stored.filter(keys.has_valid_key_length("key"))
        .groupBy("load_no", "folder_no", "file_no")
        .agg(
            F.count_if(keys.is_edge("key")).alias("e"),
            F.count_if(keys.is_vertex("key")).alias("v"),
            F.sum(F.length("key") + F.length("value")).alias("y"),
        )
    )
    product_sums = [
        F.sum(F.col(a).cast("decimal(18,0)") * F.col(b))
        for a, b in ("ee", "ev", "vv", "ey", "vy")
    ]
    ee, ev, vv, ey, vy = (
        int(total or 0) for total in file_stats.agg(*product_sums).first()
    )
    if determinant := ee * vv - ev * ev:
        return (ey * vv - vy * ev) / determinant, (vy * ee - ey * ev) / determinant
    trace = ee + vv
    return (ey / trace, vy / trace) if trace else (0.0, 0.0)


def forecast_shard_bytes(
    stored: DataFrame, edges: DataFrame, vertices: DataFrame, layout: Layout
) -> DataFrame:
    """Return each shard's record counts for a planned load, with byte sizes estimated from previous exports."""
    edge_bytes, vertex_bytes = fit_record_bytes(stored)
    endpoints = (
        edges.select(*EDGE_FIELDS)
        .distinct()
        .select(F.explode(F.array("src", "dst")).alias("vid"))
    )
    vertex_ids = vertices.select(*VERTEX_FIELDS).distinct().select("vid")
    owner_ids = endpoints.withColumn("is_edge", F.lit(True)).union(
        vertex_ids.withColumn("is_edge", F.lit(False))
    )
    shard_counts = owner_ids.groupBy(layout.shard_of("vid").alias("shard")).agg(
        F.count_if("is_edge").alias("edge_records"),
        F.count_if(~F.col("is_edge")).alias("vertex_records"),
    )
    return shard_counts.withColumns(
        {
            "edge_bytes": F.lit(edge_bytes),
            "vertex_bytes": F.lit(vertex_bytes),
            "forecast_bytes": F.col("edge_records") * edge_bytes
            + F.col("vertex_records") * vertex_bytes,
        }
    )
