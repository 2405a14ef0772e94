"""Pre-load data quality checks for invalid rows, conflicting duplicates and dangling edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphkiln.operators.checks import REASON
from graphkiln.operators.graph import EDGE_FIELDS, EDGE_IDENTITY, distinct_vertex_ids
from graphkiln.operators.skew import LookupTable
from graphkiln.storage import Workspace


def validate_change_feeds(
    validated_edges: DataFrame, validated_vertices: DataFrame
) -> DataFrame:
    """Return ``feed, change_id, reason, prop_no`` for every invalid change, deduplicating redeliveries."""
    cols = ["change_id", F.col(REASON).alias("reason")]
    edges = validated_edges.select(F.lit("edge").alias("feed"), *cols)
    vertices = validated_vertices.select(
        F.lit("vertex").alias("feed"), *cols, F.col("bad_prop_no").alias("prop_no")
    )
    return (
        edges.unionByName(vertices, allowMissingColumns=True)
        .filter(F.col("reason").isNotNull())
        .distinct()
    )


def find_conflicting_duplicates(edges: DataFrame) -> DataFrame:
    """Return the edge keys with two or more ``variants`` of their properties. A load keeps only one variant."""
    first_col = "first_change_id"
    last_col = "last_change_id"
    changes = edges.select(*EDGE_FIELDS, "props", "change_id").distinct()
    variants = changes.groupBy(*EDGE_FIELDS, "props").agg(
        F.count("*").alias("changes"),
        F.min("change_id").alias(first_col),
        F.max("change_id").alias(last_col),
    )
    key_stats = variants.groupBy(*EDGE_FIELDS).agg(
        F.sum("changes").alias("changes"),
        F.count("*").alias("variants"),
        F.min(first_col).alias(first_col),
        F.max(last_col).alias(last_col),
    )
    return key_stats.filter(F.col("variants") > 1)


def find_dangling_edges(
    edges: DataFrame, vertices: DataFrame, work: Workspace
) -> DataFrame:
    """Return the edges with an endpoint missing from ``vertices``, each with its number of ``versions``."""
    vertex_lookup = LookupTable(
        work.save(distinct_vertex_ids(vertices)).withColumn("known", F.lit(True))
    )
    joined = vertex_lookup.join_each(
        edges.select(*EDGE_FIELDS).distinct(), ["src", "dst"], "left"
    )
    flagged = joined.withColumns(
        {"src_missing": F.isnull("src_known"), "dst_missing": F.isnull("dst_known")}
    )
    dangling = flagged.filter(F.col("src_missing") | F.col("dst_missing"))
    return dangling.groupBy(*EDGE_IDENTITY, "src_missing", "dst_missing").agg(
        F.count("*").alias("versions")
    )
