"""Queries for pre-load input validation, load sizing and audits of stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphkiln.layout import Layout
from graphkiln.operators import input_audits, sizing, store_audits
from graphkiln.operators.changes import check_edge_changes, check_vertex_changes
from graphkiln.operators.checks import rejected
from graphkiln.operators.shaping import dedup_edges
from graphkiln.plans.job import ExportJob
from graphkiln.queries import tables
from graphkiln.queries.results import QueryRun, as_hex
from graphkiln.queries.tables import SHARDED_LAYOUT, UNSHARDED_LAYOUT
from graphkiln.sources.edge_list import parse_edge_lines

CANDIDATE_LAYOUTS = (
    Layout(64),
    Layout(100),
    Layout(100, 4),
    Layout(101, 4),
    Layout(256, 2),
    Layout(1000),
)


def validate_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every line that would fail a load, with its file name, line number and reject reason."""
    malformed_df = rejected(
        parse_edge_lines(tables.read(spark, data_dir, "edge_lines"))
    )
    return malformed_df.withColumnRenamed("reject_reason", "reason")


def validate_change_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every invalid edge and vertex change with its reject reason."""
    edges, vertices, schemas = (
        tables.read(spark, data_dir, name)
        for name in ("edge_changes", "vertex_changes", "tag_schemas")
    )
    return input_audits.validate_change_feeds(
        check_edge_changes(edges), check_vertex_changes(vertices, schemas)
    )


def find_conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate edge keys with conflicting properties. A load would keep only one row per key."""
    return input_audits.find_conflicting_duplicates(
        tables.read_valid_edge_changes(spark, data_dir)
    )


def find_dangling_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edges whose source or destination is missing from the valid vertex changes."""
    edges = tables.read_valid_edge_changes(spark, data_dir)
    vertices = tables.read_valid_vertex_changes(spark, data_dir)
    return input_audits.find_dangling_edges(edges, vertices, QueryRun(spark))


def compare_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare six candidate layouts for the edge lists by file skew and fraction of cross-partition edges."""
    return sizing.compare_layouts(
        tables.read_edge_list_edges(spark, data_dir), CANDIDATE_LAYOUTS
    )


def find_supernodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 vertices by edge record count, with each vertex's share of its shard."""
    return sizing.find_supernodes(
        tables.read_valid_edge_changes(spark, data_dir), SHARDED_LAYOUT, top=100
    )


def estimate_export_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the edge feed's distinct record and vertex counts per partition in a single pass."""
    return sizing.estimate_export_size(
        tables.read_valid_edge_changes(spark, data_dir), SHARDED_LAYOUT
    )


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate degree quantiles per edge type and direction, for choosing shard counts and edge caps."""
    return sizing.approx_degree_quantiles(
        tables.read_valid_edge_changes(spark, data_dir)
    )


def forecast_shard_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each shard's size for a load of both feeds, based on record sizes in previous exports."""
    edges = tables.read_valid_edge_changes(spark, data_dir)
    vertices = tables.read_valid_vertex_changes(spark, data_dir)
    return sizing.forecast_shard_bytes(
        tables.read_stored_records(spark, data_dir), edges, vertices, SHARDED_LAYOUT
    )


def check_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored records whose key, directory or file does not match their vertex's partition and shard."""
    return store_audits.check_placement(
        tables.read_stored_records(spark, data_dir), SHARDED_LAYOUT
    )


def verify_export_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored file has strictly ascending keys of valid length from one partition."""
    return store_audits.verify_export_order(tables.read_stored_records(spark, data_dir))


def check_reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each export contains every edge in both directions with matching properties."""
    return store_audits.check_reverse_edges(
        tables.read_stored_records(spark, data_dir), SHARDED_LAYOUT
    )


def find_overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files in the same directory with overlapping key ranges, which the store must merge on ingestion."""
    overlaps = store_audits.find_overlapping_files(
        tables.read_stored_records(spark, data_dir), SHARDED_LAYOUT, QueryRun(spark)
    )
    overlap_bounds = [as_hex("from_key"), as_hex("to_key")]
    return overlaps.select(
        "load_no", "folder_no", "file_a", "file_b", *overlap_bounds, "records_inside"
    )


def export_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the stored graph per tag and edge type."""
    return store_audits.compute_export_statistics(
        tables.read_stored_records(spark, data_dir), SHARDED_LAYOUT
    )


def reconcile_source_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edges that differ between the edge lists and the stored graph."""
    edges = tables.read_edge_list_edges(spark, data_dir)
    return store_audits.reconcile_source_with_store(
        edges, tables.read_stored_records(spark, data_dir), SHARDED_LAYOUT
    )


def reconcile_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge lists and reconcile the emitted, dropped and written record counts per partition."""
    run = QueryRun(spark)
    edges = tables.read_edge_list_edges(spark, data_dir)
    with ExportJob(spark, run.output, UNSHARDED_LAYOUT) as job:
        job.finish(edges=dedup_edges(job.expect(edges)))
    return store_audits.reconcile_load_counts(edges, run.export(), UNSHARDED_LAYOUT)
